"""Parse downloaded feed documents into one row per item."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from feedloom.functions import rss
from feedloom.functions.binding import evaluate_once
from feedloom.schemas import ARTICLE_FIELDS

Parser = Callable[[DataFrame, Sequence[str]], DataFrame]


def parse_rss(
    documents: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Add ``items``, which is null for a document that is not well-formed RSS."""
    items = evaluate_once(rss.parse_rss_items(col("body"), fields))
    return drop_parsed_bodies(documents.withColumn("items", items))


def drop_parsed_bodies(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null for successfully parsed documents, whose content is in ``items``."""
    return parsed.withColumn("body", when(col("items").isNull(), col("body")))


def explode_items(parsed: DataFrame) -> DataFrame:
    """Return one row per item, with its zero-based position in the document as ``seq``."""
    metadata_columns = [
        column for column in parsed.columns if column not in ("body", "items")
    ]
    exploded = parsed.select(
        *metadata_columns, posexplode("items").alias("seq", "item")
    )
    valid_items = exploded.filter(col("item").isNotNull())
    return valid_items.select(*metadata_columns, col("seq").cast("bigint"), "item.*")


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the documents that could not be parsed, including failed downloads."""
    return parsed.filter(col("items").isNull()).drop("items")


def salvage_items(df: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """Recover well-formed items from documents that could not be parsed.

    Malformed items are dropped, leaving gaps in ``seq``.
    """
    metadata_columns = [column for column in df.columns if column != "body"]
    return (
        df.select(
            *metadata_columns,
            posexplode(rss.item_spans(col("body"))).alias("seq", "span"),
        )
        .withColumn("item", evaluate_once(rss.parse_single_item(col("span"), fields)))
        .filter(col("item").isNotNull())
        .select(*metadata_columns, col("seq").cast("bigint"), "item.*")
    )
