"""Reconcile items, sends and articles across pipeline stages, from feed to article table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from feedloom.operators import offsets
from feedloom.operators.cursors import (
    passes_cursor,
    get_latest_cursors,
    with_published_day,
)
from feedloom.operators.documents import parse_rss
from feedloom.operators.entries import filter_non_null_ids
from feedloom.operators.messages import decode
from feedloom.operators.skew import salted_join
from feedloom.schemas import DOCUMENT_ORDER, ENTRY_KEY, POSITION_KEY
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily job and count each feed's downloaded items by outcome.

    Each item is counted in the first matching category: too old, missing id, superseded within
    its document, already stored, duplicate from an earlier document, or added.
    """
    data = Dataset(spark, data_dir)
    per_id = _count_document_items(
        data["feed_documents"], get_latest_cursors(data["cursor_saves"])
    )
    stored = data["stored_articles"].select("id", lit(True).alias("is_stored"))
    flagged = salted_join(materialize(per_id), stored, ["id"], "left").fillna(
        {"is_stored": False}
    )

    # Grouping sets compute the per-feed totals and each new id's first feed in a single pass.
    count_columns = [
        "n_documents",
        "n_unreadable",
        "n_items",
        "n_old",
        "n_no_id",
        "n_superseded",
    ]
    n_new = when(~col("is_stored"), col("n_kept")).otherwise(0)
    aggregated = flagged.groupingSets([["feed"], ["id"]], "feed", "id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.sum(col("n_kept") - n_new).alias("n_stored"),
        F.sum(n_new).alias("n_new"),
        F.min(when(n_new > 0, col("first_kept")))["feed"].alias("first_feed"),
    )

    def sum_feed_rows(name: str) -> Column:
        return F.sum(when(col("is_feed_row"), col(name)))

    n_added = count_if(~col("is_feed_row"))
    return (
        aggregated.withColumn("is_feed_row", col("feed").isNotNull())
        .withColumn("feed", coalesce("feed", "first_feed"))
        .filter(col("feed").isNotNull())
        .groupBy("feed")
        .agg(
            *[sum_feed_rows(name).alias(name) for name in [*count_columns, "n_stored"]],
            (sum_feed_rows("n_new") - n_added).alias("n_repeated"),
            n_added.alias("n_added"),
        )
    )


def _count_document_items(documents: DataFrame, cursors: DataFrame) -> DataFrame:
    """Compute the counts per feed and id that do not depend on other feeds or the article table."""
    parsed = parse_rss(documents, ["id", "published"]).select(
        "feed", *DOCUMENT_ORDER, "items"
    )
    items = (
        salted_join(parsed, cursors, ["feed"], "left", keys_from=documents)
        .withColumn("is_unreadable", col("items").isNull())
        .select("*", posexplode_outer("items").alias("seq", "item"))
        .select("*", "item.*")
    )
    # The outer explode keeps a row for documents without items, so count each by its first row.
    is_item = col("seq").isNotNull()
    is_first_row = zeroifnull("seq") == 0
    passes_filter = is_item & passes_cursor(col("cursor"))
    has_id = col("id").isNotNull()
    count_exprs = {
        "n_documents": count_if(is_first_row),
        "n_unreadable": count_if("is_unreadable"),
        "n_items": count_if(is_item),
        "n_old": count_if(is_item & ~passes_filter),
        "n_no_id": count_if(passes_filter & ~has_id),
        "n_superseded": greatest(count_if(passes_filter & has_id) - 1, lit(0)),
        "n_kept": least(count_if(passes_filter & has_id), lit(1)),
    }
    first_kept = F.min(when(col("n_kept") > 0, struct(*DOCUMENT_ORDER, "feed")))
    return (
        with_published_day(items)
        .groupBy("feed", *DOCUMENT_ORDER, "id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("feed", "id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            first_kept.alias("first_kept"),
        )
    )


def end_to_end_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline stage reached by each id in the polls, topics or article table."""
    data = Dataset(spark, data_dir)
    messages = data["topic_messages"]
    polled = data["feed_entries"].select(*ENTRY_KEY, "id").distinct()
    sent = offsets.with_committed_offset(
        decode(messages, ["id"]).select(*POSITION_KEY, "id"),
        offsets.committed_offsets(data["consumer_commits"]),
        keys_from=messages,
    )
    id_locations = (
        polled.select("id", lit("poll").alias("place"))
        .union(sent.select("id", when(offsets.is_unread(), "unread").otherwise("read")))
        .union(data["stored_articles"].select("id", lit("table")))
    )
    location = col("place")
    n_messages = count_if(location.isin("read", "unread"))
    n_unread = count_if(location == "unread")
    stage = (
        when(bool_or(location == "table"), "stored")
        .when(n_unread > 0, "awaiting_load")
        .when(n_messages > 0, "read_not_stored")
        .otherwise("not_on_topic")
    )
    return (
        filter_non_null_ids(id_locations)
        .groupBy("id")
        .agg(
            count_if(location == "poll").alias("n_entries"),
            n_messages.alias("n_messages"),
            n_unread.alias("n_unread"),
            stage.alias("stage"),
        )
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged sends with a missing message or mismatched id, and unreported messages."""
    data = Dataset(spark, data_dir)
    decoded = decode(data["topic_messages"], ["id"])
    messages = materialize(
        decoded.select(
            *POSITION_KEY, col("id").alias("message_id"), lit(True).alias("arrived")
        )
    )
    acknowledged = data["send_reports"].filter(col("failure").isNull())
    sends = acknowledged.select(*POSITION_KEY, "send_id", "article_id").distinct()

    problem = when(col("arrived").isNull(), "lost").when(
        ~col("article_id").eqNullSafe(col("message_id")), "id_mismatch"
    )
    joined = salted_join(sends, messages, POSITION_KEY, "left", keys_from=acknowledged)
    reported_offsets = acknowledged.select(*POSITION_KEY).distinct()
    unreported = messages.join(reported_offsets, list(POSITION_KEY), "left_anti")
    unreported = unreported.withColumn("problem", lit("unreported"))
    return (
        joined.withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .unionByName(unreported, allowMissingColumns=True)
        .select("problem", *POSITION_KEY, "send_id", "article_id", "message_id")
    )
