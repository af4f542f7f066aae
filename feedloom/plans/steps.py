"""Individual ingestion steps, each run standalone against a full table of a dataset.

Use them to inspect a step's output on real data without running the rest of the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedloom.functions import dates, text
from feedloom.functions.transliterate import to_ascii
from feedloom.operators import cursors, documents, reshape
from feedloom.operators.dedup import filter_new_keys
from feedloom.operators.dialects import parse_any_dialect
from feedloom.operators.entries import (
    deduplicate_entries,
    keep_last_per_poll,
    filter_non_null_ids,
)
from feedloom.operators.messages import decode, encode
from feedloom.operators.reshape import ColumnSpec
from feedloom.operators.responses import filter_invalid_responses, parse_responses
from feedloom.schemas import ARTICLE_FIELDS, CONTENT_FIELDS, ENTRY_KEY, POSITION_KEY
from feedloom.sources.cursor_store import CursorStore
from feedloom.sources.dataset import Dataset
from feedloom.sources.quarantine import Quarantine
from feedloom.workspace import materialize, new_scratch_path

_ITEM_COLUMNS = ("fetch_id", "feed", "seq", *ARTICLE_FIELDS)


def scan_documents(
    raw_documents: DataFrame,
    quarantine: Quarantine,
    parser: documents.Parser = documents.parse_rss,
) -> DataFrame:
    """Parse documents once, quarantine the unparseable ones, and return one row per item."""
    parsed = materialize(parser(raw_documents, ARTICLE_FIELDS))
    quarantine.documents.append_new(documents.unreadable(parsed))
    return documents.explode_items(parsed).select(*_ITEM_COLUMNS)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in each well-formed RSS document, with the item's position."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return scan_documents(Dataset(spark, data_dir)["feed_documents"], quarantine)


def any_dialect_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in each RSS, RDF or Atom document, tolerating invalid escaping."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return scan_documents(
        Dataset(spark, data_dir)["feed_documents"], quarantine, parse_any_dialect
    )


def mixed_dialect_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item parsed or salvaged from raw responses in any dialect or encoding."""
    parsed = materialize(parse_responses(Dataset(spark, data_dir)["feed_responses"]))
    Quarantine(spark, new_scratch_path(spark, "quarantine")).responses.append_new(
        filter_invalid_responses(parsed)
    )
    return documents.explode_items(
        parsed.select("response_id", "feed", "is_salvaged", "items")
    )


def parse_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's ``published`` string into a timestamp and UTC date, or null if invalid."""
    entries = (
        Dataset(spark, data_dir)["feed_entries"]
        .select(*ENTRY_KEY, "published")
        .distinct()
    )
    parsed = entries.withColumn(
        "published_at", dates.publication_time(col("published"))
    )
    return parsed.withColumn("published_day", dates.utc_day(col("published_at")))


def shift_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each saved cursor string back one day to widen the next read window."""
    saves = Dataset(spark, data_dir)["cursor_saves"]
    return saves.withColumn(
        "day_before", dates.shift_date_text(col("last_processed"), -1)
    )


def since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows that are newer than their feed's cursor or have a null date or cursor."""
    data = Dataset(spark, data_dir)
    dated_entries = cursors.with_published_day(data["feed_entries"])
    filtered = cursors.filter_by_cursor(
        dated_entries.select(*ENTRY_KEY, "feed", "id", "published_day"),
        cursors.get_latest_cursors(data["cursor_saves"]),
    )
    saved_cursor = col("cursor").alias("saved_cursor")
    return filtered.select(*ENTRY_KEY, "feed", "id", "published_day", saved_cursor)


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each feed's cursor from its entries; return the saved, proposed and next values."""
    data = Dataset(spark, data_dir)
    store = CursorStore(
        spark, new_scratch_path(spark, "cursors"), base=data["cursor_saves"]
    )
    # An entry with a null id does not advance the cursor, but its feed still gets a row.
    day = when(col("id").isNotNull(), dates.publication_day(col("published")))
    dated_entries = data["feed_entries"].withColumn("published_day", day)
    proposed = materialize(cursors.propose_cursors(dated_entries, "polled_at"))
    store.save(proposed)
    return (
        cursors.get_latest_cursors(data["cursor_saves"])
        .withColumnRenamed("cursor", "saved_cursor")
        .join(proposed.withColumnRenamed("cursor", "proposed_cursor"), "feed", "full")
        .join(store.read().withColumnRenamed("cursor", "next_cursor"), "feed", "left")
    )


def cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost cursor store from the landed entries, and read it as the next run would."""
    path = new_scratch_path(spark, "cursors")
    dated_entries = cursors.with_published_day(
        filter_non_null_ids(Dataset(spark, data_dir)["feed_entries"])
    )
    CursorStore(spark, path).save(cursors.propose_cursors(dated_entries, "polled_at"))
    return CursorStore(spark, path).read().withColumnRenamed("cursor", "last_processed")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by poll and id, taking all fields from the last occurrence."""
    entries = Dataset(spark, data_dir)["feed_entries"]
    return keep_last_per_poll(entries.select("poll_id", "id", "seq", *CONTENT_FIELDS))


def anti_join_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows whose id is not in the article table, keeping duplicates and null ids."""
    data = Dataset(spark, data_dir)
    incoming = data["feed_entries"].select(*ENTRY_KEY, "feed", "id", "title")
    return filter_new_keys(incoming, data["stored_articles"], ["id"])


def keep_columns(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (*ARTICLE_FIELDS, "lang"),
) -> DataFrame:
    """Select the entry key and the given fields, filling missing columns with null."""
    entries = deduplicate_entries(Dataset(spark, data_dir)["feed_entries"])
    return reshape.keep(entries, [*ENTRY_KEY, *fields])


def normalize_columns(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("title", "description", "author"),
) -> DataFrame:
    """Normalize the given entry fields to ASCII, converting missing and empty values to null."""
    entries = deduplicate_entries(Dataset(spark, data_dir)["feed_entries"])
    return reshape.keep(reshape.normalize(entries, fields), [*ENTRY_KEY, "id", *fields])


def expand_columns(
    spark: SparkSession, data_dir: str, parents: Sequence[str] = ("origin", "media")
) -> DataFrame:
    """Return each entry's nested columns, followed by their flattened leaf fields."""
    entries = deduplicate_entries(Dataset(spark, data_dir)["feed_entries"])
    leaf_columns = reshape.get_leaf_columns(entries.schema, parents)
    return reshape.keep(
        reshape.expand(entries, parents), [*ENTRY_KEY, "id", *parents, *leaf_columns]
    )


def transform_records(
    spark: SparkSession,
    data_dir: str,
    spec: ColumnSpec = ColumnSpec(
        (*ARTICLE_FIELDS, "lang"), ("title", "author"), ("origin",)
    ),
) -> DataFrame:
    """Apply a full column specification (keep, normalize and expand) to each entry."""
    return spec.apply(
        deduplicate_entries(Dataset(spark, data_dir)["feed_entries"]), carry=ENTRY_KEY
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry's schemaless JSON ``extras`` to one row per leaf, keyed by its path."""
    entries = Dataset(spark, data_dir)["feed_entries"].filter(col("extras").isNotNull())
    return reshape.flatten_dynamic_column(
        entries.select(*ENTRY_KEY, "extras").distinct(), "extras"
    )


def transliterate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each stored article's title and description from any script to ASCII."""
    title = col("title")
    description = col("description")
    return Dataset(spark, data_dir)["stored_articles"].select(
        "id",
        to_ascii(title).alias("title_ascii"),
        to_ascii(description).alias("description_ascii"),
        (text.has_non_ascii(title) | text.has_non_ascii(description)).alias("changed"),
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each stored article's title and description, preserving other scripts."""
    return Dataset(spark, data_dir)["stored_articles"].select(
        "id",
        text.without_accents(col("title")).alias("title_folded"),
        text.without_accents(col("description")).alias("description_folded"),
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored article to a message key and JSON value, both cast to strings."""
    messages = encode(Dataset(spark, data_dir)["stored_articles"])
    return messages.select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def decode_messages(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Return each message's decode outcome and fields; quarantine malformed ones as raw bytes."""
    is_malformed = col("outcome") == "malformed"
    messages = decode(Dataset(spark, data_dir)["topic_messages"], fields)
    decoded = materialize(
        messages.withColumn("msg_value", when(is_malformed, col("msg_value")))
    )
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.messages.append(
        decoded.filter(is_malformed).withColumn("reason", col("outcome"))
    )
    return reshape.keep(decoded, [*POSITION_KEY, "outcome", *fields])
