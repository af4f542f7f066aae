"""Common views of the ingested poll history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from feedloom.operators.dedup import first_per_key, last_per_key
from feedloom.operators.skew import salted_join
from feedloom.schemas import ENTRY_KEY, ENTRY_ORDER

UNKNOWN_SECTION = "unknown"


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop re-ingested rows. Rows with the same poll and position are exact duplicates."""
    return entries.dropDuplicates(list(ENTRY_KEY))


def filter_non_null_ids(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id. The empty string is a valid id."""
    return df.filter(col("id").isNotNull())


def keep_last_per_poll(entries: DataFrame) -> DataFrame:
    """Deduplicate by poll and id, keeping the entry with the highest ``seq``."""
    return last_per_key(filter_non_null_ids(entries), ["poll_id", "id"], ["seq"])


def get_first_seen_entries(entries: DataFrame) -> DataFrame:
    """Return each id's last entry in its earliest poll, as an insert-only load would store it."""
    return first_per_key(keep_last_per_poll(entries), ["id"], ENTRY_ORDER)


def lookup_full_entries(entries: DataFrame, selected: DataFrame) -> DataFrame:
    """Join ``selected`` to the full entries on ``(poll_id, seq)``, keeping its extra columns.

    This lets a job filter on a few narrow columns and shuffle the article text at most once.
    """
    extra = [column for column in selected.columns if column not in entries.columns]
    return deduplicate_entries(
        salted_join(entries, selected.select(*ENTRY_KEY, *extra), ENTRY_KEY)
    )


def with_section(
    df: DataFrame,
    feeds: DataFrame,
    default: str | None = None,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the ``section_name`` of each row's feed, or ``default`` if it has none."""
    sections = feeds.select("feed", "section_name")
    joined = salted_join(df, sections, ["feed"], "left", keys_from=keys_from)
    return joined.withColumn("section_name", coalesce("section_name", lit(default)))
