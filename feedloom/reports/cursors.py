"""Cursor audits: late-arriving articles dropped by the cursor filter, and invalid cursor state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    struct,
    zeroifnull,
)

from feedloom.functions.dates import parse_iso_date, utc_day
from feedloom.operators import ordered
from feedloom.operators.cursors import (
    LOOKBACK_DAYS,
    non_future_published_day,
    passes_cursor,
    with_published_day,
)
from feedloom.operators.entries import lookup_full_entries, filter_non_null_ids
from feedloom.operators.skew import salted_join
from feedloom.schemas import ENTRY_KEY, ENTRY_ORDER
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize


def cursor_loss_audit(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return late-arriving articles that the cursor filters out of every poll of every feed."""
    entries = Dataset(spark, data_dir)["feed_entries"]
    cursor = _cursor(lookback_days)
    entry_struct = struct(*ENTRY_ORDER, "published_day", cursor.alias("cursor_day"))
    dropped_articles = materialize(
        _with_previous_max_day(entries)
        .groupBy("id")
        .agg(
            bool_or(passes_cursor(cursor)).alias("gets_through"),
            F.min(entry_struct).alias("first"),
            count("*").alias("n_entries"),
        )
        .filter(~col("gets_through"))
        .select("id", "first.*", "n_entries")
    )
    return lookup_full_entries(
        entries.select(*ENTRY_KEY, "feed", "title"), dropped_articles
    ).select(
        "id", "feed", "polled_at", "title", "published_day", "cursor_day", "n_entries"
    )


def lookback_tradeoff(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (0, 1, 2, 3, 7)
) -> DataFrame:
    """For each lookback in days, count entries passed or blocked and ids loaded or lost."""
    dated_entries = _with_previous_max_day(Dataset(spark, data_dir)["feed_entries"])
    per_id = dated_entries.groupBy("id").agg(
        count("*").alias("n_entries"),
        *[
            count_if(passes_cursor(_cursor(days))).alias(f"n_passed_{days}")
            for days in lookbacks
        ],
    )

    def build_metrics(days: int) -> Column:
        n_passed = col(f"n_passed_{days}")
        return struct(
            lit(days).alias("lookback_days"),
            zeroifnull(F.sum(n_passed)).alias("n_passed"),
            zeroifnull(F.sum(col("n_entries") - n_passed)).alias("n_blocked"),
            count_if(n_passed > 0).alias("n_ids_loaded"),
            count_if(n_passed == 0).alias("n_ids_lost"),
        )

    totals = per_id.agg(array(*map(build_metrics, lookbacks)).alias("outcomes"))
    return totals.select(inline("outcomes"))


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable and backward cursor saves per feed, and flag future-dated cursors."""
    day = col("day")
    saves = Dataset(spark, data_dir)["cursor_saves"].distinct()
    parsed_saves = saves.withColumn("day", parse_iso_date(col("last_processed")))
    # Break timestamp ties by date so simultaneous saves do not count as regressions of each other.
    order_by = ["saved_at", "day"]
    with_running_max = ordered.with_running_aggregates(
        parsed_saves, ["feed"], order_by, best=ordered.greatest(day)
    )
    return with_running_max.groupBy("feed").agg(
        count("*").alias("n_saves"),
        count_if(col("last_processed").isNotNull() & day.isNull()).alias(
            "n_unreadable"
        ),
        count_if(day < col("best")).alias("n_backward"),
        F.max(day).alias("saved_cursor"),
        coalesce(F.max(day) > utc_day(F.max("saved_at")), lit(False)).alias("is_ahead"),
    )


def _with_previous_max_day(entries: DataFrame) -> DataFrame:
    """Deduplicate and add ``newest_day``, the feed's max publication date on earlier poll days."""
    poll_day = utc_day(col("polled_at")).alias("poll_day")
    columns = [*ENTRY_ORDER, "feed", "id", poll_day, "published_day"]
    dated_entries = materialize(
        with_published_day(filter_non_null_ids(entries)).select(columns).distinct()
    )
    daily_max = dated_entries.groupBy("feed", "poll_day").agg(
        F.max(non_future_published_day("polled_at")).alias("newest")
    )
    # Pre-aggregation limits the window to one row per feed and day, regardless of entry volume.
    feed_window = Window.partitionBy("feed").orderBy("poll_day")
    newest_day = F.max("newest").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max = daily_max.select("feed", "poll_day", newest_day.alias("newest_day"))
    return salted_join(dated_entries, previous_max, ["feed", "poll_day"])


def _cursor(lookback_days: int) -> Column:
    return date_sub("newest_day", lookback_days)
