"""Per-feed cursors: high-water marks on the publication day for incremental loads.

Only items published strictly after the cursor pass the filter. The cursor is therefore set one
day before the latest publication day, so the next run still picks up later items from that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_set,
    date_sub,
    desc,
    forall,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from feedloom.functions.dates import parse_iso_date, publication_day, utc_day
from feedloom.operators import ordered
from feedloom.operators.dedup import last_per_key
from feedloom.operators.skew import salted_join
from feedloom.workspace import Materialize

LOOKBACK_DAYS = 1


def get_latest_cursors(state: DataFrame) -> DataFrame:
    """Return each feed's ``cursor`` as its maximum valid saved date, so it never regresses."""
    return state.groupBy("feed").agg(
        F.max(parse_iso_date(col("last_processed"))).alias("cursor")
    )


def with_published_day(df: DataFrame) -> DataFrame:
    return df.withColumn("published_day", publication_day(col("published")))


def passes_cursor(cursor: Column) -> Column:
    """Return true if ``published_day`` is after the cursor, or if either is null."""
    return coalesce(col("published_day") > cursor, lit(True))


def non_future_published_day(seen_at: str) -> Column:
    """Return ``published_day``, or null if it is after the day the item was seen.

    A single future-dated item would otherwise block its feed until that date.
    """
    day = col("published_day")
    return when(day <= utc_day(col(seen_at)), day)


def filter_by_cursor(items: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the rows that pass their feed's cursor, with a ``cursor`` column added."""
    return salted_join(items, cursors, ["feed"], "left").filter(
        passes_cursor(col("cursor"))
    )


def propose_cursors(
    items: DataFrame, seen_at: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each feed's candidate ``cursor``, or null if none of its items has a valid date."""
    latest_day = F.max(non_future_published_day(seen_at))
    return items.groupBy("feed").agg(
        date_sub(latest_day, lookback_days).alias("cursor")
    )


def filter_by_running_cursor(
    items: DataFrame,
    initial_cursors: DataFrame | None,
    *,
    step: Sequence[str],
    poll: str,
    seen_at: str,
    materialize: Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Filter and deduplicate many steps at once, as if the cursors had advanced after each.

    ``step`` lists the columns that order the steps, each a run day or a single document. Within a
    step, items are filtered by their feed's cursor and deduplicated to the last per poll and id.
    The remaining items then advance the cursor. Returns those items and the final cursor of each
    feed in ``items``.
    """
    step_keys = ["feed", *step]
    dedup_keys = list(dict.fromkeys([*step, poll, "id"]))
    cursors = _cursor_per_step(
        items, initial_cursors, step, dedup_keys, seen_at, materialize
    )
    joined = salted_join(items, cursors.select(*step_keys, "cursor"), step_keys)
    deduped = last_per_key(
        joined.filter(passes_cursor(col("cursor"))).drop("cursor"), dedup_keys, ["seq"]
    )
    final_cursors = cursors.groupBy("feed").agg(
        F.max(greatest("cursor", "earned")).alias("cursor")
    )
    return deduped, final_cursors


def _cursor_per_step(
    items: DataFrame,
    initial_cursors: DataFrame | None,
    step: Sequence[str],
    dedup_keys: Sequence[str],
    seen_at: str,
    materialize: Materialize,
) -> DataFrame:
    """Return the starting ``cursor`` and candidate next cursor (``earned``) per feed and step.

    The cursor is a running maximum, complicated by duplicates. The last occurrence of an id in a
    poll can always be included: if it is filtered out, it is too old to advance the cursor. An
    earlier occurrence counts only when the cursor filters out all later ones. The maximum is
    therefore computed over last occurrences first. The few earlier occurrences that could still
    raise it are then folded in order, and the maximum is recomputed.
    """
    step_keys = ["feed", *step]
    proposal = date_sub(non_future_published_day(seen_at), LOOKBACK_DAYS).alias(
        "proposal"
    )
    # After aggregation, a window partition has one row per publication day, not one per duplicate.
    later_rows = Window.partitionBy(*dedup_keys).orderBy(desc("seq"))
    later_rows = later_rows.rowsBetween(Window.unboundedPreceding, -1)
    versions = materialize(
        items.groupBy("feed", *dedup_keys, "published_day", proposal)
        .agg(F.max("seq").alias("seq"))
        .withColumn(
            "needs", F.max(coalesce("published_day", lit(date.max))).over(later_rows)
        )
    )

    def compute_cursors(proposals: DataFrame) -> DataFrame:
        steps = proposals.groupBy(*step_keys).agg(F.max("earned").alias("earned"))
        return materialize(_running_cursor(materialize(steps), initial_cursors, step))

    last_proposal = when(col("needs").isNull(), col("proposal"))
    cursors = compute_cursors(
        versions.select(*step_keys, last_proposal.alias("earned"))
    )
    next_cursor = greatest("cursor", "earned")
    duplicates = salted_join(versions.filter("needs < proposal"), cursors, step_keys)
    candidates = duplicates.filter(
        ~greatest("proposal", next_cursor).eqNullSafe(next_cursor)
    )
    advances = materialize(_filter_cursor_advances(candidates, step))
    if advances.isEmpty():
        return cursors
    return compute_cursors(cursors.select(*step_keys, "earned").unionByName(advances))


def _filter_cursor_advances(candidates: DataFrame, step: Sequence[str]) -> DataFrame:
    """Keep candidates that advance the cursor and whose step starts with it at ``needs`` or later."""
    record = struct(struct(*step).alias("step"), "cursor", "needs", "proposal")
    by_feed = candidates.groupBy("feed").agg(
        sort_array(collect_set(record)).alias("offers")
    )

    def append_if_advancing(acc: Column, candidate: Column) -> Column:
        earlier = F.filter(acc, lambda other: other["step"] < candidate["step"])
        effective_cursor = greatest(candidate["cursor"], array_max(earlier["proposal"]))
        is_higher = forall(acc, lambda other: other["proposal"] < candidate["proposal"])
        advances_cursor = is_higher & (effective_cursor >= candidate["needs"])
        return when(advances_cursor, array_append(acc, candidate)).otherwise(acc)

    empty = array().cast(by_feed.schema["offers"].dataType.simpleString())
    advances = by_feed.select(
        "feed", inline(aggregate("offers", empty, append_if_advancing))
    )
    return advances.select("feed", "step.*", col("proposal").alias("earned"))


def _running_cursor(
    steps: DataFrame, initial_cursors: DataFrame | None, step: Sequence[str]
) -> DataFrame:
    cursors = ordered.with_running_aggregates(
        steps, ["feed"], step, cursor=ordered.greatest(col("earned"))
    )
    if initial_cursors is None:
        return cursors
    initial = initial_cursors.select("feed", col("cursor").alias("initial"))
    joined = salted_join(cursors, initial, ["feed"], "left", keys_from=steps)
    return joined.withColumn("cursor", greatest("cursor", "initial")).drop("initial")
