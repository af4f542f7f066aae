"""Skew-resistant running aggregates over each key's ordered rows.

A window shuffles all rows of a key to a single task. To avoid this, hot keys are first split into
consecutive slices. The window runs within each slice, and one summary row per slice carries the
running value over from the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    get,
    lag,
    last,
    lit,
    max_by,
    pmod,
    rank,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.operators.skew import (
    PARTS_PER_TASK,
    parts_per_key,
    get_shuffle_partitions,
)

_SAMPLES_PER_SLICE = 2_000


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate a value over rows and merge the results of consecutive slices."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda column, _position: F.sum(column),
        combine=lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def greatest(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(
        value,
        accumulate=F.max,
        summarize=lambda column, _position: F.max(column),
        combine=F.greatest,
    )


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that takes the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        accumulate=lambda column: last(column, ignorenulls=True),
        summarize=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    The key and order columns are read several times, so materialize expensive input first.
    """
    n_parts = parts_per_key(df, keys)
    if n_parts is None:
        window = _preceding_rows_window(keys, order)
        return df.withColumns(
            {
                name: agg.combine(lit(None), agg.accumulate(agg.value).over(window))
                for name, agg in aggregates.items()
            }
        )

    keyed = df.withColumn("_key", struct(*keys))
    is_hot, position = n_parts > 1, struct(*order)
    sliced = _with_slice(keyed, is_hot, position)
    carryover = _compute_slice_carryover(sliced.filter(is_hot), position, aggregates)
    window = _preceding_rows_window([*keys, "_slice"], order)
    return sliced.join(broadcast(carryover), ["_key", "_slice"], "left").select(
        *df.columns,
        *[
            agg.combine(
                col(f"_carried_{name}"), agg.accumulate(agg.value).over(window)
            ).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def deduplicate_and_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_hot_rows: int = 100_000,
) -> DataFrame:
    """Deduplicate on the key and order columns, and add ``_n``, a zero-based row number per key.

    Duplicates are adjacent once sorted, so the other columns are shuffled only once. Keys with
    fewer than ``min_hot_rows`` rows are not sliced, as they do not justify the extra passes.
    """
    n_parts = parts_per_key(df, keys, min_hot_rows)
    position = struct(*order)
    sliced = df.withColumns({"_slice": lit(0), "_carried": lit(0)})
    if n_parts is not None:
        sliced = _with_slice(
            df.withColumn("_key", struct(*keys)), n_parts > 1, position
        )
        hot_positions = (
            sliced.filter(n_parts > 1).select("_key", "_slice", *order).distinct()
        )
        offset = (
            F.sum("count")
            .over(_preceding_rows_window(["_key"], ["_slice"]))
            .alias("_carried")
        )
        offsets = (
            hot_positions.groupBy("_key", "_slice")
            .count()
            .select("_key", "_slice", offset)
        )
        sliced = sliced.join(broadcast(offsets), ["_key", "_slice"], "left")
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    row_index = zeroifnull("_carried").cast("bigint") + dense_rank().over(window) - 1
    is_first = row_number().over(window) == rank().over(window)
    numbered = sliced.withColumns({"_n": row_index, "_is_first": is_first})
    return numbered.filter("_is_first").select(*df.columns, "_n")


def attach_labels(
    df: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_hot_rows: int = 1_000,
) -> DataFrame:
    """Match each label to one row by key and order, and add the label's other columns to it.

    Labels must be unique by key and order. Joining on both would spread a key's rows across
    partitions. This shuffles once by key, keeping them co-located; only hot keys span several tasks.
    """
    join_keys = [*keys, *order]
    position = struct(*order)
    label = struct(*[column for column in labels.columns if column not in join_keys])
    combined = df.unionByName(
        labels.select(*join_keys, label.alias("_label")), allowMissingColumns=True
    )
    n_parts = parts_per_key(df, keys, min_hot_rows)
    salt = lit(0) if n_parts is None else pmod(xxhash64(position), n_parts)
    label_first = Window.partitionBy(*keys, "_part").orderBy(
        *order, col("_label").isNull()
    )
    matched_label = when(
        lag(position).over(label_first) == position, lag("_label").over(label_first)
    )
    labelled = combined.withColumn("_part", salt).withColumn("_label", matched_label)
    return labelled.filter(col("_label").isNotNull()).select(*df.columns, "_label.*")


def slice_evenly(
    df: DataFrame, order: Sequence[str], n_rows: int, slice_size: int
) -> DataFrame:
    """Add ``_slice``, a zero-based index over consecutive ranges of about ``slice_size`` rows.

    The input is not repartitioned. Only a sample of the order columns is shuffled, and one boundary
    per slice is broadcast. Sampling affects the sizes of the slices, never their order.
    """
    n_slices = math.ceil(n_rows / slice_size)
    position = struct(*order)
    stride = math.ceil(slice_size / _SAMPLES_PER_SLICE)
    boundaries = (
        df.select(position.alias("position"))
        .filter(xxhash64("position") % stride == 0)
        .repartitionByRange(n_slices, "position")
        .withColumn("_slice", spark_partition_id())
        .filter("_slice > 0")
        .groupBy("_slice")
        .agg(F.min("position").alias("cut"))
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
    )
    return _find_slice_index(
        df.crossJoin(broadcast(boundaries)), position, n_slices - 1
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice(df: DataFrame, is_hot: Column, position: Column) -> DataFrame:
    """Split each hot key into consecutive slices numbered from 0. Other keys get one slice."""
    # Sample boundaries by hash so that slices are balanced even when positions are clustered.
    # There are at most n_boundaries, which limits the size of this broadcast and the carryover's.
    n_boundaries = PARTS_PER_TASK * get_shuffle_partitions(df) - 1
    row_hash = xxhash64("_key", position)
    boundaries = (
        df.filter(is_hot)
        .groupBy(pmod(row_hash, lit(n_boundaries)))
        .agg(F.min(struct(row_hash, "_key", position.alias("position"))).alias("cut"))
        .groupBy("cut._key")
        .agg(sort_array(collect_list("cut.position")).alias("_cuts"))
    )
    return _find_slice_index(
        df.join(broadcast(boundaries), "_key", "left"), position, n_boundaries
    )


def _find_slice_index(df: DataFrame, position: Column, n_boundaries: int) -> DataFrame:
    """Add ``_slice``, the number of ``_cuts`` boundaries at or before the row, by binary search."""
    sliced = df.withColumn("_slice", lit(0))
    for bit in reversed(range(n_boundaries.bit_length())):
        probe = col("_slice") + 2**bit
        is_reached = get("_cuts", probe - 1) <= position
        sliced = sliced.withColumn(
            "_slice", when(is_reached, probe).otherwise(col("_slice"))
        )
    return sliced.drop("_cuts")


def _compute_slice_carryover(
    hot_rows: DataFrame, position: Column, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    summaries = hot_rows.groupBy("_key", "_slice").agg(
        *[
            agg.summarize(agg.value, position).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    window = _preceding_rows_window(["_key"], ["_slice"])
    return summaries.select(
        "_key",
        "_slice",
        *[
            agg.accumulate(col(name)).over(window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
