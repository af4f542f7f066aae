"""Approximate topic traffic statistics: most frequently resent articles and message sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    spark_partition_id,
)

from feedloom.functions.dates import utc_day
from feedloom.operators.entries import filter_non_null_ids
from feedloom.operators.messages import decode, value_bytes
from feedloom.sources.dataset import Dataset

# Pre-aggregate each topic's sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256
# The relative rank error of the quantiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approx_most_resent_ids(
    spark: SparkSession, data_dir: str, threshold_divisor: int = 1000
) -> DataFrame:
    """Return the most frequently resent ids (heavy hitters) per topic, with estimated counts.

    Includes every resent id with more than ``1 / threshold_divisor`` of a topic's messages, and
    none with less than half that share. Counts are overestimated by less than a quarter of the
    threshold, and are exact when a topic has few distinct ids.
    """
    ids = filter_non_null_ids(
        decode(Dataset(spark, data_dir)["topic_messages"], ["id"])
    )
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    n_counters = 16 * threshold_divisor
    partial_sketches = ids.groupBy("topic", spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(id, {n_counters})").alias("sketch"),
        count("*").alias("n"),
    )
    merged_sketches = partial_sketches.groupBy("topic").agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("n_topic_messages"),
    )
    candidates = expr(f"approx_top_k_estimate(sketch, {2 * threshold_divisor})")
    frequent_items = inline(candidates).alias("id", "n_estimate")
    estimate = col("n_estimate")
    return merged_sketches.select("topic", frequent_items, "n_topic_messages").filter(
        (estimate > 1) & (estimate * threshold_divisor > col("n_topic_messages"))
    )


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact totals and approximate quantiles of message value size per topic and day."""
    percentiles = (50, 95, 99)
    size = value_bytes()
    quantiles = percentile_approx(
        size, [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    messages = Dataset(spark, data_dir)["topic_messages"].filter(
        col("msg_value").isNotNull()
    )
    return messages.groupBy(
        "topic", utc_day(col("appended_at")).alias("appended_day")
    ).agg(
        count("*").alias("n_messages"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        *[
            quantiles[index].alias(f"p{pct}_bytes")
            for index, pct in enumerate(percentiles)
        ],
    )
