"""Hot key detection and salting for skewed joins and writes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from feedloom.schemas import quoted

# Salt buckets are hashed to tasks, so keep them smaller than a task's share to balance the load.
PARTS_PER_TASK = 4
# Each task samples this many leading rows in full, then later rows at a decreasing rate.
FULL_SAMPLE_ROWS = 1024
_TASKS_PER_SAMPLE_TASK = 16

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_COLUMN_TYPES = ("int", "bigint", "string", "binary", "date", "timestamp")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def parts_per_key(
    df: DataFrame, keys: Sequence[str], min_rows: int = 0
) -> Column | None:
    """Return the salt bucket count for each row's key (1 unless hot), or None if no key is hot.

    A key is hot if it exceeds the average shuffle partition size and has at least ``min_rows``
    rows. The result only affects the plan, so it is estimated from a sample of the key columns.
    Fewer than ``n_partitions`` keys can each hold more than ``1 / n_partitions`` of the rows, and
    bucket counts scale with each key's share, so the partition count bounds both for any input.
    If ``min_rows`` is set, input small enough to broadcast is neither sampled nor split.
    """
    if min_rows and _fits_broadcast(df):
        return None
    key_hash = xxhash64(*keys)
    n_partitions = get_shuffle_partitions(df)
    sample = _weighted_sample(df.select(key_hash.alias("key_hash")))
    counts = sample.rollup("key_hash").agg(
        F.sum("weight").alias("n"), count("*").alias("seen")
    )
    repeated_keys = counts.filter("seen > 1").coalesce(
        math.ceil(n_partitions / _TASKS_PER_SAMPLE_TASK)
    )
    top_keys = repeated_keys.orderBy(desc("n"), "key_hash").limit(n_partitions + 1)
    n_rows_by_hash = dict(top_keys.select("key_hash", "n").collect())
    n_rows = n_rows_by_hash.pop(None, 0)

    # Round up to powers of two so the expression needs few set lookups, however many keys are hot.
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, n in sorted(n_rows_by_hash.items()):
        if (n_tasks := n * n_partitions / n_rows) > 1 and n >= min_rows:
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(n_tasks * PARTS_PER_TASK))
            ].append(hash_value)
    cases = [
        when(key_hash.isin(hashes), n_buckets)
        for n_buckets, hashes in hashes_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, on, how)``, salting hot keys of ``df`` to spread them across tasks.

    Only lookup rows with hot keys are replicated. A lookup within Spark's broadcast threshold is
    broadcast instead, in which case ``df`` is read only once. The join keys must have the same
    types on both sides. The salt hashes scalar columns of ``df``, so select the required columns
    first. If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``keys_from`` to sample it instead.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"A salted join is one of {_SALTABLE_JOIN_TYPES}, not {how!r}."
        )
    if df.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The key columns {list(on)} differ in type between the two sides."
        )
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    n_buckets = parts_per_key(df if keys_from is None else keys_from, on)
    if n_buckets is None:
        return df.join(lookup, list(on), how)
    salted = df.withColumn("_salt", _salt(df, n_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for writing, splitting hot keys across several partitions."""
    n_buckets = parts_per_key(df, keys)
    salted = df.withColumn(
        "_salt", lit(0) if n_buckets is None else _salt(df, n_buckets)
    )
    return salted.hint("rebalance", *keys, "_salt").drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """The optimizer's own test: its size estimate against ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _weighted_sample(df: DataFrame) -> DataFrame:
    """Sample rows with an inverse-probability ``weight``, without counting the input first.

    A task's n-th row is sampled with a probability of about ``FULL_SAMPLE_ROWS / n``, so a task
    with ten million rows emits about ten thousand.
    """
    numbered = df.withColumn("number", monotonically_increasing_id())
    index_in_partition = col("number").bitwiseAND((1 << 33) - 1)
    weighted = numbered.withColumn(
        "weight", floor(index_in_partition / FULL_SAMPLE_ROWS) + 1
    )
    return weighted.filter(pmod(xxhash64("number"), "weight") == 0).drop("number")


def _salt(df: DataFrame, n_buckets: Column) -> Column:
    """Compute a salt from the row's values and its input partition id, which spreads duplicates.

    Unlike a random salt, both inputs are deterministic across task retries.
    """
    hash_cols = [
        quoted(name) for name, dtype in df.dtypes if dtype in _SALT_COLUMN_TYPES
    ]
    return when(
        n_buckets > 1, pmod(F.hash(spark_partition_id(), *hash_cols), n_buckets)
    ).otherwise(0)
