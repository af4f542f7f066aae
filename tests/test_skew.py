"""Check that skew handling spreads hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    least,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from feedloom.operators import ordered
from feedloom.operators.skew import (
    PARTS_PER_TASK,
    parts_per_key,
    salted_join,
    get_shuffle_partitions,
)
from tests.helpers import assert_same_rows, physical_plan, collect_records

N_ROWS = 60_000


@pytest.fixture
def uncoalesced(spark, without_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share the same key and time."""
    is_hot = col("id") % 2 == 0
    return spark.range(N_ROWS, numPartitions=16).select(
        when(is_hot, -1).otherwise(col("id")).alias("key"), lit(0).alias("time"), "id"
    )


def largest_task_share(df, computed_column):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(computed_column)
    )
    return max(row["n"] for row in partition_counts_df.collect()) / N_ROWS


def random_rows(spark, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 2, 3]),
            n,
            rng.choice([None] * 5 + [rng.randrange(99)]),
        )
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "key string, time int, n int, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcast, how):
    df = random_rows(
        spark, ["hot"] * 9 + ["unmatched"] * 6 + [None] * 6 + list("abcdef")
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, x int"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how),
        collect_records(df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_identical_rows(spark, uncoalesced, skewed):
    keys_df = skewed.select("key")
    lookup_df = spark.range(-1, N_ROWS).select(
        col("id").alias("key"), col("id").alias("x")
    )
    assert largest_task_share(keys_df.join(lookup_df, "key"), "x") > 0.5
    assert largest_task_share(salted_join(keys_df, lookup_df, ["key"]), "x") < 0.25


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, uncoalesced, skewed
):
    lookup_df = spark.range(-1, N_ROWS).select(
        col("id").alias("key"), col("id").alias("x")
    )
    assert (
        largest_task_share(salted_join(skewed.coalesce(1), lookup_df, ["key"]), "x")
        < 0.25
    )


def test_salted_join_broadcasts_small_lookup(spark, skewed):
    joined_df = salted_join(
        skewed, spark.range(-1, 5).toDF("key"), ["key"], "left_anti"
    )
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError):
        salted_join(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_lookup_replication_is_bounded_by_shuffle_partitions(spark):
    all_hot_df = spark.range(700).select((col("id") % 7).alias("key"))
    [n_replicas] = (
        all_hot_df.distinct().agg(F.sum(parts_per_key(all_hot_df, ["key"]))).first()
    )
    assert 7 < n_replicas <= 2 * PARTS_PER_TASK * get_shuffle_partitions(all_hot_df)


def test_uniform_or_empty_input_has_no_hot_keys(skewed):
    assert parts_per_key(skewed, ["id"]) is None
    assert parts_per_key(skewed.filter("false"), ["key"]) is None


@pytest.mark.parametrize(
    "keys", [["hot"] * 9 + [None] * 6 + list("abcdef"), list(map(str, range(40)))]
)
def test_running_aggregates_match_window_functions(spark, keys):
    df = random_rows(spark, keys)
    value = col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("total"),
        F.max(value).over(preceding_window).alias("greatest"),
        last(value, ignorenulls=True).over(preceding_window).alias("latest"),
    )
    result_df = ordered.with_running_aggregates(
        df,
        ["key"],
        ["time", "n"],
        total=ordered.total(value),
        greatest=ordered.greatest(value),
        latest=ordered.latest(value),
    )
    assert_same_rows(result_df, collect_records(expected_df))


def test_running_aggregates_distribute_hot_key(uncoalesced, skewed):
    result_df = ordered.with_running_aggregates(
        skewed, ["key"], ["time", "id"], n_before=ordered.total(lit(1))
    )
    assert largest_task_share(result_df, "n_before") < 0.25
    assert result_df.filter("key = -1 AND n_before * 2 <> id").isEmpty()


@pytest.mark.parametrize("min_hot_rows", [0, 10**6])
def test_row_numbering_removes_duplicates_without_gaps(spark, min_hot_rows):
    df = random_rows(spark, ["hot"] * 9 + [None] * 6 + list("abcdef"))
    row_index = row_number().over(Window.partitionBy("key").orderBy("time", "n")) - 1
    duplicated_df = df.union(df.filter("n % 3 = 0"))
    result_df = ordered.deduplicate_and_number(
        duplicated_df, ["key"], ["time", "n"], min_hot_rows
    )
    assert_same_rows(result_df, collect_records(df.withColumn("_n", row_index)))


def test_detects_hot_key_at_end_of_large_partition(spark):
    df = spark.range(300_000, numPartitions=1).select(
        least("id", lit(200_000)).alias("key")
    )
    hot_keys_df = df.filter(parts_per_key(df, ["key"]) > 1).distinct()
    assert hot_keys_df.collect() == [(200_000,)]


def test_row_numbering_skips_skew_scan_for_small_input(spark):
    unreadable_df = spark.range(9).select(
        "id", raise_error("scanned").cast("long").alias("key")
    )
    assert ordered.deduplicate_and_number(unreadable_df, ["key"], ["id"]).columns == [
        "id",
        "key",
        "_n",
    ]


def test_row_numbering_distributes_hot_key(uncoalesced, skewed):
    numbered_df = ordered.deduplicate_and_number(
        skewed, ["key"], ["time", "id"], min_hot_rows=1000
    )
    assert largest_task_share(numbered_df, "_n") < 0.25


def test_salted_join_skips_skew_scan_for_small_lookup(spark):
    unreadable_df = spark.range(9).select(
        raise_error("scanned").cast("long").alias("key")
    )
    assert salted_join(unreadable_df, spark.range(5).toDF("key"), ["key"]).columns == [
        "key"
    ]
