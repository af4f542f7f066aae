from collections import Counter

from feedloom.operators.dedup import (
    find_key_violations,
    first_per_key,
    last_per_key,
    filter_new_keys,
)
from tests.helpers import physical_plan, collect_row_counts


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "id string")


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(0, "a", "x"), (1, "b", "y"), (2, "a", None)], "seq int, id string, t string"
    )
    assert set(collect_row_counts(last_per_key(df, ["id"], ["seq"]))) == {
        (2, "a", None),
        (1, "b", "y"),
    }
    assert set(collect_row_counts(first_per_key(df, ["id"], ["seq"]))) == {
        (0, "a", "x"),
        (1, "b", "y"),
    }
    assert "partial_max_by" in physical_plan(last_per_key(df, ["id"], ["seq"]))


def test_filter_new_keys_keeps_duplicates_and_nulls(spark):
    new_df = filter_new_keys(
        ids(spark, "a", "b", "b", "A", None), ids(spark, "a", None), ["id"]
    )
    assert collect_row_counts(new_df) == Counter({("b",): 2, ("A",): 1, (None,): 1})


def test_reports_duplicate_and_null_keys(spark):
    violations_df = find_key_violations(ids(spark, "a", "", "", None), "id")
    assert collect_row_counts(violations_df) == Counter(
        {("", "duplicate_key", 2): 2, (None, "null_key", None): 1}
    )
