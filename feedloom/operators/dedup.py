"""Deduplicate rows by key and filter out keys that are already stored."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from feedloom.operators.skew import salted_join
from feedloom.schemas import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row for each key, preserving null values."""
    return _one_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the entire last row for each key, preserving null values."""
    return _one_per_key(df, keys, order, max_by)


def filter_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Duplicate and null keys are preserved."""
    return salted_join(df, existing.select(*keys), keys, "left_anti").select(
        *df.columns
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that violate a primary key, with a ``reason`` and ``n_same_key`` count."""
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_same_key"))
        .filter(col("n_same_key") > 1)
    )
    duplicates = salted_join(df, duplicate_keys, [key]).withColumn(
        "reason", lit("duplicate_key")
    )
    null_key_rows = df.filter(col(key).isNull()).withColumn("reason", lit("null_key"))
    return null_key_rows.unionByName(duplicates, allowMissingColumns=True)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so each task shuffles one row per key."""
    value_columns = [quoted(column) for column in df.columns if column not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_winner")
    deduped = df.groupBy(*keys).agg(selected_row).select(*keys, "_winner.*")
    return deduped.select(*map(quoted, df.columns))
