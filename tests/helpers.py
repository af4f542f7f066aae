"""Helpers for converting and comparing small results across Spark, DuckDB and Python."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.definitions import sql_for


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return _cast_to_utc(df.toArrow()).to_pylist()


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row.values()) for row in collect_records(df))


def table(data_dir: str, name: str) -> list[dict]:
    return _cast_to_utc(pq.read_table(f"{data_dir}/{name}.parquet")).to_pylist()


def sql(data_dir: str, statement: str) -> list[dict]:
    return sql_table(data_dir, statement).to_pylist()


def sql_table(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return _cast_to_utc(pa.table(connection.sql(statement)))


def run_reference_query(data_dir: str, query: Callable) -> list[dict]:
    return sql(data_dir, sql_for(query))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    results = collect_records(df.select("n", column_fn(col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    actual_counts = Counter(
        map(
            _to_hashable,
            collect_records(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _cast_to_utc(arrow_table: pa.Table) -> pa.Table:
    timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(timestamp_type) if pa.types.is_timestamp(f.type) else f
        for f in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(fields))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in sorted(value.items()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
