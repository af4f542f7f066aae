"""Helpers that control how often and where an expensive expression is evaluated."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would
    reparse each document or message. A generator acts as an optimization barrier.
    """
    return explode(array(value))


def apply_arrow_udf(func: Callable[..., str], values: Column) -> Column:
    """Apply ``func`` as an Arrow UDF, skipping nulls so it runs only on the rows that need it."""

    @arrow_udf("string")
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if x is None else func(x) for x in batch.tolist()], "string"
        )

    return apply(values)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
