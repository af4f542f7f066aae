"""Registry of built-in queries, keyed by name.

A query is a function that takes ``(spark, data_dir)``, reads the dataset in that directory and
returns a DataFrame. Any files it writes go to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from feedloom import models, plans, reports, sketches, streaming


def _discover_queries() -> Iterator[Callable[..., DataFrame]]:
    for package in (plans, streaming, reports, sketches, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(importlib.import_module(module_info.name)).values():
                is_defined_in_module = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_defined_in_module
                    and "data_dir" in inspect.signature(member).parameters
                ):
                    yield member


QUERIES = {query.__name__: query for query in _discover_queries()}
