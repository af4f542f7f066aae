"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ÉTÉ\xa0Été 北京😀 \x00\x1c",
    "x" * 100_000,
]
# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "row",
    "words",
    "lines",
    "node",
    "kept",
    "number",
    "_salt",
    "a.b",
]
_SYLLABLES = "an er in on th re ed es st nd ti ou ble ing ly mo ka su vi lo".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns operators must preserve."""
    arrow_table = spark.createDataFrame(list(rows), schema).toArrow()
    extra_columns = [lit(7).alias(name) for name in CLASHING_COLUMNS]
    return spark.createDataFrame(arrow_table).coalesce(3).select("*", *extra_columns)
