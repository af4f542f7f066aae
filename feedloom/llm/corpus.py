"""Shared helpers for corpus operators: table reads, row keys, tokenization and size-aware joins.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Operators select the columns
that they need before they add their own, so other columns may have any name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from feedloom.operators.skew import salted_join

WHITESPACE_CLASS = r"\x20\x09-\x0D"
MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of one row key in a broadcast table.
KEY_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a row key from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    extra_values = [to_json(struct(*extra_columns))] if extra_columns else []
    return struct(doc_id(), xxhash64(text_or_empty(), *extra_values).alias("content"))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z. ``lower`` is much faster, but is only equivalent on ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_words(text: Column, separators: str = WHITESPACE_CLASS) -> Column:
    """Split text on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def index_range(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, which is empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def ngram_hashes(words: Column, size: int) -> Column:
    """Hash each n-gram of ``size`` words to 64 bits. Bind ``words`` first, as it is reused."""
    return transform(
        index_range(F.size(words) - size + 1),
        lambda start: xxhash64(
            words[start], *(words[start + n] for n in range(1, size))
        ),
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, lookup_bytes: int
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough; otherwise a salted join for skew."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def exclude_keys(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single-column ``keys_df``, leaving rows unchanged.

    ``keys_df`` is read twice, so it should be materialized. If it is small, no text is shuffled.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    n_bytes = keys_df.count() * KEY_BYTES
    return join_lookup(
        keyed_df, keys_df.toDF("key"), ["key"], "left_anti", n_bytes
    ).select("row.*")
