"""Remove boilerplate by deduplicating lines across documents, keeping them in the first only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    left,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from feedloom.functions.binding import evaluate_once
from feedloom.llm.corpus import WHITESPACE_CLASS, ascii_lower, row_key, text_or_empty
from feedloom.operators.skew import salted_join
from feedloom.workspace import materialize, scratch

_WHITESPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return each input ``row`` as a struct, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing A-Z. A line
    of at least ``min_length`` code points that appears in ``min_documents`` or more documents is
    dropped everywhere except in the document with the smallest ``doc_id``.

    A null or empty text is one empty line. Rows that share a ``doc_id`` count as one document,
    and each of them is returned. A row with a null ``doc_id`` is not counted and keeps all lines.

    Lines are shuffled as 128-bit hashes. The texts are shuffled at most once, to join them with
    the line positions to drop.
    """
    lines_to_drop = _find_lines_to_drop(docs, min_documents, min_length)
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    text = coalesce(col("row.text").cast("string"), lit(""))
    split_docs = keyed_docs.join(lines_to_drop, "key", "left").select(
        "row", "dropped", split(text, "\n").alias("lines")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(kept_positions, lambda i: col("lines")[i]), "\n"
    )
    return split_docs.select(
        "row",
        coalesce(deduped_text, text).alias("kept_text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return ``docs`` with texts deduplicated by :func:`dedup_lines` and ``n_chars`` updated.

    Rows left with only whitespace are dropped, which usually includes exact duplicates. Rows with
    no dropped lines are unchanged, even if their text is null or empty.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = col("n_dropped") == 0
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    deduped = dedup_lines(docs, min_documents, min_length)
    deduped = deduped.withColumn("kept_text", evaluate_once(col("kept_text")))
    retained_docs = deduped.filter(
        is_unchanged | col("kept_text").rlike(f"[^{WHITESPACE_CLASS}]")
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``dropped`` line positions for each row ``key`` that has lines to drop."""
    lines = docs.filter(col("doc_id").isNotNull()).select(
        row_key().alias("key"), text_or_empty().alias("text")
    )
    lines = lines.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(_WHITESPACE))
    with scratch(docs.sparkSession) as store:
        hashed_lines = store(
            lines.filter(_has_min_length(trimmed_line, min_length)).select(
                "key.*",
                "position",
                unhex(md5(ascii_lower(trimmed_line))).alias("line_hash"),
            )
        )
        shared_lines = (
            hashed_lines.groupBy("line_hash")
            .agg(
                count_distinct("doc_id").alias("n_documents"),
                F.min("doc_id").alias("owner"),
            )
            .filter(col("n_documents") >= min_documents)
        )
        duplicates = salted_join(hashed_lines, shared_lines, ["line_hash"]).filter(
            "doc_id != owner"
        )
        by_row = duplicates.groupBy(struct("doc_id", "content").alias("key"))
        return materialize(by_row.agg(collect_set("position").alias("dropped")))


def _has_min_length(text: Column, min_length: int) -> Column:
    return length(left(text, lit(min_length))) >= min_length
