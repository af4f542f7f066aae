"""Find benchmark text in a corpus by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both sides hash every n-gram of ``k`` words and keep the minimum of each winnowing window of ``w``
hashes. A shared sequence of ``w + k - 1`` words covers a full winnowing window, so both sides
select the same fingerprint from it. Only fingerprint matches are expanded and compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedloom.functions.binding import let
from feedloom.llm.corpus import (
    ascii_lower,
    ngram_hashes,
    join_lookup,
    index_range,
    row_key,
    split_words,
    text_or_empty,
    exclude_keys,
)
from feedloom.workspace import materialize, scratch

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# A text has fewer than 2**30 words, so a position fits below the upper 34 bits of a hash.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_ROW_OVERHEAD_BYTES = 48


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Every ``window`` consecutive words of an item are
    searched for; shorter items must match in full. Words are compared with A-Z lower-cased.
    ``hit_words`` holds the sorted, zero-based positions of all matched words, and ``item_ids``
    the matched items, sorted as strings. ``gram`` affects performance, not the result.

    Null and empty texts have no words on either side. Matching depends only on the text, so null
    and duplicate ids get no special treatment. Benchmark rows that share an ``item_id`` are one
    item; a row with a null ``item_id`` contributes to ``hit_words`` but not to ``item_ids``.
    """
    n_words = F.size(split_words(text_or_empty(), _SEPARATORS)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    return word_counts.join(
        _find_hits(docs, benchmark, window, gram), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("hit_words", array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    return exclude_keys(
        docs, row_key(), _find_hits(docs, benchmark, window, gram).select("key")
    )


def winnow(words: Column, gram: int, width: int) -> Column:
    """Return ``(fingerprint, at)`` for the minimum of each window of ``width`` n-gram hashes.

    Each hash covers ``gram`` words and stores its position in the low bits, so a single minimum
    yields both the fingerprint and the position.
    """
    packed_hashes = transform(
        ngram_hashes(words, gram),
        lambda value, pos: value.bitwiseAND(~_POSITION_MASK) + pos,
    )

    def sliding_min(hashes: Column) -> Column:
        return transform(
            index_range(F.size(hashes) - width + 1),
            lambda start: least(
                hashes[start], *(hashes[start + n] for n in range(1, width))
            ),
        )

    return transform(
        (
            packed_hashes
            if width == 1
            else array_distinct(let(packed_hashes, sliding_min))
        ),
        lambda packed_hash: struct(
            shiftright(packed_hash, _POSITION_BITS).alias("fingerprint"),
            packed_hash.bitwiseAND(_POSITION_MASK).cast("int").alias("at"),
        ),
    )


def _words() -> Column:
    return split_words(ascii_lower(text_or_empty()), _SEPARATORS)


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Materialize ``key``, ``hit_words`` and ``item_ids`` for the contaminated rows."""
    if not 1 <= gram <= window:
        raise ValueError("A gram has at least one word and no more than a window.")
    with scratch(docs.sparkSession) as store:
        passages = store(_extract_passages(benchmark, window))
        row_bytes = (
            octet_length(concat_ws("", "passage", "item_id")) + _ROW_OVERHEAD_BYTES
        )
        bytes_by_length = dict(
            passages.groupBy("length").agg(F.sum(row_bytes)).collect()
        )
        lengths = sorted(bytes_by_length) or [window]
        n_bytes = sum(bytes_by_length.values())
        # For each n-gram size, the shortest passage that uses it sets the winnowing window width.
        widths = {min(n, gram): n - min(n, gram) + 1 for n in reversed(lengths)}

        benchmark_hashes = _passage_fingerprints(passages, gram, widths)
        doc_hashes = _document_fingerprints(docs, window, widths)
        candidates = join_lookup(
            doc_hashes, benchmark_hashes, ["fingerprint"], "left_semi", n_bytes
        )
        matches = join_lookup(
            _expand_matches(candidates, gram, lengths),
            passages.select("passage"),
            ["passage"],
            "left_semi",
            n_bytes,
        )
        hits = store(
            matches.groupBy("key", "passage").agg(collect_set("span").alias("spans"))
        )

        spans = hits.select("key", inline("spans"))
        word_positions = spans.select(
            "key", explode(sequence("first", "last")).alias("word")
        )
        items = join_lookup(
            hits.select("key", "passage"), passages, ["passage"], "inner", n_bytes
        )
        return materialize(
            _collect_sorted_set(word_positions, "word", "hit_words").join(
                _collect_sorted_set(items, "item_id", "item_ids"), "key"
            )
        )


def _collect_sorted_set(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.groupBy("key").agg(sort_array(collect_set(column)).alias(alias))


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``(item_id, length, passage)`` rows to search for."""
    items = benchmark.select(col("item_id").cast("string"), _words().alias("words"))
    items = items.withColumn("length", least(F.size("words"), lit(window))).filter(
        "length > 0"
    )
    passages = transform(
        index_range(F.size("words") - col("length") + 1),
        lambda start: concat_ws(" ", F.slice("words", start + 1, "length")),
    )
    return items.select(
        "item_id", "length", explode(passages).alias("passage")
    ).distinct()


def _passage_fingerprints(
    passages: DataFrame, gram: int, widths: dict[int, int]
) -> DataFrame:
    tokenized_df = passages.select("length", split("passage", " ").alias("words"))
    size_branches = [
        when(least("length", lit(gram)) == size, winnow(col("words"), size, width))
        for size, width in widths.items()
    ]
    return (
        tokenized_df.select(inline(coalesce(*size_branches)))
        .select("fingerprint")
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, window: int, widths: dict[int, int]
) -> DataFrame:
    """Return each fingerprint with its ``context``: the words from ``origin`` a match can span."""
    words = col("words")

    def winnow_with_context(size: int, width: int) -> Column:
        def add_context(entry: Column) -> Column:
            context_start = greatest(entry["at"] - (window - size), lit(0))
            context = F.slice(
                words, context_start + 1, entry["at"] + window - context_start
            )
            return struct(
                entry["fingerprint"].alias("fingerprint"),
                lit(size).alias("gram"),
                context_start.alias("origin"),
                concat_ws(" ", context).alias("context"),
            )

        return transform(winnow(words, size, width), add_context)

    fingerprints = concat(
        *(winnow_with_context(size, width) for size, width in widths.items())
    )
    tokenized_df = docs.select(row_key().alias("key"), _words().alias("words"))
    return tokenized_df.select("key", inline(fingerprints))


def _expand_matches(candidates: DataFrame, gram: int, lengths: list[int]) -> DataFrame:
    """Expand fingerprint matches into each ``passage`` of a searched length, with its ``span``."""
    start, length = col("start"), col("length")
    contexts = candidates.withColumn("length", explode(lit(lengths)))
    contexts = contexts.filter(least(length, lit(gram)) == col("gram"))
    contexts = contexts.withColumn("words", split("context", " "))
    windows = contexts.withColumn(
        "start", explode(index_range(F.size("words") - length + 1))
    )
    first_pos = col("origin") + start
    return windows.select(
        "key",
        concat_ws(" ", F.slice("words", start + 1, length)).alias("passage"),
        struct(first_pos.alias("first"), (first_pos + length - 1).alias("last")).alias(
            "span"
        ),
    )
