"""Detect leaked credentials with a high-recall regex and a random forest classifier.

A regex alone cannot distinguish secrets from checksums, identifiers, long words and placeholders.
The forest filters out these false positives using the value, its document path and its context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    inline,
    least,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from feedloom.functions.binding import evaluate_once
from feedloom.llm.corpus import row_key, text_or_empty
from feedloom.llm.forest import Forest, train_forest
from feedloom.operators.skew import salted_join
from feedloom.workspace import materialize, scratch

CONTEXT_CHARS = 48
# Matches assigned values and long runs of characters used in encodings such as base64 or hex.
_CANDIDATE = r"""(?<=[=:] ?["']?)[^\s"'=:,;]{8,}+={0,2}|[A-Za-z0-9+/_-]{20,}+={0,2}"""
_WORD_PART = "[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])"

# Keywords in the context, value or path that make a candidate more or less likely to be a secret.
_SECRET_WORDS = "(?i)secret|token|passw|pwd|key|credential|bearer|auth"
_NON_SECRET_WORDS = (
    r"(?i)commit|sha\d|md5|checksum|digest|hash|etag|uuid|(\b|_)id\b|revision|nonce"
)
_SAMPLE_WORDS = (
    r"(?i)example|sample|dummy|fake|placeholder|your|change_?me|xxxx|\*\*\*\*"
)
_SAMPLE_PATHS = (
    r"(?i)(^|[/_.-])(tests?|specs?|examples?|samples?|docs?|fixtures?|lock)([/_.-]|$)"
)
_CONFIG_PATHS = (
    r"(?i)\.(env|ya?ml|ini|toml|properties|cfg|tf)\b|config|secret|credential|settings"
)
_CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", "^A-Za-z0-9")


def build_corpus_dictionary(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """Return each standalone lowercase ``word`` that occurs in at least ``min_documents`` rows.

    Words are collected regardless of language, and the result is materialized.
    """
    words = regexp_extract_all(text_or_empty(), lit(r"(?<!\S)[a-z]{3,}+(?![^\s.,])"), 0)
    counts = (
        docs.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return materialize(counts.filter(col("count") >= min_documents).select("word"))


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract candidate secrets with their surrounding context.

    Returns ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``. ``start`` is a
    zero-based code point offset. ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters,
    stopping at a line break or an adjacent candidate. Add a boolean ``is_secret`` column to use
    these rows as training data.

    Null or empty text has no candidates. Duplicate rows are reported once, and null IDs and paths
    are passed through.
    """
    text, pattern = text_or_empty(), lit(_CANDIDATE)
    scanned = docs.select(
        row_key().alias("key"),
        col(path_column).cast("string").alias("path"),
        text.alias("text"),
        evaluate_once(regexp_extract_all(text, pattern, 0)).alias("values"),
    )
    gaps = evaluate_once(split("text", pattern)).alias("gaps")
    split_df = scanned.filter(size("values") > 0).select("key", "path", "values", gaps)

    def add_context(value: Column, i: Column) -> Column:
        before = col("gaps")[i]
        after = col("gaps")[i + 1]
        context_chars = lit(CONTEXT_CHARS)
        return struct(
            i.alias("n"),
            (F.length(before) + F.length(value)).alias("advance"),
            value.alias("value"),
            substring_index(right(before, context_chars), "\n", -1).alias("before"),
            substring_index(left(after, context_chars), "\n", 1).alias("after"),
        )

    matches = split_df.select(
        "key", "path", inline(transform("values", add_context))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy("key", "path").orderBy("n"))
    start = (end - F.length("value")).alias("start")
    return matches.select("key.doc_id", "path", start, "value", "before", "after")


def train_secret_forest(
    labelled: DataFrame, dictionary: DataFrame, max_examples: int = 20_000
) -> Forest:
    """Train the forest on a deterministic sample of up to ``max_examples`` labelled candidates.

    Requires ``path``, ``value``, ``before``, ``after`` and ``is_secret`` columns. Duplicates and
    rows with a null value or label are dropped.
    """
    columns = ["path", "value", "before", "after", "is_secret"]
    valid = labelled.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    sample = (
        valid.withColumn("number", xxhash64(*columns))
        .orderBy("number")
        .limit(max_examples)
    )
    with scratch(labelled.sparkSession) as store:
        features_df = _with_features(store(sample), dictionary)
        train_df = store(
            features_df.select("number", "features", col("is_secret").alias("label"))
        )
        return train_forest(train_df, len(_feature_columns()))


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    dictionary: DataFrame,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows of :func:`find_candidates` with the forest's ``score`` and ``is_secret``."""
    candidates = find_candidates(docs, path_column)
    # Materialize so that the generated IDs stay stable across task retries.
    with_ids = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    features_df = _with_features(with_ids, dictionary)
    score = forest.probability(col("features")).alias("score")
    scored = features_df.select(*candidates.columns, score)
    return scored.withColumn("is_secret", col("score") >= min_score)


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    parts = explode(regexp_extract_all("value", lit(_WORD_PART), 0)).alias("word")
    words = candidates.select("number", parts).withColumn("word", lower("word"))
    matched_words = salted_join(words, dictionary.select("word"), ["word"], "left_semi")
    coverage = matched_words.groupBy("number").agg(
        F.sum(F.length("word")).alias("covered")
    )
    features = array(
        *(zeroifnull(feature.cast("int")) for feature in _feature_columns())
    )
    joined = candidates.join(coverage, "number", "left")
    return joined.select("*", evaluate_once(features).alias("features"))


def _feature_columns() -> list[Column]:
    value, before, after, path = map(col, ("value", "before", "after", "path"))
    length = F.length(value)
    run_pattern = "|".join(f"[{char_class}]+" for char_class in _CHARACTER_CLASSES)
    counts = [
        regexp_count(value, lit(run_pattern)) - 1,
        regexp_count(value, lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")),
        regexp_count(value, lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")),
        regexp_count(value, lit(r"(.)(?=\1)")),
        *(
            regexp_count(value, lit(f"[{char_class}]"))
            for char_class in _CHARACTER_CLASSES
        ),
        col("covered"),
    ]
    key_name = regexp_extract(before, r"([\w-]*)\W*$", 1)
    return [
        least(length, lit(256)),
        *(try_divide(100.0 * count, length) for count in counts),
        value.rlike(_SAMPLE_WORDS),
        path.rlike(_SAMPLE_PATHS),
        path.rlike(_CONFIG_PATHS),
        before.rlike(r"""[=:]\s*["']?$"""),
        key_name.rlike(_SECRET_WORDS),
        key_name.rlike(_NON_SECRET_WORDS),
        before.rlike(_SECRET_WORDS),
        before.rlike(_NON_SECRET_WORDS),
        concat_ws(" ", before, after).rlike(_SAMPLE_WORDS),
    ]
