"""Filter out low-quality documents that fail the base rules or are outliers in their cohort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from feedloom.functions.binding import let
from feedloom.llm import robust_covariance
from feedloom.llm.corpus import (
    WHITESPACE_CLASS,
    ngram_hashes,
    join_lookup,
    row_key,
    split_words,
    text_or_empty,
    exclude_keys,
)
from feedloom.workspace import Materialize, materialize, scratch

REPEAT_WINDOW = 5

# Statistics used for outlier detection, with variance-stabilising transforms applied. Each maps to
# a minimum standard deviation, so differences of this size never make a document an outlier, even
# in a very uniform cohort.
_FLOOR_BY_STATISTIC = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.20,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A cohort is a group of documents with the same ``cohort_columns`` values. A cohort with fewer
    than ``min_cohort`` distinct documents falls back to the cohort without the last column, and so
    on up to the whole corpus. ``outlier_rate`` is the expected rejection rate for a normally
    distributed cohort. Statistics of short texts are noisy, so their squared distance is
    down-weighted, reaching half weight at ``steady_words`` words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    cohort_columns: Sequence[str] = ("lang", "source")
    min_cohort: int = 50
    outlier_rate: float = 1e-5
    steady_words: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it is too short or too repetitive. For the remaining texts,
    ``distance`` is the squared Mahalanobis distance from the cohort's minimum covariance
    determinant estimate, which is robust as long as outliers make up less than half of the cohort.

    Null or empty text has no words and fails. A null language or source is a regular cohort value.
    Texts with identical statistics are deduplicated before fitting, so copies cannot dominate a
    cohort. If even the whole corpus is too small for an estimate, ``distance`` is null and only the
    base rules apply. IDs do not affect the result, and duplicate rows get the same verdict. The
    texts are scanned once.
    """
    return _compute_verdicts(docs, rules).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` marks as ``kept``."""
    rejected_keys = _compute_verdicts(docs, rules).filter("NOT kept").select("key")
    return exclude_keys(docs, row_key(*rules.cohort_columns), rejected_keys)


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_dims = len(_FLOOR_BY_STATISTIC)
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < max(rules.min_words, 1)) | too_repetitive
    point = when(~base_failed, array(*map(expr, _FLOOR_BY_STATISTIC)))
    distance = (
        robust_covariance.squared_distance(n_dims)
        * n_words
        / (n_words + rules.steady_words)
    )
    cutoff = robust_covariance.chi_square_quantile(1 - rules.outlier_rate, n_dims)

    with scratch(docs.sparkSession) as store:
        stats = store(_compute_text_statistics(docs, rules.cohort_columns))
        stats = stats.withColumns({"base_failed": base_failed, "point": point})
        models = _fit_cohort_models(stats.filter("NOT base_failed"), rules, store)
        models_bytes = models.count() * robust_covariance.estimate_model_bytes(n_dims)

        scored = stats.withColumn("distance", lit(None).cast("double"))
        for level in range(len(rules.cohort_columns) + 1):
            with_cohort = scored.withColumn("cohort", col("cohorts")[level])
            scored = join_lookup(with_cohort, models, ["cohort"], "left", models_bytes)
            scored = scored.withColumn("distance", coalesce("distance", distance))
            scored = scored.drop(*models.columns)
        is_kept = ~col("base_failed") & coalesce(col("distance") <= cutoff, lit(True))
        return materialize(scored.withColumn("kept", is_kept).drop("cohorts", "point"))


def _fit_cohort_models(
    valid_df: DataFrame, rules: QualityRules, store: Materialize
) -> DataFrame:
    """Fit a model for every sufficiently large cohort at each grouping level."""
    points = store(
        valid_df.select(explode("cohorts").alias("cohort"), "point").distinct()
    )
    min_stddevs = list(_FLOOR_BY_STATISTIC.values())
    return robust_covariance.fit_cohorts(points, min_stddevs, rules.min_cohort, store)


def _compute_text_statistics(
    docs: DataFrame, cohort_columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``key``, ``cohorts`` (most to least specific) and text statistics."""
    values = array(*(col(name).cast("string") for name in cohort_columns)).cast(
        "array<string>"
    )
    levels = range(len(cohort_columns), -1, -1)
    text = text_or_empty()
    tokenized = docs.select(
        row_key(*cohort_columns).alias("key"),
        array(*(xxhash64(to_json(F.slice(values, 1, n))) for n in levels)).alias(
            "cohorts"
        ),
        split_words(text).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
        ).alias("lines"),
        # Strip whitespace and a-z: they are most of the text and no character class count uses them.
        regexp_replace(text, f"[a-z{WHITESPACE_CLASS}]+", "").alias("marks"),
    )
    statistics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_non_letters": length("marks") - _count_characters(r"\p{L}\p{M}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(
            ngram_hashes(col("words"), REPEAT_WINDOW), _count_words_in_repeats
        ),
    }
    counts = [count.cast("long").alias(name) for name, count in statistics.items()]
    return tokenized.select("key", "cohorts", *counts)


def _count_characters(character_class: str) -> Column:
    return length(regexp_replace("marks", f"[^{character_class}]+", ""))


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(ngrams, i - 1)
            next_ngram = get(ngrams, i + 1)
            return (prev_ngram["code"] == ngram["code"]) | (
                next_ngram["code"] == ngram["code"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, n: total + n)

    ngrams = transform(hashes, lambda h, i: struct(h.alias("code"), i.alias("start")))
    n_repeat_words = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(hashes)) < size(hashes), n_repeat_words).otherwise(
        0
    )
