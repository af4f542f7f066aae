import random
from collections import Counter

import numpy as np
import pytest

from feedloom.llm.quality import drop_low_quality, evaluate_quality
from feedloom.llm.queries import quality_verdicts
from feedloom.llm.robust_covariance import fit_cohorts
from feedloom.workspace import scratch
from tests.helpers import collect_records, table, collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_brute_force_and_small_corpus_uses_base_rules_only(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 50_000,
        "a b c d e\n \n \na b c d e\nA b c d e\na b c d e ",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "#é\n", "<😀>\t"], k=n))
        for n in range(4, 80, 2)
    ]
    rows = [
        (i % 40 or None, text, None, None) for i, text in enumerate(texts + texts[:9])
    ]
    verdicts_df = evaluate_quality(make_corpus(spark, rows, DOCUMENTS_SCHEMA))
    expected = Counter((row[0], *brute_force(row[1])) for row in rows)
    assert (
        collect_row_counts(verdicts_df.select("doc_id", *STATISTIC_COLUMNS)) == expected
    )
    assert verdicts_df.filter("kept = base_failed OR distance IS NOT NULL").isEmpty()


def test_cohort_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.0], [0.0, 0.0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    points = [
        (1, point)
        for point in [*inliers.tolist(), *rng.normal(9, 0.3, (2000, 3)).tolist()]
    ]
    points += [(2, [5.0, 5.0, 5.0])] * 20 + [(3, [0.0, 0.0, 0.0])]
    points_df = spark.createDataFrame(points, "cohort long, point array<double>")
    with scratch(spark) as materialize:
        fits = collect_records(
            fit_cohorts(materialize(points_df), [0.05] * 3, 10, materialize).orderBy(
                "cohort"
            )
        )
    gaussian_fit, constant_fit = fits
    assert gaussian_fit["centre"] == pytest.approx([1, 2, 3], abs=0.15)
    assert np.linalg.inv(gaussian_fit["precision"]) == pytest.approx(
        covariance, abs=0.75
    )
    assert gaussian_fit["log_det"] == pytest.approx(
        -np.linalg.slogdet(gaussian_fit["precision"])[1]
    )
    assert np.array(constant_fit["precision"]) == pytest.approx(np.eye(3) / 0.05**2)


def test_low_quality_documents_are_detected_per_cohort(spark, large_lookups):
    rng = random.Random(1)

    def make_texts(n, separator):
        return [
            separator.join(random_words(rng, rng.randint(60, 200))) for _ in range(n)
        ]

    good_rows = [(text, "en", "web") for text in make_texts(90, " ")]
    good_rows += [(text, "en", "tables") for text in make_texts(55, " | ")]
    good_rows += [(text, None, "rare") for text in make_texts(3, " ")]
    bad_rows = [
        (text, "en", "web")
        for text in make_texts(10, " | ") + make_texts(1, "!!! ") * 300
    ]
    bad_rows += [(text.upper(), None, "rare") for text in make_texts(4, " ")]
    docs_df = make_corpus(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(good_rows + bad_rows)],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row["doc_id"] for row in collect_records(filtered_df)) == list(
        range(len(good_rows))
    )


def test_empty_input(spark):
    assert drop_low_quality(make_corpus(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_verdicts_agree_with_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts = {
        row["doc_id"]: row for row in collect_records(quality_verdicts(spark, data_dir))
    }
    confusion_matrix = Counter(
        (label["quality"], verdict["kept"])
        for label in table(data_dir, "labels")
        if not (verdict := verdicts[label["doc_id"]])["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
