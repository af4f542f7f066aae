"""All keys, passwords and checksums are random, synthetic test data."""

import random
import string

import pytest
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from feedloom.llm import secret_scan
from feedloom.llm.forest import train_forest
from feedloom.llm.queries import secrets_report
from tests.helpers import physical_plan, collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WORDS = "connection string builder default value request handler manager service account".split()


def random_finding(rng):
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    checksum = f"{rng.getrandbits(160):040x}"
    placeholder = "_".join(rng.sample(WORDS, 4))
    text, path, is_secret = rng.choice(
        [
            (f'api_key = "{key}"', "app/client.py", True),
            (f"token: {checksum}", "deploy/config.yml", True),
            (f'api_key = "{key}"', "tests/client.py", False),
            (f"commit: {checksum}", "deploy/config.yml", False),
            (f'api_key = "{placeholder}"', "app/client.py", False),
        ]
    )
    return f"{rng.choice(WORDS)} {text} {rng.choice(WORDS)}", path, is_secret


def test_forest_learns_xor_feature_interaction(spark):
    x, y, noise = (
        pmod(xxhash64("id", lit(seed)), lit(20)).cast("int") for seed in range(3)
    )
    samples_df = spark.range(3000).select(
        col("id").alias("number"),
        array(x, y, noise, lit(0)).alias("features"),
        ((x > 5) != (y > 12)).alias("label"),
    )
    forest = train_forest(samples_df.where("number < 2000"), n_features=4, n_trees=12)
    held_out_df = samples_df.where("number >= 2000").withColumn(
        "p", forest.probability(col("features"))
    )

    def predict_tree(tree, features):
        node = 1
        for _level in range(forest.depth):
            value = features[forest.features[tree][node]]
            node = 2 * node + (value > forest.thresholds[tree][node])
        return forest.shares[tree][node]

    predictions = collect_records(held_out_df)
    assert sum((row["p"] >= 0.5) == row["label"] for row in predictions) >= 970
    for row in predictions:
        tree_probabilities = [predict_tree(tree, row["features"]) for tree in range(12)]
        assert row["p"] == pytest.approx(sum(tree_probabilities) / 12)


def test_false_positives_are_removed_from_held_out_documents(spark, without_broadcast):
    rng = random.Random(0)
    findings = [random_finding(rng) for _ in range(900)]
    docs_df = make_corpus(
        spark,
        [(doc_id, *row[:2]) for doc_id, row in enumerate(findings)],
        DOCUMENTS_SCHEMA,
    )
    secret_doc_ids = [doc_id for doc_id, row in enumerate(findings) if row[2]]
    labelled_df = secret_scan.find_candidates(docs_df.where("doc_id < 600"))
    labelled_df = labelled_df.withColumn(
        "is_secret", col("doc_id").isin(secret_doc_ids)
    )
    dictionary_df = secret_scan.build_corpus_dictionary(docs_df)
    assert sorted(row["word"] for row in collect_records(dictionary_df)) == sorted(
        WORDS
    )

    forest = secret_scan.train_secret_forest(labelled_df, dictionary_df)
    report_df = secrets_report(docs_df.where("doc_id >= 600"), forest, dictionary_df)
    assert not any(
        keyword in physical_plan(report_df)
        for keyword in ("Python", "Pandas", "Arrow", "UDF")
    )
    is_correct = [
        row["is_secret"] == findings[row["doc_id"]][2]
        for row in collect_records(report_df)
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 294


def test_candidate_offsets_are_exact_in_edge_case_and_long_texts(spark):
    long_text = "😀 pwd='hunter2!x'\n" + "and " * 50_000 + f"{'A1' * 12}== {'b2' * 10}"
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [rows[-1], (None, "key=abcdefgh", "a")]
    candidates = collect_records(
        secret_scan.find_candidates(make_corpus(spark, rows, DOCUMENTS_SCHEMA))
    )
    text_by_id = {doc_id: text for doc_id, text, _path in rows}
    for row in candidates:
        context = row["before"] + row["value"] + row["after"]
        assert text_by_id[row["doc_id"]].startswith(
            context, row["start"] - len(row["before"])
        )
    assert sorted(len(row["value"]) for row in candidates) == [8, 9, 20, 26, 100_000]


def test_empty_input(spark):
    empty_df = make_corpus(spark, [], DOCUMENTS_SCHEMA)
    dictionary_df = secret_scan.build_corpus_dictionary(empty_df)
    labelled_df = secret_scan.find_candidates(empty_df).withColumn(
        "is_secret", lit(True)
    )
    forest = secret_scan.train_secret_forest(labelled_df, dictionary_df)
    assert secret_scan.scan_secrets(empty_df, forest, dictionary_df).count() == 0
