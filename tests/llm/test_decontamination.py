import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import size

from feedloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from feedloom.llm.queries import benchmark_contamination
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    evaluate,
    collect_row_counts,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items):
    ngrams = [
        (item_id, tokens[start : start + 10])
        for item_id, text in items
        if (tokens := words(text))
        for start in range(max(len(tokens) - 9, 1))
    ]
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = words(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(tokens)):
                if tokens[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "hit_words": sorted(hit_positions),
            "item_ids": item_ids,
        }


def make_contaminated_corpus(item_lengths):
    """Generate benchmark items and documents containing excerpts of varying length.

    Some items use a two-word vocabulary to force hash ties.
    """
    rng = random.Random(2)
    texts = [random_words(rng, n) for n in item_lengths] + [
        rng.choices("ab", k=14) for _ in range(3)
    ]
    items = [(n + 8, " ".join(text)) for n, text in enumerate(texts)]
    items += [(None, "Été " * 11), (100, items[0][1]), items[1], (1, None), (2, "?!")]
    rows = [(None, "Été, " * 12), (500, "été " * 12), *enumerate(EDGE_CASE_TEXTS, 600)]
    for n in range(120):
        item = rng.choice(texts)
        excerpt = item[rng.choice([0, 0, 1, 4]) :][: rng.choice([9, 10, 11, 30])]
        padding = [
            random_words(rng, rng.choice([0, 1, 20])),
            rng.choices("ab", k=rng.choice([0, 40])),
        ]
        rows.append(
            (n, rng.choice(" ,\n_").join([*padding[0], *excerpt, *padding[1]]).upper())
        )
    return rows + rows[-3:], items


@pytest.mark.parametrize(
    "item_lengths", [[10, 11, 25], [1, 2, 3, 4, 5, 6, 9, 10, 25], [7, 12]]
)
def test_matches_brute_force(spark, item_lengths):
    rows, items = make_contaminated_corpus(item_lengths)
    result_df = find_contamination(
        make_corpus(spark, rows), make_corpus(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, brute_force(rows, items))


def test_drops_contaminated_documents_without_broadcast(spark, large_lookups):
    rows, items = make_contaminated_corpus([8, 25])
    docs_df = make_corpus(spark, rows)
    clean_df = drop_contaminated(
        docs_df, make_corpus(spark, items, ITEMS_SCHEMA), gram=3
    )
    expected = [
        row
        for row, result in zip(rows, brute_force(rows, items))
        if not result["hit_words"]
    ]
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_row_counts(clean_df.select("doc_id", "text")) == Counter(expected)


def test_winnowing_selects_sparse_fingerprints_covering_every_window(spark):
    text = random_words(random.Random(0), 3000)
    [fingerprints] = evaluate(
        spark, lambda tokens: winnow(tokens, 5, 6), [text], "array<string>"
    )
    positions = sorted(fingerprint["at"] for fingerprint in fingerprints)
    assert len(positions) < 1000
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 2996])) <= 6


def test_detects_contamination_at_any_offset_in_long_text(spark):
    item = random_words(random.Random(0), 10)
    starts = [0, *range(1010, 1030), 69_990]
    rows = [(start, " ".join(["x"] * start + item)) for start in starts]
    result_df = find_contamination(
        make_corpus(spark, rows),
        make_corpus(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    expected = {start: list(range(start, start + 10)) for start in starts}
    assert dict(result_df.select("doc_id", "hit_words").collect()) == expected


def test_empty_tables(spark):
    docs_df = make_corpus(spark, [(1, "a b")])
    items_df = make_corpus(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    assert find_contamination(docs_df, items_df.limit(0)).select(
        size("hit_words")
    ).collect() == [(0,)]


def test_query_matches_reference_sql(spark, data_root):
    expected = run_reference_query(data_root / "sf0.001", benchmark_contamination)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_contamination(spark, data_root / "sf0.001"), expected)
