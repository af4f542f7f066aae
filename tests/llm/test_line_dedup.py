import random
from collections import Counter, defaultdict

import pytest

from feedloom.llm.line_dedup import dedup_lines, drop_shared_lines
from feedloom.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows, run_reference_query, collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

LINES = [
    "Accept all cookies",
    " ACCEPT all cookies\r",
    "123456789",
    "1234567890",
    "😀" * 9,
    "",
]
LINES += ["Été à Paris", "été à paris", "\xa0Été à Paris", "\x0bÉté à PARIS\t"]


def brute_force(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids := doc_ids_by_line[normalize(line)]) < min_documents
            or doc_id in (None, min(doc_ids))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents", [2, 25])
def test_matches_brute_force(spark, without_broadcast, min_documents):
    rng = random.Random(1)
    texts = ["\n".join(rng.choices([*LINES, f"own line {n}"], k=6)) for n in range(80)]
    rows = [(rng.choice([n, n, n, -n, 5, None]), text) for n, text in enumerate(texts)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        *rows[:9],
        (200, "Accept all cookies\n" * 20_000),
    ]
    result_df = dedup_lines(make_corpus(spark, rows), min_documents)
    result_df = result_df.select("row.doc_id", "kept_text", "n_lines", "n_dropped")
    assert collect_row_counts(result_df) == Counter(brute_force(rows, min_documents))


def test_preserves_rows_and_schema_and_updates_n_chars(spark):
    rows = [(1, "a shared line", 0), (2, "a shared line\nrest", 0), (3, None, None)]
    docs_df = make_corpus(spark, rows, "doc_id long, text string, n_chars long")
    deduped_df = drop_shared_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "rest", 4), rows[2]]
    assert (
        sorted(collect_row_counts(deduped_df.select("doc_id", "text", "n_chars")))
        == expected
    )


def test_drops_only_rows_left_blank_by_deduplication(spark):
    text = "a shared line\n \nanother shared line"
    expected = [(1, text), (3, ""), (4, " \n"), (5, None), (None, text)]
    deduped_df = drop_shared_lines(
        make_corpus(spark, [*expected, (2, text), (2, text)])
    )
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == Counter(expected)


def test_empty_corpus(spark):
    assert drop_shared_lines(make_corpus(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    expected = run_reference_query(data_root / "sf0.01", deduplicated_lines)
    assert_same_rows(deduplicated_lines(spark, data_root / "sf0.01"), expected)
