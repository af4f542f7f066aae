import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from feedloom.llm import word_memo
from feedloom.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from feedloom.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    total_tokens,
    truncate,
)
from feedloom.llm.word_memo import WHITE_SPACE, tokenizer_path
from tests.helpers import assert_same_rows, physical_plan, table
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "'",
    "re",
    "ll",
    "'ve",
    "s",
    ".",
    ",",
    "the",
    "ing",
    "12",
    "é",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "====", "北京", "\x1c", "\u200b", *WHITE_SPACE]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(tokenizer_path(COUNTING_TOKENIZER))


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_prefix_counts_match_encoding_each_prefix_separately(counter, count, texts):
    expected = [[count(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.tables(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_does_not_affect_counts(counter, count, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 0)
    for text in ["one two three four", "four five one six", "two seven"]:
        assert counter.tables(pa.array([text]))[0][-1].as_py() == count(text)


def test_truncate_returns_longest_prefix_within_budget(spark, count):
    text = "An international understanding,  北京's"
    counts_df = count_prefix_tokens(
        make_corpus(spark, [(1, text)]), tokenizer_path(COUNTING_TOKENIZER)
    )
    budgets_df = counts_df.withColumn("budget", explode(sequence(lit(-1), lit(15))))
    truncated_df = budgets_df.select(
        "budget", truncate(*map(col, ["text", "prefix_tokens", "budget"]))
    )
    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert dict(truncated_df.collect()) == {
        budget: max(
            (prefix for prefix in prefixes if count(prefix) <= budget),
            key=len,
            default=None,
        )
        for budget in range(-1, 16)
    }


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (None, " " * 30_000), (4, "one")]]
)
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, count, rows):
    counts_df = count_prefix_tokens(
        make_corpus(spark, rows), tokenizer_path(COUNTING_TOKENIZER)
    )
    totals_df = counts_df.select(
        "doc_id", total_tokens(col("prefix_tokens")).alias("n")
    )
    assert "Exchange" not in physical_plan(totals_df)
    assert_same_rows(
        totals_df, [{"doc_id": doc_id, "n": count(text)} for doc_id, text in rows]
    )


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(tokenizer_path(PACKING_TOKENIZER))


def test_query_matches_tokenizers_library(spark, data_root, count):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": (n_tokens := count(row["text"])),
            "over_limit": n_tokens > 1024,
        }
        for row in table(data_root / "sf0.001", "documents")
    ]
    actual_df = document_token_counts(spark, data_root / "sf0.001")
    assert_same_rows(actual_df.drop("chars_within_limit"), expected)
