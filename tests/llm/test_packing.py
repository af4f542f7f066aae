import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from feedloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from feedloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from feedloom.llm.word_memo import tokenizer_path
from tests.helpers import collect_records, table
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words


def brute_force_min_bins(lengths, capacity):
    lengths = sorted(lengths, reverse=True)

    @cache
    def find_min_bins(n_placed, loads):
        if n_placed == len(lengths):
            return len(loads)
        next_states = [
            (*loads[:i], load + lengths[n_placed], *loads[i + 1 :])
            for i, load in enumerate([*loads, 0])
        ]
        return min(
            find_min_bins(n_placed + 1, tuple(sorted(state)))
            for state in next_states
            if max(state) <= capacity
        )

    return find_min_bins(0, ())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding_pieces = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(
            previous["length"] for previous in preceding_pieces
        )
        assert piece["offset"] + piece["length"] <= capacity
        preceding_pieces.append(piece)
    return sequences


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(8, 19), max_size=12))
def test_exhaustive_search_is_optimal(lengths):
    bins = complete_bins(lengths, 40, max_fillings=10**6)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= 40 for bin_items in bins)
    assert (
        bin_count_lower_bound(lengths, 40)
        <= len(bins)
        == brute_force_min_bins(lengths, 40)
    )


@pytest.mark.parametrize("max_fillings", [0, 50, 5000])
def test_truncated_search_packs_all_items_and_is_no_worse_than_best_fit(max_fillings):
    rng = random.Random(0)
    lengths = [rng.randint(300, 1000) for _ in range(1500)]
    bins = complete_bins(lengths, 2048, max_fillings)
    best_fit = best_fit_decreasing(lengths, 2048)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit) * (0.98 if max_fillings == 5000 else 1)


def test_packed_sequences_preserve_document_tokens(spark):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "It's a <|endoftext|>, ΟΔΟΣ e\u0301 \u0301x.\u2003 İ1.5,a.B",
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    pieces_df = tokenize_into_pieces(
        make_corpus(spark, rows), tokenizer_path(PACKING_TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=100)

    records = collect_records(packed_df)
    piece_counts = Counter(
        tuple(piece[name] for name in pieces_df.columns) for piece in records
    )
    assert piece_counts == Counter(expected_pieces(rows, 64))
    expected = {
        sequence_id: b"".join(piece["ids"] for piece in pieces)
        for sequence_id, pieces in gapless_sequences(records, 64).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(make_corpus(spark, [(9,)], "length int"), capacity=8)


def test_empty_corpus(spark):
    pieces_df = tokenize_into_pieces(
        make_corpus(spark, []), tokenizer_path(PACKING_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).count() == 0


def test_query_packing_is_near_optimal(spark, data_root):
    data_dir = data_root / "sf0.01"
    records = collect_records(packed_pieces(spark, data_dir))
    rows = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces(rows, 2048)
    ]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(
        tuple(piece[name] for name in columns) for piece in records
    ) == sorted(expected)
    lower_bound = bin_count_lower_bound([piece["length"] for piece in records], 2048)
    assert len(gapless_sequences(records, 2048)) <= lower_bound + 1
