"""Compute exact token counts for every prefix of a text, and truncate texts to a token budget.

Truncating a text changes the tokens near the boundary, so prefix counts cannot be read from the
offsets of a single encoding. With byte-pair encoding, however, a prefix encodes as a shorter
prefix plus one token: the only one that ends there and does not merge with the preceding token
(Berglund and van der Merwe, 2023). This allows all counts to be computed in one pass.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    lit,
    reverse,
    size,
    substring,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import broadcast_with_class, slice_text_batches
from feedloom.llm.corpus import doc_id, text_or_empty
from feedloom.llm.word_memo import WHITE_SPACE, WordMemo

_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]{{2,}}")
# Contractions that the byte-level pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_PAIR_CACHE_SIZE = 1 << 17


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` for each input row.

    ``prefix_tokens[n]`` is the token count of the first ``n`` code points encoded on their own,
    without adding special tokens. Special tokens already in the text count as one token each.
    Persist the result to apply any budget with the functions below, without a tokenizer.

    ``tokenizer_file`` is a byte-level BPE for the ``tokenizers`` library. Null text is treated as
    empty and yields ``[0]``. Null and duplicate ids are passed through. No shuffle is required.
    """
    counter = broadcast_with_class(docs.sparkSession, PrefixCounter(tokenizer_file))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.append_column(
                "prefix_tokens", counter.value.tables(batch["text"])
            )

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_partition, "doc_id long, text string, prefix_tokens array<int>"
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return element_at(prefix_tokens, -1).cast("long")


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix that fits in ``budget`` tokens.

    Counts can decrease as a word is completed, so a prefix may fit even when a shorter one does
    not. Returns null if the budget is null or negative.
    """
    within_budget = transform(prefix_tokens, lambda count: count <= budget)
    position_from_end = when(total_tokens(prefix_tokens) <= budget, 1).when(
        lit(budget) >= 0, array_position(reverse(within_budget), True)
    )
    return size(prefix_tokens) - position_from_end


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return substring(text, 1, longest_prefix(prefix_tokens, budget).cast("int"))


class PrefixCounter(WordMemo):
    """Counts prefix tokens by caching the token count delta at each code point of a word."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        config = json.loads(self._definition)
        component_types = config["model"]["type"], (config["pre_tokenizer"] or {}).get(
            "type"
        )
        if component_types != ("BPE", "ByteLevel") or config["normalizer"]:
            raise ValueError(f"The tokenizer {path} is not a plain byte-level BPE.")
        self._guesses: dict[str, str] = {}

    def tables(self, texts: pa.Array) -> pa.ListArray:
        deltas, offsets = self.apply(texts)
        counts = np.zeros(len(deltas) + len(texts), np.int32)
        for n, (start, end) in enumerate(pairwise(offsets.tolist()), start=1):
            deltas[start:end].cumsum(dtype=np.int32, out=counts[start + n : end + n])
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), counts
        )

    def compute(self, word: str) -> list[int]:
        counts = [0]
        for special in self._special_strings.finditer(word):
            # An incomplete special token is encoded as ordinary text.
            counts += self._ordinary_counts(
                word[len(counts) - 1 : special.end() - 1], counts[-1]
            )
            counts.append(counts[special.start()] + 1)
        counts += self._ordinary_counts(word[len(counts) - 1 :], counts[-1])
        return [current - previous for previous, current in pairwise(counts)]

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        counts = [base_count]
        for symbols, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(
            text
        ):
            counts += self._piece_counts(text[start:end], symbols, counts[start])
            if symbols in _LONG_CONTRACTIONS:
                counts[start + 2] = counts[start] + 2
        # A whitespace run's last character joins the next word, but a trailing run is not split.
        for run in _SPACE_RUN.finditer(text):
            start, end = run.span()
            [(symbols, _span)] = self._speller.pre_tokenize_str(run[0])
            counts[start + 1 : end + 1] = self._piece_counts(
                run[0], symbols, counts[start]
            )
        return counts[1:]

    def _piece_counts(self, piece: str, symbols: str, base_count: int) -> list[int]:
        """Count tokens through each code point of ``piece``, given its byte-level ``symbols``."""
        is_valid_pair = self._stay_apart
        candidate_cache = self._guesses
        counts = [base_count]
        last_tokens = [""]
        token = ""
        for end, symbol in enumerate(symbols, start=1):
            # Only one token can be valid here, so try the cached candidate before searching.
            cache_key = token + symbol
            token = candidate_cache.get(cache_key, symbol)
            start = end - len(token)
            if not (
                symbols.endswith(token, 0, end)
                and is_valid_pair(last_tokens[start], token)
            ):
                token = candidate_cache[cache_key] = self._last_token(
                    symbols, end, last_tokens
                )
            counts.append(counts[end - len(token)] + 1)
            last_tokens.append(token)
        if len(candidate_cache) > _PAIR_CACHE_SIZE:
            candidate_cache.clear()
        if piece.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(len(char.encode()) for char in piece)]

    def _last_token(self, symbols: str, end: int, last_tokens: list[str]) -> str:
        max_length = self._longest_ending.get(symbols[max(end - 2, 0) : end], 1)
        for start in range(max(end - max_length, 0), end):
            token = symbols[start:end]
            if token in self._vocabulary and self._stay_apart(
                last_tokens[start], token
            ):
                return token
        raise ValueError("The tokenizer has no token for one of the 256 bytes.")

    @cached_property
    def _speller(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False, use_regex=False)

    @cached_property
    def _vocabulary(self) -> frozenset[str]:
        return frozenset(self.tokenizer.get_vocab(with_added_tokens=False))

    @cached_property
    def _longest_ending(self) -> dict[str, int]:
        """The maximum token length for each two-symbol suffix."""
        return {token[-2:]: len(token) for token in sorted(self._vocabulary, key=len)}

    @cached_property
    def _stay_apart(self) -> Callable[[str, str], bool]:
        """A cached check that two adjacent tokens re-encode unchanged. The first may be empty."""
        model = self.tokenizer.model

        @lru_cache(maxsize=_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            encoded = [token.value for token in model.tokenize(left + right)]
            return encoded == ([left, right] if left else [right])

        return is_valid_pair

    @cached_property
    def _special_strings(self) -> re.Pattern:
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        return re.compile(
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )


register_module_by_value(__name__)
