"""Cache tokenizer results per distinct word instead of recomputing them for each occurrence.

The supported tokenizers never merge a word with the whitespace, comma or period that follows it.
Text can therefore be split at those boundaries and each word processed independently, along with
its leading space. Words repeat so often that this is several times faster than encoding full texts.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedloom.functions.binding import register_module_by_value

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
MEMO_BYTES = 48 << 20
_INT32_LIST_TYPE = pa.large_list(pa.int32())
_PROBE_TEXT = "It's in the  2nd\n\nline, too.\nÉté (北京)! "


def tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordMemo(ABC):
    """Maps texts to int32 values word by word, caching up to ``MEMO_BYTES`` of words and results.

    Broadcast the instance so executors need no tokenizer file and workers reuse the cache across
    tasks.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = pa.array([], pa.large_string())
        self._numbers = pa.array([], _INT32_LIST_TYPE)

        tokenizer = self._load()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(token.content for token in added_tokens)
        texts = [probe, *_split_into_words(pa.array([probe]))[0].to_pylist()]
        probe_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        if probe_ids != [token_id for ids in ids_per_word for token_id in ids]:
            raise ValueError(
                f"The tokenizer {path} does not encode words independently."
            )

    @abstractmethod
    def compute(self, word: str) -> list[int]:
        """Compute the values to cache for a single word."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of values for all texts, and each text's offsets into it."""
        words, text_offsets = _split_into_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._entries_of(encoded.dictionary)
        results = self._numbers.take(cache_indices).take(encoded.indices)
        return results.values.to_numpy(), results.offsets.to_numpy()[text_offsets]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, computing and inserting entries for cache misses."""
        if self._words.nbytes + self._numbers.nbytes > MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._numbers = self._words[:half], self._numbers[:half]
        # Look up the cached words in the input, because hashing the smaller side is cheaper.
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_values = pa.array(
            map(self.compute, new_words.to_pylist()), _INT32_LIST_TYPE
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._numbers = pa.concat_arrays([self._numbers, new_values])
        return cache_indices


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string array, and each string's offsets into them."""
    values = values.cast(pa.large_binary())
    _validity, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words, and each text's offsets into it."""
    data, text_offsets = _get_string_buffers(texts)
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    splits = np.flatnonzero(is_separator[1:] & (data[:-1] > ord(" "))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = True

    # Do not split after multi-byte whitespace: the separator is part of the same whitespace run.
    non_ascii_splits = splits[data[splits - 1] >= 0x80]
    prev_bytes = sum(
        data[non_ascii_splits - n].astype(np.int64) << 8 * (n - 1) for n in (1, 2, 3)
    )
    multibyte_spaces = [
        int.from_bytes(space.encode()) for space in WHITE_SPACE if not space.isascii()
    ]
    is_boundary[
        non_ascii_splits[
            np.isin(prev_bytes, multibyte_spaces)
            | np.isin(prev_bytes & 0xFFFF, multibyte_spaces)
        ]
    ] = False

    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[
        punct_offsets[
            (data[punct_offsets - 1] >= ord("a"))
            & (data[punct_offsets - 1] <= ord("z"))
        ]
    ] = True

    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


register_module_by_value(__name__)
