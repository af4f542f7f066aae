"""Generate candidate PII spans from lines of text and extract span-level features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import sizes_to_offsets
from feedloom.llm.semi_markov import N_FEATURES, Lattice, SemiMarkovCrf

MAX_SPAN_TOKENS = 16
_TOKEN_BATCH_SIZE = 2048
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_CONTEXT_TOKENS = 3
# Floating-point tolerance: the upper bound and the score sum their weights in different orders.
_ROUNDING = 1e-2


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class Tokens:
    """Tokenized lines, with prefix sums for computing any span's features in constant time.

    A token is an alphanumeric run or any other single non-whitespace character. A span is any
    sequence of up to ``MAX_SPAN_TOKENS`` tokens within a line. Features never cross lines.
    """

    def __init__(self, text: str) -> None:
        tokens, self.starts, self.ends, line_ids = _tokenize(text)
        vocab = tokens.dictionary.to_pylist()
        token_ids = tokens.indices.to_numpy()
        self._line_ends = np.bincount(line_ids).cumsum()[line_ids]

        # Assign each token a slot, padding both ends of every line for the context window.
        self._slots = np.arange(len(line_ids)) + _CONTEXT_TOKENS * (line_ids + 1)
        n_slots = self._slots.max(initial=0) + _CONTEXT_TOKENS + 1
        hashes = (
            np.array([*map(_hash_token_features, vocab)], np.uint32)
            .reshape(-1, 3)[token_ids]
            .T
        )
        self._codes = np.zeros((3, n_slots), np.uint32)
        self._codes[:, self._slots] = hashes
        self._gaps = np.ones(n_slots, bool)
        self._gaps[self._slots[1:]] = self.starts[1:] > self.ends[:-1]

        # Polynomial prefix hashes of the token shapes and classes.
        powers = np.full(len(self), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(self), _INVERSE_HASH_BASE, np.uint64
        ).cumprod()
        self._hash_sums = np.zeros((2, len(self) + 1), np.uint64)
        self._hash_sums[:, 1:] = (hashes[1:] * powers).cumsum(axis=1)
        self._digit_bounds, self._luhn_sums = _digit_prefix_sums(text, self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def lattice(self) -> Lattice:
        """Return the unpruned lattice of all candidate spans."""
        starts = np.arange(len(self))
        return self._lattice(starts, *self._span_ends(starts))

    def pruned_lattices(self, model: SemiMarkovCrf) -> Iterator[Lattice]:
        """Yield lattices in batches, pruning spans that cannot reach the model's ``least_score``.

        Boundary feature weights are summed once per token rather than per span. Taking the best
        entity type for each boundary and each remaining feature gives an upper bound on the score.
        """
        max_weights = model.weights.max(axis=1)
        threshold = model.least_score - _ROUNDING

        def max_score(features: list[np.ndarray]) -> np.ndarray:
            return reduce(
                np.maximum, sum(model.weights.take(ids, axis=0) for ids in features).T
            )

        for offset in range(0, len(self), _TOKEN_BATCH_SIZE):
            starts = np.arange(offset, min(offset + _TOKEN_BATCH_SIZE, len(self)))
            ends, in_line = self._span_ends(starts)
            end_scores = max_score(
                self._closing_features(np.arange(offset, ends.max()) + 1)
            )
            upper_bound = max_score(self._opening_features(starts)) + end_scores.take(
                ends - (offset + 1)
            )
            for ids in self._whole_features(starts, ends):
                upper_bound += max_weights.take(ids)
            if (mask := in_line & (upper_bound > threshold)).any():
                yield self._lattice(starts, ends, mask)

    def _span_ends(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return span ends and a mask of spans that fit their line, indexed by length and start."""
        ends = starts + np.arange(1, MAX_SPAN_TOKENS + 1)[:, None]
        return (
            np.minimum(ends, self._line_ends[starts]),
            ends <= self._line_ends[starts],
        )

    def _lattice(
        self, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
    ) -> Lattice:
        columns, rows = np.nonzero(mask.T)
        starts = starts[columns]
        ends = ends[rows, columns]
        features = [
            *self._opening_features(starts),
            *self._closing_features(ends),
            *self._whole_features(starts, ends),
        ]
        return Lattice(
            len(self), starts, ends, np.stack(features, axis=1, dtype=np.int32)
        )

    def _opening_features(self, starts: np.ndarray) -> list[np.ndarray]:
        (words, shapes, classes), gaps, first = (
            self._codes,
            self._gaps,
            self._slots[starts],
        )
        features = [
            (np.zeros_like(starts),),
            *(
                (words[first + offset],)
                for offset in range(-_CONTEXT_TOKENS, _CONTEXT_TOKENS)
            ),
            (words[first - 2], words[first - 1]),
            (words[first + 1], words[first + 2]),
            (shapes[first],),
            (words[first - 1], shapes[first]),
            (shapes[first - 2], shapes[first - 1], shapes[first]),
            (classes[first - 1], gaps[first], shapes[first]),
            (classes[first - 2], gaps[first - 1], gaps[first]),
        ]
        return _feature_ids("opening", features)

    def _closing_features(self, ends: np.ndarray) -> list[np.ndarray]:
        (words, shapes, classes), gaps, last = (
            self._codes,
            self._gaps,
            self._slots[ends - 1],
        )
        features = [
            *((words[last + offset],) for offset in (-1, 0, 1)),
            (words[last - 1], words[last]),
            (shapes[last], shapes[last + 1]),
            (shapes[last], gaps[last + 1], classes[last + 1]),
            (gaps[last + 1], gaps[last + 2], classes[last + 2]),
        ]
        return _feature_ids("closing", features)

    def _whole_features(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        shapes = self._codes[1]
        shape_hash, class_hash = (
            self._span_hashes(sums, starts, ends) for sums in self._hash_sums
        )
        digits_before_end = self._digit_bounds.take(ends)
        n_digits = digits_before_end - self._digit_bounds[starts]
        luhn_even, luhn_odd = (
            sums.take(ends) == sums[starts] for sums in self._luhn_sums
        )
        features = [
            (ends - starts,),
            (shape_hash,),
            (class_hash,),
            (n_digits,),
            (class_hash, n_digits),
            (n_digits, np.where(digits_before_end & 1, luhn_odd, luhn_even)),
            (shapes[self._slots[starts]], shapes.take(self._slots.take(ends - 1))),
        ]
        return _feature_ids("whole", features)

    def _span_hashes(
        self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return (sums.take(ends) - sums[starts]) * self._inverse_powers[starts]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _tokenize(
    text: str,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, their start and end offsets, and line indices that skip blank lines."""
    code_points = _code_points(text)
    characters = code_points.view("<U1")
    is_alnum = np.strings.isalnum(characters)
    is_space = np.strings.isspace(characters)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(is_alnum[1:] & is_alnum[:-1])
    offsets = np.flatnonzero(is_boundary)
    is_token = ~is_space[offsets[:-1]]
    starts = offsets[:-1][is_token]
    ends = offsets[1:][is_token]

    data = np.frombuffer(f"{text} ".encode(), np.uint8)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[offsets]
    buffers = pa.py_buffer(byte_offsets), pa.py_buffer(data)
    tokens = pa.LargeStringArray.from_buffers(len(is_token), *buffers).filter(is_token)

    n_newlines = np.flatnonzero(code_points == ord("\n")).searchsorted(starts)
    line_ids = np.cumsum(np.diff(n_newlines, prepend=n_newlines[:1]) > 0)
    return tokens.dictionary_encode(), starts, ends, line_ids


def _digit_prefix_sums(text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative digit counts and Luhn checksums (mod 10) before each token and at the end.

    One checksum doubles the digits at even positions, and the other those at odd positions.
    """
    code_points = _code_points(text)
    positions = np.flatnonzero((code_points >= ord("0")) & (code_points <= ord("9")))
    counts = np.append(positions.searchsorted(starts), len(positions))
    digits = code_points[positions] - ord("0")
    doubled = 2 * digits - 9 * (digits > 4)
    parity = np.arange(len(digits)) % 2
    sums = np.stack(
        [sizes_to_offsets(np.where(parity == n, doubled, digits)) for n in (0, 1)]
    )
    return counts, (sums % 10).astype(np.uint8).take(counts, axis=1)


def _feature_ids(
    group: str, features: list[tuple[np.ndarray, ...]]
) -> list[np.ndarray]:
    ids = []
    for index, parts in enumerate(features):
        hashes = np.array(
            [zlib.crc32(f"{group}{index}".encode()) * _HASH_BASE % (1 << 64)], np.uint64
        )
        for part in parts:
            hashes = hashes ^ hashes >> np.uint64(29) ^ part.view(f"u{part.itemsize}")
            hashes *= np.uint64(_HASH_BASE)
        # Keep the high bits, which are the best mixed. N_FEATURES is a power of two.
        hashes >>= np.uint64(64 - (N_FEATURES - 1).bit_length())
        ids.append(hashes.view(np.int64))
    return ids


def _hash_token_features(token: str) -> tuple[int, int, int]:
    if token.isdigit():
        token_class = "0"
        shape = f"0*{min(len(token), 24)}"
    elif token.isalpha():
        # The class is case-insensitive so that context cues match regardless of capitalization.
        token_class = "a"
        shape = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
    elif token.isalnum():
        token_class = "a0"
        runs = re.sub(
            "[^0A]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "0", token[:8]))
        )
        shape = f"{runs[:3]}*{min(len(token) // 5, 8)}"
    else:
        token_class = shape = token
    return (
        zlib.crc32(token.lower().encode()),
        zlib.crc32(shape.encode()),
        zlib.crc32(token_class.encode()),
    )


register_module_by_value(__name__)
