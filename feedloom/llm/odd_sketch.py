"""Compute word shingles, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash sample. The
samples that two documents share cancel in the XOR of their sketches, so the result encodes only
the few that differ. That makes it most precise for the highly similar pairs that matter here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SHINGLE_BATCH_SIZE = 512
_MARGIN_STDDEVS = 6


@dataclass(frozen=True)
class Similarity:
    """The Jaccard threshold for near-duplicates, and the sketches used to find candidate pairs.

    With the defaults, the false negative rate (a pair shares no band or fails the sketch filter)
    is about one in a million at the threshold, and two in a billion at a similarity of 0.8.
    """

    min_percent: int = 75
    shingle_words: int = 5
    n_bands: int = 51
    band_rows: int = 5
    sketch_words: int = 16

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield sorted, distinct 64-bit shingle hashes per text. A short text is one shingle."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = (
            tokens.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        shingles = _hash_shingles(word_hashes, self.shingle_words)
        for start, end in pairwise(
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
        ):
            if end - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )
            else:
                yield _hash_shingles(word_hashes[start:end], max(end - start, 1))

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum shingle hash under each hash function."""
        odd_hashes = shingles.astype(np.uint32) | 1
        signature = np.full(len(self._multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            hashes = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                * self._multipliers
            )
            np.minimum(signature, hashes.min(axis=0), out=signature)
        return signature

    def fold(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert MinHash signatures to LSH band keys and odd sketches, one row per document."""
        n_rows, n_samples = signatures.shape
        sample_hashes = _mix(
            signatures + (np.arange(n_samples, dtype=np.uint64) << np.uint64(32))
        )
        bands = sample_hashes.reshape(n_rows, self.n_bands, self.band_rows).sum(axis=2)
        n_bits = 64 * self.sketch_words
        bit_indices = (sample_hashes % n_bits).astype(np.int64) + n_bits * np.arange(
            n_rows
        )[:, None]
        parity = np.zeros(n_rows * n_bits, bool)
        np.logical_xor.at(parity, bit_indices.ravel(), True)
        return bands.view(np.int64), np.packbits(parity).view(np.int64).reshape(
            n_rows, -1
        )

    def may_be_similar(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Return whether each estimated similarity reaches the threshold minus an error margin."""
        threshold = self.min_percent / 100
        n_samples = len(self._multipliers)
        margin = _MARGIN_STDDEVS * math.sqrt(threshold * (1 - threshold) / n_samples)
        possible_distances = np.arange(64 * self.sketch_words + 1)
        return (self.estimate(possible_distances) >= threshold - margin)[
            hamming_distances
        ]

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from sketch distances, correcting for bit collisions."""
        n_bits = 64 * self.sketch_words
        unsaturated_fraction = np.maximum(1 - 2 * hamming_distances / n_bits, 1e-9)
        return np.maximum(
            1 + n_bits / (4 * len(self._multipliers)) * np.log(unsaturated_fraction), 0
        )

    def is_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Run the exact Jaccard threshold check on two non-empty sets from :meth:`shingle_sets`."""
        n_shared = np.count_nonzero(
            first.take(first.searchsorted(second), mode="clip") == second
        )
        return 100 * n_shared >= self.min_percent * (
            len(first) + len(second) - n_shared
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = (
            np.arange(1, self.n_bands * self.band_rows + 1, dtype=np.uint64) * _GOLDEN
        )
        return _mix(seeds).astype(np.uint32) | 1


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + len(hashes)]
    return _mix(hashes)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


register_module_by_value(__name__)
