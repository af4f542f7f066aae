"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling is a set of non-overlapping typed segments. Its score is the sum of each segment's
feature weights for its type, plus a transition weight for each pair of directly adjacent segments.
Tokens outside all segments score zero.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedloom.functions.binding import register_module_by_value

N_FEATURES = 1 << 17
_LOG_ZERO = -1e9

Segment = tuple[int, int, int]


@dataclass
class Lattice:
    """A token sequence's candidate segments, sorted by start, each with a row of feature IDs."""

    n_tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class SemiMarkovCrf:
    def __init__(self, n_types: int) -> None:
        self.weights = np.zeros((N_FEATURES, n_types), np.float32)
        self.touching = np.zeros((n_types, n_types))

    @property
    def least_score(self) -> float:
        """The score a segment must exceed to improve a labelling, given best-case transitions."""
        return -2 * max(self.touching.max(), 0)

    def promising(self, lattice: Lattice) -> list[tuple[int, int, int, float]]:
        """Prune segments that cannot be optimal; return the rest as ``(start, end, type, score)``."""
        scores = self.weights[lattice.features].sum(axis=1)
        rows, types = np.nonzero(scores > self.least_score)
        columns = lattice.starts[rows], lattice.ends[rows], types, scores[rows, types]
        return list(zip(*(column.tolist() for column in columns)))

    def decode(self, segments: Sequence[tuple[int, int, int, float]]) -> list[Segment]:
        """Return the highest-scoring labelling as ``(start, end, type)``, by Viterbi decoding."""
        by_start = defaultdict(list)
        by_end = defaultdict(list)
        for segment in segments:
            by_start[segment[0]].append(segment)
        # A path is (score, last segment, backpointer). ``best`` always ends before ``pos``.
        best = (0.0, None, None)
        for pos in sorted({bound for segment in segments for bound in segment[:2]}):
            for start, end, kind, score in by_start[pos]:
                edges = [
                    (path[0] + self.touching[path[1][2], kind], path)
                    for path in by_end[pos]
                ]
                prev_score, prev_path = max(
                    [(best[0], best), *edges], key=lambda edge: edge[0]
                )
                by_end[end].append((prev_score + score, (start, end, kind), prev_path))
            best = max([best, *by_end.pop(pos, [])], key=lambda path: path[0])
        labelling = []
        while best[1]:
            _score, segment, best = best
            labelling.append(segment)
        return labelling[::-1]

    def fit(
        self,
        examples: Sequence[tuple[Lattice, list[Segment]]],
        n_epochs: int = 4,
        batch_size: int = 32,
        learning_rate: float = 0.5,
    ) -> None:
        """Maximise the conditional likelihood of the labellings with AdaGrad."""
        rng = np.random.default_rng(0)
        by_length = sorted(examples, key=lambda example: example[0].n_tokens)
        batches = [
            by_length[i : i + batch_size] for i in range(0, len(examples), batch_size)
        ]
        sum_sq = np.full_like(self.weights, 0.1)
        transition_sum_sq = np.ones_like(self.touching)
        for batch_idx in rng.permutation(n_epochs * len(batches)):
            feature_ids, grad, transition_grad = self.gradient(
                batches[batch_idx % len(batches)]
            )
            sum_sq[feature_ids] += grad**2
            self.weights[feature_ids] += (
                learning_rate * grad / np.sqrt(sum_sq[feature_ids])
            )
            transition_sum_sq += transition_grad**2
            self.touching += (
                learning_rate * transition_grad / np.sqrt(transition_sum_sq)
            )

    def gradient(
        self, batch: Sequence[tuple[Lattice, list[Segment]]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature IDs and the feature and transition log-likelihood gradients."""
        lattices = [lattice for lattice, _labelling in batch]
        seq_ids = np.repeat(
            np.arange(len(batch)), [len(lattice.starts) for lattice in lattices]
        )
        starts, ends, features = (
            np.concatenate([getattr(lattice, name) for lattice in lattices])
            for name in ("starts", "ends", "features")
        )
        scores = self.weights.take(features.T, axis=0).sum(axis=0, dtype=float)
        marginals, expected_transitions = self._marginals(seq_ids, starts, ends, scores)

        residuals = -marginals
        transition_grad = -expected_transitions
        for seq_id, (_lattice, labelling) in enumerate(batch):
            kind_by_end = {end: kind for _start, end, kind in labelling}
            for start, end, kind in labelling:
                residuals[
                    (seq_ids == seq_id) & (starts == start) & (ends == end), kind
                ] += 1
                if start in kind_by_end:
                    transition_grad[kind_by_end[start], kind] += 1
        is_used = np.bincount(features.ravel()) > 0
        feature_ids = np.flatnonzero(is_used)
        rows = is_used.cumsum().take(features.ravel()) - 1
        grads = [
            np.bincount(rows, residual.repeat(features.shape[1]))
            for residual in residuals.T
        ]
        return feature_ids, np.stack(grads, axis=1), transition_grad

    def _marginals(
        self,
        seq_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute typed segment marginals and expected transition counts by forward-backward."""
        length = ends.max()
        alpha, alpha_end, log_z = _forward(seq_ids, starts, ends, scores, self.touching)
        backward = _forward(
            seq_ids, length - ends, length - starts, scores, self.touching.T, length
        )
        beta = backward[0][:, ::-1]
        beta_start = backward[1][:, ::-1]
        segment_logp = (
            alpha[seq_ids, starts] + scores + beta[seq_ids, ends] - log_z[seq_ids, None]
        )
        pair_logp = (
            (alpha_end - log_z[:, None, None])[..., None]
            + self.touching
            + beta_start[:, :, None]
        )
        return np.exp(segment_logp), np.exp(pair_logp).sum(axis=(0, 1))


def _forward(
    seq_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    length: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward algorithm in log space over a batch of sequences.

    Returns ``(alpha, alpha_end, log_z)``. For each position and type, ``alpha`` sums over all
    labellings up to that position, including any transition into a segment of that type starting
    there. ``alpha_end`` sums over those whose last segment has that type and ends there. ``log_z``
    is each sequence's log partition function.
    """
    shape = (seq_ids.max() + 1, (length or ends.max()) + 1, len(transitions))
    alpha = np.empty(shape)
    alpha_end = np.full(shape, _LOG_ZERO)
    log_z = np.zeros(shape[0])
    for pos in range(shape[1]):
        if len(rows := np.flatnonzero(ends == pos)):
            sequences, offsets = np.unique(seq_ids[rows], return_index=True)
            path_scores = alpha[seq_ids[rows], starts[rows]] + scores[rows]
            alpha_end[sequences, pos] = np.logaddexp.reduceat(path_scores, offsets)
        transition_scores = np.logaddexp.reduce(
            alpha_end[:, pos, :, None] + transitions, axis=1
        )
        alpha[:, pos] = np.logaddexp(log_z[:, None], transition_scores)
        log_z = np.logaddexp(log_z, np.logaddexp.reduce(alpha_end[:, pos], axis=1))
    return alpha, alpha_end, log_z


register_module_by_value(__name__)
