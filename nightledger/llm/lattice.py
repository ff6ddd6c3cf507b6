"""Segmentation lattices of words over a subword vocabulary.

Based on Kudo, "Subword Regularization" (2018). The forward and backward passes are vectorized
across words and advance one byte position per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from nightledger.llm.arrays import lengths_to_offsets

_DEAD, _ROOT = 0, 1


class PieceTrie:
    """A byte trie that finds all vocabulary pieces in a text. Id ``len(pieces)`` means no match."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": _ROOT}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) + 1)
        self._next = np.full(
            (len(nodes) + 1) * 256, _DEAD, np.min_scalar_type(len(nodes))
        )
        for prefix, node in nodes.items():
            if prefix:
                self._next[nodes[prefix[:-1]] * 256 + prefix[-1]] = node
        self._piece = np.full(
            len(nodes) + 1, len(pieces), np.min_scalar_type(len(pieces))
        )
        self._piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def endings(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose ``[n - 1, end]`` entry is the piece id of ``data[end - n:end]``.

        The last byte of ``data`` must not occur in any piece.
        """
        rows = []
        ends = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        while len(ends):
            nodes = self._next.take(nodes * 256 + data[ends])
            active = np.flatnonzero(nodes)
            ends = ends[active] + 1
            nodes = nodes[active].astype(np.int64)
            rows.append(np.full(len(data), self._piece[_DEAD]))
            rows[-1][ends] = self._piece[nodes]
        return np.stack(rows)


class Lattice:
    """All segmentations of a batch of words, each including its leading space.

    ``log_weights`` are the natural log probabilities of the pieces. Every byte in the words must
    itself be a piece, so that each word has at least one segmentation.
    """

    def __init__(
        self, words: Sequence[bytes], trie: PieceTrie, log_weights: np.ndarray
    ):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = lengths_to_offsets(lengths + 1)[:-1]
        self._ends = starts + lengths
        self._longest_first = starts[np.argsort(-lengths, kind="stable")]
        self._at_least = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._endings = trie.endings(
            np.frombuffer(b" " + b"\n ".join(words) + b"\n", np.uint8)
        )
        self._log_weights = np.append(log_weights, -np.inf)

        self._forward = np.zeros(self._endings.shape[1])
        for nodes, _, _, scores in self._steps(range(1, len(self._at_least))):
            max_score = scores.max(axis=0)
            self._forward[nodes] = max_score + np.log(
                np.exp(scores - max_score).sum(axis=0)
            )

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalized over its segmentations."""
        return self._forward[self._ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        counts = np.zeros(len(self._log_weights))
        node_counts = np.zeros(len(self._forward))
        node_counts[self._ends] = word_counts
        for nodes, sources, pieces, scores in self._steps(
            range(len(self._at_least) - 1, 0, -1)
        ):
            edge_counts = np.exp(scores - self._forward[nodes]) * node_counts[nodes]
            node_counts[sources] += edge_counts
            np.add.at(counts, pieces.ravel(), edge_counts.ravel())
        return counts[:-1]

    def _steps(self, positions: range) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each position's nodes and the source, piece and score of their incoming edges."""
        for position in positions:
            nodes = self._longest_first[: self._at_least[position]] + position
            pieces = self._endings[:position].take(nodes, axis=1).astype(np.int64)
            sources = nodes - np.arange(1, len(pieces) + 1)[:, None]
            yield nodes, sources, pieces, self._forward[sources] + self._log_weights[
                pieces
            ]
