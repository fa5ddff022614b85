"""The forward-backward algorithm over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.batches import slice_by_size, get_bytes_and_offsets, segment_sums

# Size budget per lattice: total word bytes times the number of models being scored.
_LATTICE_CELLS = 2**18


class PieceTrie:
    """Trie that finds all occurrences of all pieces. The pieces must include all single bytes."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps, self._targets = np.array(sorted(children.items())).T.copy()
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattices(
        self, words: pa.StringArray, n_models: int
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield (row slice, lattice) pairs of bounded size for the non-empty ``words``."""
        for rows in slice_by_size(
            pc.binary_length(words).to_numpy(), _LATTICE_CELLS // n_models
        ):
            data, offsets = get_bytes_and_offsets(words[rows])
            yield rows, Lattice(offsets, *self._occurrences(data, offsets))

    def _occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return match starts, ends and piece IDs, walking the trie from all positions at once."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start = end = np.arange(len(data))
        node, matches = np.zeros(len(data), np.int64), []
        while len(start):
            transition = node * 256 + data[end]
            index = np.searchsorted(self._steps, transition).clip(
                max=len(self._steps) - 1
            )
            exists = self._steps[index] == transition
            start = start[exists]
            end = end[exists] + 1
            node = self._targets[index[exists]]
            piece = self._piece_at[node]
            matches.append((start[piece >= 0], end[piece >= 0], piece[piece >= 0]))
            active = end < word_end[start]
            start = start[active]
            end = end[active]
            node = node[active]
        return map(np.concatenate, zip(*matches))


class Lattice:
    """A lattice over the byte positions of concatenated words, with one edge per piece match.

    A position that no edge crosses is a cut point: all segmentations pass through it. Segments
    between cut points are independent, so computation is vectorised across them, even within one
    very long word.
    """

    def __init__(
        self, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ):
        self._borders = offsets
        self._start = start
        self._end = end
        self.piece = piece
        self.word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[start]
        positions = np.arange(offsets[-1] + 1)
        max_end = np.zeros_like(positions)
        np.maximum.at(max_end, start + 1, end)
        self._is_joint = np.maximum.accumulate(max_end) == positions
        cut_points = positions[self._is_joint]
        segment = np.cumsum(self._is_joint)[start]
        self._joint_before = cut_points[segment - 1]
        self._joint_after = cut_points[segment]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, for each model (column)."""
        forward = self._sweep(
            self._start, self._end, self._joint_before, log_probabilities, self.piece
        )
        return segment_sums((forward * self._is_joint[:, None])[1:], self._borders)

    def posteriors(self, edge_log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        weights = edge_log_weights[:, None], np.arange(len(edge_log_weights))
        forward = self._sweep(
            self._start, self._end, self._joint_before, *weights
        ).ravel()
        backward = self._sweep(
            self._end, self._start, self._joint_after, *weights
        ).ravel()
        interior = ~self._is_joint
        log_mass = (
            (forward * interior)[self._start]
            + edge_log_weights
            + (backward * interior)[self._end]
        )
        return np.exp(log_mass - forward[self._joint_after])

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
        log_weights: np.ndarray,
        row: np.ndarray,
    ) -> np.ndarray:
        """Compute each position's log-sum-exp over paths from its segment's ``origin`` cut point.

        ``row`` maps each edge to its row of ``log_weights``, which has one column per model.
        """
        depth = np.abs(target - origin)
        order = np.argsort(depth * len(self._is_joint) + target, kind="stable")
        source = source[order]
        target = target[order]
        depth = depth[order]
        row = row[order]
        # Paths start at a cut point with weight 1, read from the sentinel last row of ``log_sums``.
        source = np.where(self._is_joint[source], -1, source)
        log_sums = np.zeros((len(self._is_joint) + 1, log_weights.shape[1]))
        edge_offsets = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        depth_offsets = np.flatnonzero(
            np.diff(depth[edge_offsets[:-1]], prepend=0, append=0)
        )
        for start, stop in pairwise(depth_offsets.tolist()):
            offsets = edge_offsets[start:stop]
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_scores = log_sums[source[edges]] + log_weights[row[edges]]
            log_sums[target[offsets]] = np.logaddexp.reduceat(
                path_scores, offsets - offsets[0]
            )
        return log_sums[:-1]
