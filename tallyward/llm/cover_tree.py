"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), built top-down with
bucketed leaves. The bound for a pair of nodes is from Curtin and Ram, "Dual-tree Fast Exact
Max-Kernel Search" (2014).
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

BASE = 1.3
LEAF_SIZE = 32

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max

# Maximum number of queries and data points scored against each other in one batch.
_QUERY_BATCH_SIZE = 256
_POINT_BATCH_SIZE = 4096
# Candidates are pre-filtered before sorting when there are more than this many per top-k slot.
_SORTED_PER_PLACE = 4
# Relative tolerance added to bounds so that rounding errors never prune a true result.
_EPSILON = 1e-6


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree: points in tree order, plus each node's span, children and radius.

    A node's centre is its first point, which is also the centre of its first child. Child centres
    are separated by more than the next power of ``BASE`` below the node's radius, and every point
    in the node lies within that distance of a child centre.
    """

    ids: np.ndarray
    points: np.ndarray
    first_point: np.ndarray
    n_points: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray
    max_norm: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Build a tree from a non-empty array of points."""
        float_points = points.astype(float)
        norms = np.linalg.norm(float_points, axis=1)
        order = np.arange(len(ids))
        spans, nodes = [(0, len(ids))], []
        for start, count in spans:
            members = order[start : start + count]
            radius, child_order, child_sizes = _split_node(
                float_points[members] - float_points[members[0]]
            )
            nodes.append(
                (
                    start,
                    count,
                    len(spans),
                    len(child_sizes),
                    radius,
                    norms[members].max(),
                )
            )
            members[:] = members[child_order]
            spans += zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes)
        min_dtype = np.min_scalar_type(
            min(points.min(initial=-1), ~points.max(initial=0))
        )
        return cls(
            ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(payload)))

    def rows(self, node: int) -> slice:
        """Return the slice of ``points`` that belongs to ``node``."""
        return slice(
            self.first_point[node], self.first_point[node] + self.n_points[node]
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.first_child[nodes], self.n_children[nodes])


class DualTreeSearch:
    """Top-``k`` search by inner product, excluding each query's own id. Ties go to the smaller id.

    ``scores`` and ``ids`` have one row per query in tree order; unfilled slots have ``NO_SCORE``.
    ``n_scored`` counts the pairs of points that could not be pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries, self._k = queries, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0
        # Lower bound on each query's kth best score.
        self._floor = np.full(len(queries.ids), NO_SCORE)
        self.extend(data)

    def extend(self, data: CoverTree) -> None:
        """Search an additional tree of new points, using the scores found so far for pruning."""
        queries, self._data = self._queries, data
        for query_leaf in np.flatnonzero(queries.n_children == 0):
            if self._floor[queries.rows(query_leaf)].min() == NO_SCORE:
                self._seed(query_leaf)
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            query_children = queries.children(np.array([query_node]))
            data_nodes = self._descend(
                query_node,
                data_nodes,
                queries.radius[query_node] if len(query_children) else -1,
            )
            if len(query_children) and len(data_nodes):
                stack += ((child, data_nodes) for child in query_children)
            elif len(data_nodes):
                self._scan(query_node, data_nodes)

    def _seed(self, query_leaf: int) -> None:
        """Initialise a query leaf's lower bounds with a greedy descent of the data tree."""
        data = self._data
        data_node = 0
        query_rows = self._queries.rows(query_leaf)
        while len(children := data.children(np.array([data_node]))):
            children = children[data.n_points[children] > self._k]
            if not len(children):
                break
            data_node = children[self._centre_scores(query_leaf, children).argmax()]
        count = min(data.n_points[data_node], self._k + LEAF_SIZE)
        if count >= self._k:
            scores = self._score(
                query_rows, data.first_point[data_node] + np.arange(count)
            )
            kth_scores = np.partition(scores, -self._k)[:, -self._k]
            self._floor[query_rows] = np.maximum(self._floor[query_rows], kth_scores)

    def _descend(
        self, query_node: int, data_nodes: np.ndarray, max_radius: float
    ) -> np.ndarray:
        """Expand data nodes that exceed ``max_radius`` into children, pruning at every level."""
        data, frontier = self._data, [data_nodes[:0]]
        while len(data_nodes := self._prune(query_node, data_nodes)):
            should_expand = (data.radius[data_nodes] > max_radius) & (
                data.n_children[data_nodes] > 0
            )
            frontier.append(data_nodes[~should_expand])
            data_nodes = data.children(data_nodes[should_expand])
        return np.concatenate(frontier)

    def _scan(self, query_leaf: int, data_nodes: np.ndarray) -> None:
        """Score data leaves by descending centre score, pruning the rest as lower bounds rise."""
        data = self._data
        query_rows = self._queries.rows(query_leaf)
        n_leaves = 1
        data_nodes = data_nodes[
            np.argsort(-self._centre_scores(query_leaf, data_nodes))
        ]
        while len(data_nodes):
            data_rows = _concat_ranges(
                data.first_point[data_nodes[:n_leaves]],
                data.n_points[data_nodes[:n_leaves]],
            )
            for query_start in range(
                query_rows.start, query_rows.stop, _QUERY_BATCH_SIZE
            ):
                query_batch = slice(
                    query_start, min(query_start + _QUERY_BATCH_SIZE, query_rows.stop)
                )
                for data_start in range(0, len(data_rows), _POINT_BATCH_SIZE):
                    self._offer(
                        query_batch,
                        data_rows[data_start : data_start + _POINT_BATCH_SIZE],
                    )
            data_nodes = self._prune(query_leaf, data_nodes[n_leaves:])
            n_leaves = 4 * n_leaves

    def _prune(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes whose upper bound reaches the query node's lowest kth score."""
        queries, data = self._queries, self._data
        query_norm = np.linalg.norm(
            queries.points[queries.first_point[query_node]].astype(float)
        )
        data_norms = np.linalg.norm(
            data.points[data.first_point[data_nodes]].astype(float), axis=1
        )
        query_radius = queries.radius[query_node]
        data_radii = data.radius[data_nodes]
        centre_scores = self._centre_scores(query_node, data_nodes)
        radius_bound = (
            centre_scores
            + query_radius * data_norms
            + data_radii * query_norm
            + query_radius * data_radii
        )
        centre_dists = np.sqrt(
            np.maximum(query_norm**2 + data_norms**2 - 2 * centre_scores, 0)
        )
        scale = queries.max_norm[query_node] ** 2 + data.max_norm[data_nodes] ** 2
        distance_bound = (
            scale - np.maximum(centre_dists - query_radius - data_radii, 0) ** 2
        ) / 2
        upper_bound = np.maximum(
            np.minimum(radius_bound, distance_bound) + _EPSILON * scale,
            -float(_MAX_SCORE),
        )
        return data_nodes[upper_bound >= self._floor[queries.rows(query_node)].min()]

    def _centre_scores(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        centre = self._queries.points[[self._queries.first_point[query_node]]]
        left, right = _align_dimensions(
            centre, self._data.points[self._data.first_point[data_nodes]]
        )
        return right.astype(float) @ left[0].astype(float)

    def _score(self, query_rows: slice, data_rows: np.ndarray) -> np.ndarray:
        bound = self._queries.max_norm[0] * self._data.max_norm[0]
        scores = _inner_products(
            self._queries.points[query_rows], self._data.points[data_rows], bound
        )
        scores[self._queries.ids[query_rows, None] == self._data.ids[data_rows]] = (
            NO_SCORE
        )
        self.n_scored += scores.size
        return scores

    def _offer(self, query_rows: slice, data_rows: np.ndarray) -> None:
        """Score a batch of data points and merge them into the given queries' top-k results."""
        k = self._k
        scores = self._score(query_rows, data_rows)
        lower_bound = self._floor[query_rows]
        is_candidate = scores >= lower_bound[:, None]
        if np.count_nonzero(is_candidate) > _SORTED_PER_PLACE * k * len(scores):
            lower_bound = np.maximum(lower_bound, np.partition(scores, -k)[:, -k])
            is_candidate = scores >= lower_bound[:, None]
        query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(data_rows))
        merged_query_idx = np.append(np.repeat(np.arange(len(scores)), k), query_idx)
        merged_scores = np.append(self.scores[query_rows], scores[query_idx, point_idx])
        merged_ids = np.append(
            self.ids[query_rows], self._data.ids[data_rows[point_idx]]
        )
        order = np.lexsort((merged_ids, ~merged_scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], np.arange(len(scores)))[:, None]
            + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self._floor[query_rows] = np.maximum(lower_bound, self.scores[query_rows, -1])


def _split_node(offsets: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Split a node and return its radius, new point order and child sizes.

    ``offsets`` holds the node's points relative to its centre. A node stays a leaf if it is small,
    or if over half its points would become centres: computing bounds for children of one or two
    points costs more than scoring them.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    radius = math.sqrt(sq_norms.max())
    leaf_result = radius, np.arange(len(offsets)), np.zeros(0, int)
    if len(offsets) <= LEAF_SIZE or radius == 0:
        return leaf_result
    cover_radius = BASE ** math.ceil(math.log(radius, BASE) - 1 - _EPSILON)
    centres = [0]
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), int)
    while min_sq_dists[furthest := min_sq_dists.argmax()] > cover_radius**2:
        if 2 * len(centres) >= len(offsets):
            return leaf_result
        sq_dists = sq_norms + sq_norms[furthest] - 2 * (offsets @ offsets[furthest])
        sq_dists[furthest] = -math.inf
        assignments[sq_dists < min_sq_dists] = len(centres)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        centres.append(furthest)
    assignments[0], min_sq_dists[0] = 0, -math.inf
    return radius, np.lexsort((min_sq_dists, assignments)), np.bincount(assignments)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _align_dimensions(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims], right[:, :n_dims]


def _inner_products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute exact inner products, clipped to int64. Floats are used only where they are exact.

    ``bound`` must be at least the product of any two norms, so it also bounds every partial sum.
    """
    left, right = _align_dimensions(left, right)
    if bound >= 2**52:
        bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if bound < 2**52:
        float_dtype = np.float32 if bound < 2**23 else np.float64
        return (left.astype(float_dtype) @ right.astype(float_dtype).T).astype(np.int64)
    exact_scores = left.astype(object) @ right.astype(object).T
    return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
