"""A forest of random-projection trees over the vectors in one index segment.

The trees search by angular similarity. To support maximum inner product search, each vector gets an
extra dimension that equalizes the norms, and queries are zero in that dimension (Neyshabur and
Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import islice

import numpy as np

from airtally.llm.arrays import gather, lengths_to_offsets

# Number of indexed vectors sampled as queries to calibrate how many leaves a search must visit.
PROBES = 96

_QUERIES_PER_PRODUCT = 256


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over the distinct ``vectors``, with their source row ids in ``ids``.

    Nodes are numbered in level order across all trees, starting at the number of trees, so node n
    has children 2n and 2n + 1. Nodes from ``len(normals)`` onward map to the rows of ``leaves``.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    trees: int
    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    leaf_budget: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: int,
        k: int,
        recall: float,
    ) -> "Forest":
        """Build the trees and calibrate the leaf budget to reach the target ``recall`` at ``k``."""
        vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        ids = ids[np.lexsort((ids, inverse))]
        id_offsets = lengths_to_offsets(np.bincount(inverse))
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        points = np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        points = (points / np.sqrt(squared_norms.max())).astype(np.float32)

        rng = np.random.default_rng(len(vectors))
        num_leaves = 1 << ((len(vectors) - 1) // leaf_size).bit_length()
        normals = np.zeros((trees * num_leaves, points.shape[1]), np.float32)
        thresholds = np.zeros(len(normals), np.float32)
        leaves = []
        # Pad with duplicate points so that all nodes on a level have the same size.
        padded_size = -(-len(points) // num_leaves) * num_leaves
        for tree in range(trees):
            members = np.resize(rng.permutation(len(points)), (1, padded_size))
            while len(members) < num_leaves:
                level = slice(
                    (trees + tree) * len(members), (trees + tree + 1) * len(members)
                )
                normals[level], thresholds[level], members = _split(
                    points, members, rng
                )
            leaves.append(members.astype(np.int32))
        normals = normals[:, :-1]
        leaves = np.concatenate(leaves)
        forest = cls(
            vectors, ids, id_offsets, trees, normals, thresholds, leaves, len(leaves)
        )
        probes = rng.permutation(len(vectors))[:PROBES]
        return replace(forest, leaf_budget=forest._leaves_needed(probes, k, recall))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Forest":
        with np.load(io.BytesIO(content)) as arrays:
            return cls(**{name: array[()] for name, array in arrays.items()})

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's approximate top-``k`` ids and scores from the lowest-cost leaves."""
        for query, margins in zip(queries, self._margins(queries)):
            leaf_iter = self._leaves_in_order(margins)
            is_candidate = np.zeros(len(self.vectors), bool)
            while np.count_nonzero(is_candidate) < min(k, len(is_candidate)):
                is_candidate[self.leaves[list(islice(leaf_iter, self.leaf_budget))]] = (
                    True
                )
            yield self._rerank(query, np.flatnonzero(is_candidate), k)

    def scan(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's exact top-``k`` ids and scores by brute-force search."""
        return (
            self._rerank(query, np.arange(len(self.vectors)), k) for query in queries
        )

    def _margins(self, queries: np.ndarray) -> Iterator[list[float]]:
        """Yield each query's signed distance to every node's splitting hyperplane."""
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            batch = queries[start : start + _QUERIES_PER_PRODUCT]
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            batch = (batch / np.linalg.norm(batch, axis=1, keepdims=True)).astype(
                np.float32
            )
            yield from map(np.ndarray.tolist, batch @ self.normals.T - self.thresholds)

    def _leaves_in_order(self, margins: list[float]) -> Iterator[int]:
        """Yield leaves in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it,
        which estimates how far its points are from the query.
        """
        queue = [(0.0, root) for root in range(self.trees, 2 * self.trees)]
        first_leaf = len(margins)
        while queue:
            cost, node = heappop(queue)
            while node < first_leaf:
                margin = margins[node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, node ^ 1))
            yield node - first_leaf

    def _rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates by exact inner product, breaking ties by lowest id.

        Rounding in a matrix product depends on the matrix shape, so it is only used to prefilter
        candidates. Final scores are summed left to right to be reproducible across segments.
        """
        if len(rows) > k:
            approx_scores = self.vectors.take(rows, axis=0) @ query
            tolerance = 1e-9 * np.abs(approx_scores).max()
            rows = rows[
                ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
            ]
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        id_counts = np.minimum(self.id_offsets[rows + 1] - self.id_offsets[rows], k)
        ids = gather(self.ids, self.id_offsets[rows], id_counts)
        scores = np.repeat(scores, id_counts)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _leaves_needed(self, probes: np.ndarray, k: int, recall: float) -> int:
        """Return the number of leaf visits needed to reach ``recall`` on the probe queries."""
        if len(self.vectors) <= k + 1:
            return len(self.leaves)
        leaf_counts = []
        for probe, margins in zip(probes, self._margins(self.vectors[probes])):
            visited = self.leaves[list(self._leaves_in_order(margins))]
            first_seen = np.full(len(self.vectors), visited.size)
            np.minimum.at(first_seen, visited.ravel(), np.arange(visited.size))
            nearest = np.argpartition(self.vectors @ self.vectors[probe], -k - 1)[
                -k - 1 :
            ]
            leaf_counts.append(
                first_seen[nearest[nearest != probe]] // visited.shape[1] + 1
            )
        return int(np.quantile(np.concatenate(leaf_counts), recall, method="higher"))


def _split(
    points: np.ndarray, members: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each ``members`` row at the median projection onto a line through two random members."""
    num_nodes, size = members.shape
    shuffled = rng.permuted(members, axis=1)
    normals = points[shuffled[:, 0]] - points[shuffled[:, -1]]
    normals /= np.maximum(
        np.linalg.norm(normals, axis=1, keepdims=True), np.float32(1e-20)
    )
    projections = (points[members] @ normals[:, :, None])[:, :, 0]
    order = np.argsort(projections, axis=1)
    thresholds = np.take_along_axis(
        projections, order[:, size // 2 - 1 : size // 2 + 1], 1
    ).mean(1)
    return (
        normals,
        thresholds,
        np.take_along_axis(members, order, 1).reshape(2 * num_nodes, -1),
    )
