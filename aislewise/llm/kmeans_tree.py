"""A hierarchical k-means tree with best-bin-first traversal, and top-k search over its leaves within a task.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014), with the priority
queue ordered by maximum inner product instead of minimum distance.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import Self

import numpy as np

_LLOYD_ROUNDS = 12
_QUERIES_PER_CHUNK = 256
_ROWS_PER_CHUNK = 2048


@dataclass
class Branch:
    """An internal tree node. Each child is another branch or a leaf id; leaves are numbered depth-first.

    ``reaches`` estimates, for each child, how much higher its best vector scores than its centroid on a unit query.
    """

    centres: np.ndarray
    reaches: np.ndarray
    children: list[Self | int] = field(default_factory=list)

    @property
    def n_leaves(self) -> int:
        last = self.children[-1]
        return last + 1 if isinstance(last, int) else last.n_leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        for child_idx, members in _group_by_label(
            _nearest_centroids(vectors, self.centres)
        ):
            child = self.children[child_idx]
            leaves[members] = (
                child if isinstance(child, int) else child.leaves_of(vectors[members])
            )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, using a priority queue to expand the node with the highest expected best score."""
        norm, counter = np.linalg.norm(query), count()
        queue: list[tuple[float, int, Self | int]] = [(0.0, next(counter), self)]
        while queue:
            node = heapq.heappop(queue)[2]
            if isinstance(node, int):
                yield node
            else:
                for entry in zip(
                    (-(node.centres @ query) - norm * node.reaches).tolist(),
                    counter,
                    node.children,
                ):
                    heapq.heappush(queue, entry)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _group_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(label, indices)`` for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ROUNDS):
        clusters = [
            points[members]
            for _, members in _group_by_label(_nearest_centroids(points, centroids))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> Branch:
    """Recursively split a non-empty sample with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
    rng = np.random.default_rng(seed)
    leaf_ids = count()

    def split(points: np.ndarray) -> Branch:
        clusters = _run_kmeans(
            points,
            min(branching, len(points), math.ceil(1.5 * len(points) / leaf_size)),
            rng,
        )
        score_margins = [
            math.sqrt(cluster.var(axis=0).mean() * 2 * math.log(len(cluster)))
            for cluster in clusters
        ]
        branch = Branch(
            np.array([cluster.mean(axis=0) for cluster in clusters]),
            np.array(score_margins),
        )
        for cluster in clusters:
            branch.children.append(
                split(cluster)
                if leaf_size < len(cluster) < len(points)
                else next(leaf_ids)
            )
        return branch

    return split(np.unique(sample, axis=0))


def _positions_within_groups(sorted_labels: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_labels)) - np.searchsorted(sorted_labels, sorted_labels)


def top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can be in a query's top ``k``: the ``k + 1`` smallest ids per distinct vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group_ids))
    return order[_positions_within_groups(group_ids[order]) <= k]


class TopKAccumulator:
    """Tracks the ``k`` highest-scoring rows seen so far for each query.

    Candidates are selected with a matrix product. Its floating-point rounding depends on row position, so
    candidates are rescored with a sequential sum to ensure that identical vectors tie exactly.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self._slack = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        self._floors = np.full(len(queries), -np.inf)
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_pending = 0

    def search_leaves(
        self,
        probe_queries: np.ndarray,
        probe_leaves: np.ndarray,
        row_leaves: np.ndarray,
    ) -> None:
        """Score each query ``probe_queries[i]`` against the rows in leaf ``probe_leaves[i]``."""
        rows_by_leaf = dict(_group_by_label(row_leaves))
        for leaf, probes in _group_by_label(probe_leaves):
            queries = probe_queries[probes]
            rows = rows_by_leaf.get(leaf, ())
            for row_start in range(0, len(rows), _ROWS_PER_CHUNK):
                for query_start in range(0, len(queries), _QUERIES_PER_CHUNK):
                    self._meet(
                        queries[query_start : query_start + _QUERIES_PER_CHUNK],
                        rows[row_start : row_start + _ROWS_PER_CHUNK],
                    )

    def _meet(self, queries: np.ndarray, rows: np.ndarray) -> None:
        not_self = self.query_ids[queries, None] != self.ids[rows]
        scores = np.where(
            not_self, self.queries[queries] @ self.vectors[rows].T, -np.inf
        )
        thresholds = self._floors[queries]
        if len(rows) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        query_idx, row_idx = np.nonzero(
            not_self & (scores >= (thresholds - self._slack[queries])[:, None])
        )
        self._pending.append((queries[query_idx], rows[row_idx]))
        self._n_pending += len(row_idx)
        if self._n_pending > 2 * self.k * len(self.queries):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge pending candidates and return the top ``k`` as ``(queries, rows, scores)``; smaller ids win ties."""
        candidates = [
            self._best,
            *(
                (queries, rows, self._exact(queries, rows))
                for queries, rows in self._pending
            ),
        ]
        queries, rows, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((self.ids[rows], -scores, queries))
        ranks = _positions_within_groups(queries[order])
        kth = order[ranks == self.k - 1]
        top_k = order[ranks < self.k]
        self._floors[queries[kth]] = scores[kth]
        self._best, self._pending, self._n_pending = (
            (queries[top_k], rows[top_k], scores[top_k]),
            [],
            0,
        )
        return self._best

    def _exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows))
        for chunk in (
            slice(start, start + _ROWS_PER_CHUNK)
            for start in range(0, len(rows), _ROWS_PER_CHUNK)
        ):
            scores[chunk] += np.cumsum(
                self.queries[queries[chunk]] * self.vectors[rows[chunk]], axis=1
            )[:, -1]
        return scores
