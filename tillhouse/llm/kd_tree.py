"""A KD-tree for exact maximum inner product search, built by each task over its shard of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillhouse.llm.batches import run_offsets

LEAF_ROWS = 128

# Nearby queries traverse the tree as a batch, so bounds and scores can be computed as matrix products.
_QUERY_BATCH_SIZE = 256
# Bounds are relaxed by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Node:
    """A tree node holding its rows, their tight bounding box and, unless it is a leaf, two children."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...]

    @classmethod
    def over(cls, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Node:
        """Build a subtree by splitting `rows` at the median of their widest dimension until each part fits a leaf."""
        node_points = points[rows]
        low = node_points.min(axis=0).astype(float)
        high = node_points.max(axis=0).astype(float)
        if len(rows) <= leaf_size:
            return cls(rows, low, high, ())
        middle = len(rows) // 2
        halves = np.split(
            rows[np.argpartition(node_points[:, np.argmax(high - low)], middle)],
            [middle],
        )
        return cls(
            rows, low, high, tuple(cls.over(points, half, leaf_size) for half in halves)
        )

    def leaves(self) -> Iterator[Node]:
        """Yield the leaves of the subtree rooted at this node."""
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the bounding box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


class _TopKHits:
    """The running top k hits for each query in a batch. `kth` holds the minimum score a new hit must reach."""

    def __init__(self, min_scores: np.ndarray, k: int, dtype: np.dtype) -> None:
        self.kth, self._k = min_scores.copy(), k
        self.scores = np.zeros((len(min_scores), k), dtype)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.filled = np.zeros((len(min_scores), k), bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        filled = self.filled[updated_queries]
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, filled.sum(axis=1))]
        )
        ids = np.concatenate([ids, self.ids[updated_queries][filled]])
        scores = np.concatenate([scores, self.scores[updated_queries][filled]])
        order = np.lexsort((ids, -scores, query_indices))
        offsets = run_offsets(query_indices[order])
        ranks = np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        slots = (query_indices[order], ranks)
        self.scores[slots], self.ids[slots], self.filled[slots] = (
            scores[order],
            ids[order],
            True,
        )
        full_queries = updated_queries[self.filled[updated_queries, -1]]
        self.kth[full_queries] = np.maximum(
            self.kth[full_queries], self.scores[full_queries, -1]
        )


class KDTree:
    """An index over the rows of `points`, identified by `ids`. `scored` counts the inner products computed so far."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_ROWS
    ) -> None:
        self._ids, self._points = ids, points
        self._root = Node.over(points, np.arange(len(points)), leaf_size)
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, id and score of each query's top k points, breaking ties by smaller id.

        `min_scores` holds each query's kth score from other searches, or negative infinity; lower scores are pruned.
        `excluded_ids` holds one id per query to exclude from its results.
        """
        results = []
        for batch in Node.over(
            queries, np.arange(len(queries)), _QUERY_BATCH_SIZE
        ).leaves():
            rows = batch.rows
            top_k = _TopKHits(min_scores[rows], k, self._points.dtype)
            self._traverse(
                queries[rows],
                None if excluded_ids is None else excluded_ids[rows],
                top_k,
            )
            filled = top_k.filled
            results.append(
                (
                    np.repeat(rows, filled.sum(axis=1)),
                    top_k.ids[filled],
                    top_k.scores[filled],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))

    def _traverse(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, top_k: _TopKHits
    ) -> None:
        """Traverse the tree best-first, pruning each node for queries whose kth score exceeds its upper bound."""
        root, tiebreaker = self._root, count()
        tolerance = _ROUNDING_TOLERANCE * (
            np.abs(queries) @ np.maximum(np.abs(root.low), np.abs(root.high))
        )
        heap = [
            (0.0, next(tiebreaker), root, np.arange(len(queries)), root.bounds(queries))
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            thresholds = top_k.kth - tolerance
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = child.bounds(queries[active])
                heapq.heappush(
                    heap, (-bounds.mean(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                ids = self._ids[node.rows]
                scores = queries[active] @ self._points[node.rows].T
                self.scored += scores.size
                hits = scores >= thresholds[active, None]
                if excluded_ids is not None:
                    hits &= ids != excluded_ids[active, None]
                query_indices, point_indices = np.nonzero(hits)
                top_k.offer(active[query_indices], ids[point_indices], scores[hits])
