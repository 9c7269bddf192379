"""A block-max inverted index (Ding and Suel, 2011) for exact top-k search by sparse inner product."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.batches import ranges, run_offsets

BLOCK_ROWS = 64

# Bounds and scores sum over the same terms, so a score can exceed its bound only by rounding error.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An index of sparse vectors with positive weights, given as parallel arrays of `rows`, `terms` and `weights`.

    Rows are clustered by their highest-weighted term and split into blocks. Each term's postings are stored per
    block with their maximum weight, which gives an upper bound on a block's scores without reading its postings.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_ROWS,
    ) -> None:
        by_weight = np.lexsort((terms, -weights, rows))
        top_postings = by_weight[run_offsets(rows[by_weight])[:-1]]
        self._rows = rows[top_postings][
            np.lexsort((-weights[top_postings], terms[top_postings]))
        ]
        slots = np.argsort(self._rows)[np.searchsorted(rows[top_postings], rows)]
        self._block_count = len(self._rows) // block_size + 1

        order = np.lexsort((slots, terms))
        self._slots = slots[order]
        self._weights = weights[order]
        cells = (
            terms[order].astype(np.int64) * self._block_count
            + self._slots // block_size
        )
        # A cell holds the postings of one term in one block.
        self._cell_offsets = run_offsets(cells)
        self._cell_terms, self._cell_blocks = np.divmod(
            cells[self._cell_offsets[:-1]], self._block_count
        )
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_offsets[:-1])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows by positive inner product and their scores, best first with ties to the smaller id.

        Blocks are scored by descending upper bound, in batches that double in size, until none can reach the kth score.
        """
        starts, ends = np.searchsorted(self._cell_terms, [terms, terms + 1])
        cells = ranges(starts, ends)
        query_weights = np.repeat(weights, ends - starts)
        blocks = self._cell_blocks[cells]
        bounds = np.bincount(
            blocks, query_weights * self._cell_maxima[cells], self._block_count
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        rows = self._rows[:0]
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(self._block_count, bool)
            in_batch[pending[:batch_size]] = True
            new_rows, new_scores = self._score(
                cells[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending = pending[
                    bounds[pending] >= scores[-1] * (1 - _ROUNDING_TOLERANCE)
                ]
        return rows, scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._cell_offsets[cells]
        ends = self._cell_offsets[cells + 1]
        postings = ranges(starts, ends)
        slots, inverse = np.unique(self._slots[postings], return_inverse=True)
        return self._rows[slots], np.bincount(
            inverse, np.repeat(query_weights, ends - starts) * self._weights[postings]
        )
