"""Exact top-k dot product search over an inverted index that stores each posting block's maximum weight.

The upper bounds follow Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks
cover the same row ranges for all terms, so a query's upper bound for each block is a single weighted sum.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.kernels.arrays import expand_counts, find_run_bounds

BLOCK_ROWS = 32

# The number of scored blocks grows by this factor on each search pass.
_GROWTH_FACTOR = 8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class Neighbours(NamedTuple):
    """The top-k rows and their scores in descending score order, and the number of blocks scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored_blocks: int


class BlockMaxIndex:
    """Inverted index over a matrix of positive values. Pruning works best when similar rows are adjacent."""

    def __init__(
        self, matrix: SparseRows, num_terms: int, block_rows: int = BLOCK_ROWS
    ):
        term_order = np.argsort(matrix.terms, kind="stable")
        self._block_rows = block_rows
        self._weights = matrix.values[term_order]
        blocks, self._places = np.divmod(matrix.rows[term_order], block_rows)
        # A segment holds the postings of one term in one block.
        self._segment_bounds = find_run_bounds(matrix.terms[term_order], blocks)
        segment_starts = self._segment_bounds[:-1]
        self._segment_blocks, self._segment_maxima = blocks[
            segment_starts
        ], np.maximum.reduceat(self._weights, segment_starts)
        self._term_bounds = np.searchsorted(
            matrix.terms[term_order][segment_starts], np.arange(num_terms + 1)
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbours:
        """Return the ``k`` rows with the highest positive dot product, breaking ties by lowest row index.

        Blocks are scored in descending order of upper bound, until all remaining bounds are below the k-th best score.
        """
        term_indices, segments = _expand_groups(self._term_bounds, terms)
        blocks = self._segment_blocks[segments]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[blocks]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        num_scored = 0
        num_eligible = np.count_nonzero(upper_bounds)
        while num_scored < num_eligible:
            stop = min(_GROWTH_FACTOR * max(num_scored, 1), num_eligible)
            selected = np.flatnonzero(
                (block_ranks >= num_scored) & (block_ranks < stop)
            )
            segment_indices, postings = _expand_groups(
                self._segment_bounds, segments[selected]
            )
            slots = (
                block_ranks[selected][segment_indices] - num_scored
            ) * self._block_rows + self._places[postings]
            dot_products = np.bincount(
                slots,
                query_weights[selected][segment_indices] * self._weights[postings],
            )
            candidates = np.flatnonzero(
                dot_products >= scores[-1] if len(scores) == k else dot_products
            )
            rank_offsets, row_offsets = np.divmod(candidates, self._block_rows)
            rows = np.concatenate(
                [
                    rows,
                    block_order[num_scored + rank_offsets] * self._block_rows
                    + row_offsets,
                ]
            )
            scores = np.concatenate([scores, dot_products[candidates]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_scored = stop
            if len(scores) == k:
                num_eligible = np.count_nonzero(upper_bounds >= scores[-1])
        return Neighbours(rows, scores, num_scored)


def _expand_groups(
    bounds: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each element of the given groups, its group's position in ``groups`` and its global index."""
    group_indices, positions = expand_counts(bounds[groups + 1] - bounds[groups])
    return group_indices, bounds[groups][group_indices] + positions
