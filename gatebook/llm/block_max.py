"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gatebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

BLOCK_SIZE = 64
EPSILON = 1e-9


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format, with row offsets in ``bounds``.

    Each vector must be non-empty, with ascending ``terms`` and positive ``weights``.
    """

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class BlockMaxIndex:
    """Posting lists partitioned into vector blocks, with each term's maximum weight per block."""

    def __init__(self, vectors: SparseRows, terms: int) -> None:
        self.size = len(vectors.bounds) - 1
        self.blocks = -(-self.size // BLOCK_SIZE)
        vector_ids = offsets_to_row_indices(vectors.bounds)
        # Cluster vectors by their highest-weighted term to keep the block upper bounds tight.
        top_entries = np.lexsort((-vectors.weights, vector_ids))[vectors.bounds[:-1]]
        vector_order = np.lexsort(
            (vectors.weights[top_entries], vectors.terms[top_entries])
        )
        self._vector_at = np.full(self.blocks * BLOCK_SIZE, self.size)
        self._vector_at[: self.size] = vector_order
        block_ids, slots = np.divmod(np.argsort(vector_order)[vector_ids], BLOCK_SIZE)
        posting_keys = vectors.terms * self.blocks + block_ids
        posting_order = np.argsort(posting_keys, kind="stable")
        self._seats = slots[posting_order]
        self._weights = vectors.weights[posting_order]
        self._postings = lengths_to_offsets(
            np.bincount(posting_keys, minlength=terms * self.blocks)
        )
        self._maxima = np.zeros((terms, self.blocks))
        np.maximum.at(self._maxima, (vectors.terms, block_ids), vectors.weights)

    def _block_scores(
        self, queries: SparseRows, query_ids: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each selected query with every vector in its block."""
        lengths = np.diff(queries.bounds)[query_ids]
        entries = concat_ranges(queries.bounds[query_ids], lengths)
        rows = offsets_to_row_indices(lengths_to_offsets(lengths))
        posting_keys = queries.terms[entries] * self.blocks + block_ids[rows]
        counts = self._postings[posting_keys + 1] - self._postings[posting_keys]
        posting_indices = concat_ranges(self._postings[posting_keys], counts)
        products = (
            np.repeat(queries.weights[entries], counts) * self._weights[posting_indices]
        )
        score_indices = (
            np.repeat(rows * BLOCK_SIZE, counts) + self._seats[posting_indices]
        )
        return np.bincount(
            score_indices, products, len(query_ids) * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` vector ids and inner products, breaking ties by lowest id.

        Each query scans blocks in descending order of upper bound, and terminates early once the
        bound falls below its k-th best score.
        """
        n_queries = len(queries.bounds) - 1
        k = min(k, self.size)
        top_ids = np.full((n_queries, k), self.size)
        top_scores = np.full((n_queries, k), -1.0)
        upper_bounds = np.zeros((n_queries, self.blocks))
        for query_id, (start, stop) in enumerate(
            zip(queries.bounds, queries.bounds[1:])
        ):
            upper_bounds[query_id] = (
                queries.weights[start:stop] @ self._maxima[queries.terms[start:stop]]
            )
        active = np.arange(n_queries)
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, block_ids[active]] + EPSILON
                >= top_scores[active, -1]
            ]
            if not len(active):
                break
            candidate_ids = np.hstack(
                [
                    top_ids[active],
                    self._vector_at.reshape(-1, BLOCK_SIZE)[block_ids[active]],
                ]
            )
            candidate_scores = np.hstack(
                [
                    top_scores[active],
                    self._block_scores(queries, active, block_ids[active]),
                ]
            )
            top_positions = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_positions, axis=1)
            top_scores[active] = np.take_along_axis(
                candidate_scores, top_positions, axis=1
            )
        return top_ids, top_scores
