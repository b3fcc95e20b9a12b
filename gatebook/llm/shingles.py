"""Word shingle sets and their exact intersection and union sizes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from gatebook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct_in_rows,
    from_binary,
    flatten_matrix,
    mix64,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    to_binary,
)
from gatebook.llm.words import LOWER_CASE, Words

# Maximum number of cells in a dense matrix used for a comparison.
MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes, stored as a flat ``values`` array with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of distinct shingles of ``shingle_size`` words.

        A text with fewer words yields one shingle of all its words. Words are split on ASCII
        whitespace, and only A-Z is lowercased.
        """
        words = Words(texts, LOWER_CASE)
        ngrams = words.grams(shingle_size)
        text_starts = words.bounds[:-1]
        is_short = (words.counts > 0) & (words.counts < shingle_size)
        counts = words.counts[is_short]
        positional_hashes = words.hashes[
            concat_ranges(text_starts[is_short], counts)
        ] + concat_ranges(1, counts).view(np.uint64)
        ngrams[text_starts[is_short]] = row_sums(
            mix64(positional_hashes), lengths_to_offsets(counts)
        )
        counts = np.maximum(words.counts - shingle_size + 1, is_short)
        return cls(
            *distinct_in_rows(
                ngrams[concat_ranges(text_starts, counts)], lengths_to_offsets(counts)
            )
        )

    @classmethod
    def of_column(cls, column: pa.Array) -> ShingleSets:
        """Deserialise the sets written by ``to_column``."""
        return cls(*from_binary(column, np.uint64))

    @classmethod
    def of_arrays(cls, sets: list[np.ndarray]) -> ShingleSets:
        """Build from a non-empty list of hash arrays, one per set."""
        return cls(
            np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])
        )

    def to_column(self) -> pa.Array:
        """Serialise each set as a binary value."""
        return to_binary(self.values, self.bounds)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set, used to detect identical sets."""
        halves = [
            row_sums(hashes, self.bounds)
            for hashes in (self.values, mix64(self.values + GOLDEN_RATIO_64))
        ]
        return to_binary(*flatten_matrix(np.column_stack(halves)))

    def majority(self) -> np.ndarray:
        """Return the shingles in more than half of the sets, falling back to the most frequent."""
        shingles, counts = np.unique(self.values, return_counts=True)
        return shingles[counts >= min(len(self.sizes) // 2 + 1, counts.max())]

    @cached_property
    def _columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The set indices, offsets and weights of the sparse incidence matrix's columns.

        Columns are ordered by their first set index. Shingles that occur in exactly the same sets
        are merged into one column. Those that occur in only one set are omitted.
        """
        order = np.argsort(self.values)
        set_indices = offsets_to_row_indices(self.bounds)[order]
        run_offsets = find_run_offsets(self.values[order])
        shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
        signatures = row_sums(
            mix64(set_indices.view(np.uint64) + GOLDEN_RATIO_64), run_offsets
        )[shared_runs]
        _, first_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        column_order = np.argsort(set_indices[run_offsets[shared_runs[first_indices]]])
        columns = shared_runs[first_indices][column_order]
        lengths = np.diff(run_offsets)[columns]
        return (
            set_indices[concat_ranges(run_offsets[columns], lengths)],
            lengths_to_offsets(lengths),
            weights[column_order],
        )

    def overlaps(self, query_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of each set in ``query_indices`` with every set.

        The incidence matrix is multiplied in column chunks, using only each chunk's nonzero rows.
        """
        (set_indices, offsets, weights), num_sets = self._columns, len(self.sizes)
        query_positions = np.full(num_sets, -1)
        query_positions[query_indices] = np.arange(len(query_indices))
        columns = np.flatnonzero(row_sums((query_positions >= 0)[set_indices], offsets))
        intersections = np.zeros((len(query_indices), num_sets))
        chunk_size = MATRIX_CELLS // num_sets + 1
        for start in range(0, len(columns), chunk_size):
            chunk = columns[start : start + chunk_size]
            lengths = offsets[chunk + 1] - offsets[chunk]
            chunk_sets = set_indices[concat_ranges(offsets[chunk], lengths)]
            is_active = np.bincount(chunk_sets, minlength=num_sets) > 0
            active_sets = np.flatnonzero(is_active)
            incidence = np.zeros((len(chunk), len(active_sets)))
            incidence[
                offsets_to_row_indices(lengths_to_offsets(lengths)),
                lengths_to_offsets(is_active)[chunk_sets],
            ] = 1
            is_query = query_positions[active_sets] >= 0
            counts = (incidence[:, is_query].T * weights[chunk]) @ incidence
            intersections[
                np.ix_(query_positions[active_sets[is_query]], active_sets)
            ] += counts
        intersections = intersections.astype(np.int64)
        intersections[np.arange(len(query_indices)), query_indices] = self.sizes[
            query_indices
        ]
        return (
            intersections,
            self.sizes[query_indices, None] + self.sizes - intersections,
        )

    def distances(self, others: ShingleSets) -> np.ndarray:
        """Return the pairwise Jaccard distances from these sets to ``others``.

        Assumes that ``self`` holds only a few sets and that no set is empty.
        """
        sizes = np.append(self.sizes, others.sizes)
        num_sets = len(self.sizes)
        combined = ShingleSets(
            np.append(self.values, others.values), lengths_to_offsets(sizes)
        )
        intersections, unions = combined.overlaps(np.arange(num_sets))
        return 1 - intersections[:, num_sets:] / unions[:, num_sets:]
