"""Ragged arrays in NumPy, stored as flat values plus ``offsets`` that mark the row boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top bits of each hash as an index into a table of ``2 ** n_bits`` slots."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty], dtype=sums.dtype
    )
    return sums


def distinct_in_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with the new offsets."""
    values = values.copy()
    offset_list = offsets.tolist()
    for start, stop in zip(offset_list, offset_list[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        row_sums(is_first, offsets, np.int64)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as a binary value, which Spark transfers much faster than a numeric array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a matrix into values and row offsets."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]


class SortedHashIndex:
    """Sorted 64-bit hashes, with a bitmap prefilter that skips binary search for most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._bits = len(hashes).bit_length() + 4
        self._taken = np.zeros(1 << self._bits, bool)
        self._taken[top_bits(hashes, self._bits)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``query_hashes`` and in this index."""
        candidates = np.flatnonzero(self._taken[top_bits(query_hashes, self._bits)])
        positions = np.searchsorted(self.hashes, query_hashes[candidates]).clip(
            max=len(self) - 1
        )
        is_match = self.hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]
