"""NumPy helpers for ragged arrays: a flat array of values, split into rows by `offsets`."""

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def covered_spans(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple:
    """Merge intervals, sorted by start, into maximal `(row, start, end)` spans.

    Adjacent intervals are merged too, but never across rows. Positions are relative to the row.
    """
    rows = np.searchsorted(offsets, starts, "right") - 1
    max_ends = np.maximum.accumulate(ends)
    gap_counts = np.cumsum(starts > np.roll(max_ends, 1))
    spans = run_offsets(rows, gap_counts)
    rows = rows[spans[:-1]]
    return (
        rows,
        starts[spans[:-1]] - offsets[rows],
        max_ends[spans[1:] - 1] - offsets[rows],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any output bits can be used for bucketing."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine `length` consecutive hashes into one for each position in `starts`."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(length):
        combined = (combined + hashes[step:][starts]) * GOLDEN_GAMMA
    return mix64(combined)


def sequence_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """Assign an id to each sliding window of `length` ids. Only equal windows share an id."""
    ids, window_size = ids.astype(np.int64), 1
    while window_size < length:
        step = min(window_size, length - window_size)
        ids = np.unique(ids[:-step] << 32 | ids[step:], return_inverse=True)[1]
        window_size += step
    return ids


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return each 8-byte window as a big-endian (order-preserving) uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def to_list_array(
    values: pa.Array | np.ndarray, rows: np.ndarray, row_count: int
) -> pa.Array:
    """Build an Arrow array with one list per row. `values` must be sorted by `rows`."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
