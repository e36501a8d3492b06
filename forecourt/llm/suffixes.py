"""Sort suffixes to a fixed depth using bucket-pointer refinement.

Suffixes are first bucketed by their leading q-gram, and each points to the start of its bucket in
the suffix array. Buckets with multiple suffixes are then sorted by the pointers at later offsets.
The updated pointers represent longer prefixes and become the sort keys for the next refinement.
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.)
"""

import numpy as np

from forecourt.llm.arrays import uint64_windows, run_offsets

Q_GRAM_BYTES = 8


def bucket_pointers(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple:
    """Return the positions with at least `depth` bytes left in their text, and their pointers.

    Pointers sort like the `depth`-byte prefixes, and are equal if and only if the prefixes are.
    """
    remaining = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    pointer_bits = max(1, len(data).bit_length())
    pointers = np.zeros(len(data), np.uint32)

    sorted_depth = min(Q_GRAM_BYTES, depth)
    unsorted = np.flatnonzero(remaining >= sorted_depth)
    q_grams = uint64_windows(data)[unsorted] >> (8 * (Q_GRAM_BYTES - sorted_depth))
    unsorted = _refine_buckets(pointers, unsorted, q_grams, "quicksort")

    while sorted_depth < depth:
        # Pack as many pointers as fit into each key. The last offset is clamped to end at `depth`.
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        unsorted = unsorted[remaining[unsorted] >= next_depth]
        keys = np.zeros(len(unsorted), np.uint64)
        for offset in range(0, next_depth, sorted_depth):
            keys <<= pointer_bits
            keys |= pointers[min(offset, next_depth - sorted_depth) :][unsorted]
        # Merge sort takes advantage of the buckets already being in order.
        unsorted = _refine_buckets(pointers, unsorted, keys, "mergesort")
        sorted_depth = next_depth

    positions = np.flatnonzero(remaining >= depth)
    return positions, pointers[positions]


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, sort_kind: str
) -> np.ndarray:
    """Split buckets by `keys`, update `pointers` in place, and return the suffixes still tied."""
    order = np.argsort(keys, kind=sort_kind)
    suffixes = suffixes[order]
    key_offsets = run_offsets(keys[order])
    old_pointers = pointers[suffixes[key_offsets[:-1]]]
    bucket_offsets = run_offsets(old_pointers)
    bucket_starts = np.repeat(key_offsets[bucket_offsets[:-1]], np.diff(bucket_offsets))
    sizes = np.diff(key_offsets)
    pointers[suffixes] = np.repeat(
        (old_pointers + key_offsets[:-1] - bucket_starts).astype(np.uint32), sizes
    )
    return suffixes[np.repeat(sizes > 1, sizes)]
