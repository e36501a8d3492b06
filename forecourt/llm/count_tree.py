"""An R-tree of count vectors for candidate generation in set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The overlap of two sets is at most the sum of their vectors' element-wise minima. Replacing one
vector with a bounding box's upper corner gives a bound for every set in the box. (Zhang et al.,
"An efficient framework for exact set similarity search using tree structure indexes", 2017.)
"""

import numpy as np

from forecourt.llm.arrays import mix64, row_numbers

FANOUT = 16


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether the overlap and sizes give a Jaccard similarity of at least `threshold_pct`."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountTree:
    """A packed R-tree over sets of token ids, used to find similar pairs among them."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, groups: int):
        self.sizes = np.diff(offsets)
        # Skip tokens unique to one set: they add to no overlap and would loosen the bound.
        is_shared = np.bincount(tokens)[tokens] > 1
        group_ids = (mix64(tokens[is_shared].view(np.uint64)) % groups).view(np.int64)
        flat_indices = row_numbers(offsets)[is_shared] * groups + group_ids
        counts = np.bincount(flat_indices, minlength=len(self.sizes) * groups)
        self.points = counts.astype(np.int32).reshape(-1, groups)

        self._leaves = self._pack(np.arange(len(self.sizes)))
        # Levels are stored root first, with each node's upper corner and minimum set size.
        self._levels = [(self.points[self._leaves], self.sizes[self._leaves])]
        while len(self._levels[0][1]) > FANOUT:
            corners, sizes = self._levels[0]
            starts = np.arange(0, len(sizes), FANOUT)
            parents = (
                np.maximum.reduceat(corners, starts),
                np.minimum.reduceat(sizes, starts),
            )
            self._levels.insert(0, parents)

    def candidates(self, probe: int, threshold_pct: int) -> np.ndarray:
        """Return indices of sets whose similarity bound with set `probe` meets `threshold_pct`."""
        point = self.points[probe]
        size = self.sizes[probe]
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            bound = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(
                    bound, size, np.maximum(min_sizes[nodes], bound), threshold_pct
                )
            ]
        return self._leaves[nodes]

    def _pack(self, set_ids: np.ndarray) -> np.ndarray:
        """Order sets into subtrees by recursively splitting along the widest dimension."""
        if len(set_ids) <= FANOUT:
            return set_ids
        coordinates = np.column_stack([self.points[set_ids], self.sizes[set_ids]])
        set_ids = set_ids[
            np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()])
        ]
        subtree_size = FANOUT
        while subtree_size * FANOUT < len(set_ids):
            subtree_size *= FANOUT
        slices = np.split(set_ids, range(subtree_size, len(set_ids), subtree_size))
        return np.concatenate([self._pack(part) for part in slices])
