"""Per-cell routines run by the tasks of the nearest-neighbour search.

Points are Arrow tables with columns `name`, `kind` and the coordinate struct `at`. Coordinate
arrays have shape (axes, points). All distances are squared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_SIZE = 64
_LEAVES_PER_BATCH = 6


def coordinates(at: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a struct column to a 2D array with one row per field."""
    return np.array([axis.to_numpy() for axis in at.flatten()])


def to_list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Split `values` into an Arrow list array with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


class KDTreePartitioner:
    """Bisects each partition of a sample on its widest axis, down to cells of at most `size`."""

    def __init__(self, partition_ids: np.ndarray, at: np.ndarray, size: int):
        order = np.argsort(partition_ids)
        groups = np.split(
            order, np.unique(partition_ids[order], return_index=True)[1][1:]
        )
        nodes = [order[:0], *(rows for rows in groups if len(rows) > size)]
        self.parts = pa.array(
            [partition_ids[rows[0]] for rows in nodes[1:]], pa.int64()
        )
        splits = []
        while len(splits) < len(nodes):
            rows = nodes[len(splits)]
            if len(rows) <= size or not (widths := np.ptp(at[:, rows], axis=1)).any():
                splits.append((0, 0.0, 0))
                continue
            values = at[widths.argmax(), rows]
            threshold = max(np.median(values), values[values > values.min()].min())
            splits.append((widths.argmax(), threshold, len(nodes)))
            nodes += [rows[values < threshold], rows[values >= threshold]]
        self.axis, self.limit, self.lower_half = map(
            np.array, zip(*splits, strict=True)
        )

    def cell_of(self, partition_ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Return each point's cell ID, or 0 if its partition was too small to split."""
        node = (
            pc.index_in(partition_ids, self.parts)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        while len(rows := np.flatnonzero(self.lower_half[node])):
            split = node[rows]
            node[rows] = self.lower_half[split] + (
                at[self.axis[split], rows] >= self.limit[split]
            )
        return node


def nearest(
    queries: pa.Table, points: pa.Table, bounds: np.ndarray | float, k: int
) -> tuple:
    """Find each query point's `k` nearest neighbours of another kind within its distance bound.

    Ties are broken by ascending name. Return the neighbour count per query point, the flattened
    neighbour names and distances, and the tightened bounds.
    """
    points = points.sort_by("name")
    all_kinds = pa.concat_arrays([*queries["kind"].chunks, *points["kind"].chunks])
    query_kind, kind = np.split(
        all_kinds.dictionary_encode().indices.to_numpy(), [len(queries)]
    )
    query_coords = coordinates(queries["at"])
    coords = coordinates(points["at"])
    leaves = _leaves(coords, np.arange(len(points)))
    low = np.column_stack([coords[:, leaf].min(axis=1) for leaf in leaves])
    high = np.column_stack([coords[:, leaf].max(axis=1) for leaf in leaves])
    leaf_kind = np.array(
        [-1 if np.ptp(kind[leaf]) else kind[leaf[0]] for leaf in leaves]
    )

    bounds = np.full(len(queries), bounds)
    top_dist = np.full((len(queries), k), np.inf)
    top_idx = np.zeros((len(queries), k), np.int64)
    for block in _leaves(query_coords, np.arange(len(queries))):
        pending, leaf_dist = np.arange(len(leaves)), _box_distances(
            query_coords[:, block], query_coords[:, block], low, high
        )
        # NaN compares false against every bound, even infinity, so these leaves are skipped.
        leaf_dist[query_kind[block, None] == leaf_kind] = np.nan
        while (in_range := leaf_dist <= bounds[block, None]).any():
            eligible = np.flatnonzero(in_range.any(axis=0))
            eligible = eligible[np.argsort(np.fmin.reduce(leaf_dist[:, eligible]))]
            batch, remaining = (
                eligible[:_LEAVES_PER_BATCH],
                eligible[_LEAVES_PER_BATCH:],
            )
            rows = block[in_range[:, batch].any(axis=1)]
            candidates = np.sort(np.concatenate([leaves[i] for i in pending[batch]]))
            squared = sum(
                np.square(a[rows, None] - b[candidates])
                for a, b in zip(query_coords, coords, strict=True)
            )
            squared[query_kind[rows, None] == kind[candidates]] = np.inf
            top_dist[rows], top_idx[rows] = _merge_nearest(
                top_dist[rows], top_idx[rows], squared, candidates
            )
            bounds[rows] = np.minimum(bounds[rows], top_dist[rows, -1])
            pending, leaf_dist = pending[remaining], leaf_dist[:, remaining]
    found = np.isfinite(top_dist) & (top_dist <= bounds[:, None])
    names = points["name"].combine_chunks().take(top_idx[found])
    return found.sum(axis=1), names, pa.array(top_dist[found]), bounds


def find_candidate_cells(
    points: pa.Table, bounds: np.ndarray, cell_stats: pa.Table, k: int
) -> tuple:
    """For each point in a cell, return the other cells that may hold a neighbour, and its bound.

    An unbounded point takes its bound from the nearest cells guaranteed to hold `k` candidates.
    """
    cell_stats = cell_stats.filter(pc.equal(cell_stats["part"], points["part"][0]))
    coords, low, high = map(
        coordinates, (points["at"], cell_stats["low"], cell_stats["high"])
    )
    cell_ids, main_counts, other_counts = (
        cell_stats[name].to_numpy() for name in ("cell", "main", "rest")
    )
    all_kinds = pa.concat_arrays(
        [*points["kind"].chunks, *cell_stats["main_kind"].chunks]
    )
    kind, main_kind = np.split(
        all_kinds.dictionary_encode().indices.to_numpy(), [len(points)]
    )

    bounds = bounds.copy()
    rows = []
    candidate_cells = []
    for block in _leaves(coords, np.arange(len(points))):
        for kind_id in np.unique(kind[block][np.isinf(bounds[block])]):
            kind_rows = block[kind[block] == kind_id]
            max_dist = _box_distances(
                coords[:, kind_rows], coords[:, kind_rows], high, low
            )
            candidate_counts = np.where(
                main_kind == kind_id,
                other_counts,
                np.maximum(main_counts, other_counts),
            )
            order = np.argsort(max_dist[0])
            num_cells = np.searchsorted(np.cumsum(candidate_counts[order]), k) + 1
            if num_cells <= len(order):
                bounds[kind_rows] = max_dist[:, order[:num_cells]].max(axis=1)
        block_coords = coords[:, block]
        min_dist = _box_distances(
            block_coords.min(axis=1)[:, None],
            block_coords.max(axis=1)[:, None],
            low,
            high,
        )[0]
        nearby = np.flatnonzero(
            (min_dist <= bounds[block].max()) & (cell_ids != points["cell"][0].as_py())
        )
        in_range = (
            _box_distances(block_coords, block_coords, low[:, nearby], high[:, nearby])
            <= bounds[block, None]
        )
        has_other_kinds = (kind[block, None] != main_kind[nearby]) | (
            other_counts[nearby] > 0
        )
        row_idx, cell_idx = np.nonzero(in_range & has_other_kinds)
        rows.append(block[row_idx])
        candidate_cells.append(cell_ids[nearby[cell_idx]])
    rows = np.concatenate(rows)
    candidate_cells = np.concatenate(candidate_cells)
    counts = np.bincount(rows, minlength=len(points))
    return to_list_array(counts, pa.array(candidate_cells[np.argsort(rows)])), bounds


def _leaves(at: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split row indices into k-d tree leaves of at most `_LEAF_SIZE` points."""
    if len(rows) <= _LEAF_SIZE:
        return [rows]
    coords = at.take(rows, axis=1)
    mid = len(rows) // 2
    rows = rows[np.argpartition(coords[np.ptp(coords, axis=1).argmax()], mid)]
    return _leaves(at, rows[:mid]) + _leaves(at, rows[mid:])


def _box_distances(
    query_low: np.ndarray, query_high: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the minimum distance from each query bounding box to each target bounding box.

    Swapping `low` and `high` gives the distance to the target's farthest corner instead.
    """
    intervals = zip(
        query_low[:, :, None], query_high[:, :, None], low, high, strict=True
    )
    return sum(
        np.square(np.maximum(np.maximum(c - b, a - d), 0)) for a, b, c, d in intervals
    )


def _merge_nearest(
    top_dist: np.ndarray,
    top_idx: np.ndarray,
    squared: np.ndarray,
    candidates: np.ndarray,
) -> tuple:
    """Merge `candidates` into each row's k nearest and return the distances and point indices."""
    rows = np.arange(len(top_dist))
    k = top_dist.shape[1]
    top_dist = np.hstack([top_dist, top_dist])
    top_idx = np.hstack([top_idx, top_idx])
    for i in range(k):
        min_idx = squared.argmin(axis=1)
        top_dist[:, i], top_idx[:, i] = squared[rows, min_idx], candidates[min_idx]
        squared[rows, min_idx] = np.inf
    order = np.lexsort((top_idx, top_dist))[:, :k]
    return top_dist[rows[:, None], order], top_idx[rows[:, None], order]
