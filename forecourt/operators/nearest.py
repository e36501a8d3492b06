"""Exact k-nearest-neighbour search among points of a different kind, without a cross join.

A k-d tree partitions each group into cells of thousands of points. A point first searches its own
cell, which gives an upper bound on the distance to its k-th neighbour. It is sent to another cell
only if that cell lies within the bound, so most points are resolved locally and none is shuffled
with its candidates.

The splits are chosen from a sample of bounded size. They only distribute the work and do not affect
the results.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators import cells
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_per_group
from forecourt.sources.scratch import materialize_with_metrics, stage

MAX_CELL_POINTS = 16_384

# Above about 250 million points the sample size is capped, so cells exceed their target size.
_SAMPLE_PER_CELL = 32
_MAX_SAMPLE = 500_000
_POINTS_PER_TASK = 250_000

_LOCATION_KEYS = ("part", "kind", "at")
_CELL_KEYS = ("part", "cell")

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)


def nearest_of_other_kinds(
    points: DataFrame, group: str, kind: str, name: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Find up to `k` nearest neighbours per point with the same `group` and a different `kind`.

    The `name` column must uniquely identify points. No column may be null, and `axes` should be
    standardized. Returns `name`, a 1-based `rank`, the `neighbour` and its Euclidean `distance`.
    """
    coords = F.struct(*(F.col(axis).cast("double").alias(axis) for axis in axes))
    points = points.select(name, group, kind, coords).toDF("name", *_LOCATION_KEYS)
    # A search needs at most `k` duplicates of a point. One more, the leader, represents the rest.
    is_leader = F.col("copy") > k
    capped_points, counts = materialize_with_metrics(
        top_per_group(points, _LOCATION_KEYS, ["name"], k + 1, "copy"),
        stage,
        points=F.count("*"),
        leaders=F.count_if(is_leader),
    )
    cell_points = capped_points.withColumn(
        "cell", _cell_id(capped_points, counts["points"])
    )
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * max(
        1, math.ceil(counts["points"] / (cores * _POINTS_PER_TASK))
    )
    neighbours = _search_neighbours(cell_points, num_partitions, k)

    result_cols = ["rank", "neighbour", F.sqrt("squared").alias("distance")]
    nearest = neighbours.select("name", *result_cols)
    if counts["leaders"]:
        leaders = capped_points.filter(is_leader).select(
            *_LOCATION_KEYS, F.col("name").alias("leader")
        )
        duplicates = (
            lookup(points, leaders, _LOCATION_KEYS)
            .filter("name > leader")
            .select("name", "leader")
        )
        leader_results = neighbours.filter(is_leader).groupBy(
            F.col("name").alias("leader")
        )
        leader_results = leader_results.agg(
            F.collect_list(F.struct(*result_cols)).alias("answer")
        )
        nearest = nearest.union(
            lookup(duplicates, leader_results, ["leader"]).select(
                "name", F.inline("answer")
            )
        )
    return nearest.withColumnRenamed("name", name)


def _cell_id(points: DataFrame, count: int) -> Column:
    """Return each point's cell ID. A group that needs no split is the single cell 0."""
    fraction = min(1.0, _SAMPLE_PER_CELL / MAX_CELL_POINTS, _MAX_SAMPLE / max(count, 1))
    sample = (
        points.select(F.xxhash64("part").alias("part"), "at")
        .sample(fraction, seed=0)
        .toArrow()
    )
    leaf_size = min(_SAMPLE_PER_CELL, MAX_CELL_POINTS)
    partitioner = cells.KDTreePartitioner(
        sample["part"].to_numpy(), cells.coordinates(sample["at"]), leaf_size
    )

    @F.arrow_udf("bigint")
    def assign_cell(group_hashes: pa.Array, coords: pa.Array) -> pa.Array:
        return pa.array(
            partitioner.cell_of(group_hashes.to_numpy(), cells.coordinates(coords))
        )

    return assign_cell(F.xxhash64("part"), "at")


def _collect_cell_bounds(cell_points: DataFrame) -> pa.Table:
    """Collect each cell's bounding box and point counts for its most common kind and the rest.

    Groups that were not split are excluded.
    """

    def aggregate_bounds(low_col: str, high_col: str) -> list[Column]:
        axes = cell_points.schema["at"].dataType.names
        return [
            F.struct(
                *(agg_func(F.col(source)[axis]).alias(axis) for axis in axes)
            ).alias(side)
            for side, agg_func, source in (
                ("low", F.min, low_col),
                ("high", F.max, high_col),
            )
        ]

    kind_stats = cell_points.groupBy(*_CELL_KEYS, "kind").agg(
        F.count("*").alias("size"), *aggregate_bounds("at", "at")
    )
    cell_bounds = kind_stats.groupBy(*_CELL_KEYS).agg(
        F.max_by("kind", "size").alias("main_kind"),
        F.max("size").alias("main"),
        (F.sum("size") - F.max("size")).alias("rest"),
        *aggregate_bounds("low", "high"),
    )
    return cell_bounds.filter("cell > 0").toArrow()


def _search_neighbours(
    cell_points: DataFrame, num_partitions: int, k: int
) -> DataFrame:
    """Return a row per point (`name`, `copy`) and `neighbour`, with `rank` and `squared` distance."""
    local_results = stage(_search_own_cell(cell_points, num_partitions, k))
    pairs = F.posexplode(F.arrays_zip("neighbour", "squared"))
    neighbours = local_results.select(
        "name", "copy", (F.size("visits") > 0).alias("travels"), pairs
    )
    neighbours = neighbours.select(
        "name", "copy", "travels", "col.*", (F.col("pos") + 1).alias("rank")
    )
    candidates = neighbours.filter("travels").drop("travels", "rank")
    candidates = candidates.unionByName(
        stage(_search_other_cells(local_results, num_partitions, k))
    )
    top_k = top_per_group(candidates, ["name", "copy"], ["squared", "neighbour"], k)
    return neighbours.filter("NOT travels").drop("travels").unionByName(top_k)


def _search_own_cell(cell_points: DataFrame, num_partitions: int, k: int) -> DataFrame:
    """Add same-cell neighbours as arrays, their distance `bound`, and cells to probe (`visits`)."""
    broadcast_bounds = cell_points.sparkSession.sparkContext.broadcast(
        _collect_cell_bounds(cell_points)
    )

    def search(points: pa.Table) -> pa.Table:
        counts, neighbours, sq_distances, bounds = cells.nearest(
            points, points, np.inf, k
        )
        candidate_cells, bounds = cells.find_candidate_cells(
            points, bounds, broadcast_bounds.value, k
        )
        new_cols = [
            cells.to_list_array(counts, neighbours),
            cells.to_list_array(counts, sq_distances),
            bounds,
            candidate_cells,
        ]
        names = [*points.column_names, "neighbour", "squared", "bound", "visits"]
        return pa.table([*points.columns, *new_cols], names)

    template = cell_points.withColumns(
        {
            "neighbour": F.array("name"),
            "squared": F.lit(None).cast("array<double>"),
            "bound": F.lit(None).cast("double"),
            "visits": F.lit(None).cast("array<bigint>"),
        }
    )
    return (
        cell_points.repartition(num_partitions, *_CELL_KEYS)
        .groupBy(*_CELL_KEYS)
        .applyInArrow(search, template.schema)
    )


def _search_other_cells(
    local_results: DataFrame, num_partitions: int, k: int
) -> DataFrame:
    """Search each point's candidate cells for neighbours within its distance bound."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        bounds = queries["bound"].to_numpy()
        counts, neighbours, sq_distances, _ = cells.nearest(
            queries, candidates, bounds, k
        )
        query_ids = queries.select(["name", "copy"]).take(
            np.repeat(np.arange(len(counts)), counts)
        )
        return query_ids.append_column("neighbour", neighbours).append_column(
            "squared", sq_distances
        )

    candidate_cell = F.explode("visits").alias("cell")
    queries = local_results.select(
        "name", "copy", *_LOCATION_KEYS, "bound", candidate_cell
    )
    # Re-alias the columns: Spark can only disambiguate a self-cogroup if one side has its own.
    candidates = local_results.select(
        *(F.col(column).alias(column) for column in ("name", *_LOCATION_KEYS, "cell"))
    )
    queries, candidates = (
        df.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)
        for df in (queries, candidates)
    )
    template = local_results.selectExpr(
        "name", "copy", "name AS neighbour", "bound AS squared"
    )
    return queries.cogroup(candidates).applyInArrow(search, template.schema)
