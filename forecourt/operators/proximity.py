"""Fixed-radius neighbour search, without a cross join of all locations in a region.

Locations are converted to 3D Cartesian points, whose Euclidean distance grows with great-circle
distance, so the poles and the antimeridian need no special handling. Space is divided into a grid
of cubes as wide as the radius, so a point's neighbours lie in its own cube and the 26 around it.

Cube pairs are compared by bounding box. A pair entirely within the radius is matched in aggregate,
and one entirely outside it is pruned. Only dense pairs that are partly within the radius are
subdivided into octants. Points are compared individually in the remaining sparse pairs.

Every join has an explicit strategy hint. The planner's size estimates here come from compressed
input, and would lead it to broadcast tables that grow with the number of locations.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize_with_metrics, stage

EARTH_RADIUS_KM = 6371.0
MAX_PLACES_PER_CUBE = 128

# At this depth a cube is narrower than a millimetre, and is searched without further subdivision.
_MAX_DEPTH = 30

# Adjacent cubes are joined within blocks of 2 ** _BLOCK_BITS cubes per side.
_BLOCK_BITS = 3

_AXES = ("x", "y", "z")

Box = Sequence[tuple[Column, Column]]


def neighbours_within(
    locations: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Pair each location with the locations that share its `keys` and lie within the radius.

    `locations` must be unique on `keys`, `latitude` and `longitude`, with non-null keys. The result
    has the input columns plus `near_<measure>` for the neighbours, including the location itself.
    One row may represent many neighbours that are also within the radius of each other, with their
    values combined by the aggregate functions in `measures`. Each neighbour of a location is
    counted in exactly one row.
    """
    points = locations.withColumns(_scaled_coordinates(radius_km))
    results, unresolved = [], None
    for depth in range(_MAX_DEPTH + 1):
        cube_points = points.withColumn(
            "cube", F.array(*(F.floor(F.col(axis) * 2**depth) for axis in _AXES))
        )
        pairs = _cube_pairs(
            _bounding_boxes(cube_points, keys, measures), keys, unresolved
        )
        box = _box_bounds("box")
        near_box = _box_bounds("near_box")
        is_dense = F.greatest("box.places", "near_box.places") > MAX_PLACES_PER_CUBE
        needs_split = (
            is_dense
            & ~_is_fully_within_radius(box, near_box)
            & F.lit(depth < _MAX_DEPTH)
        )
        pairs = (
            pairs.filter(_may_be_within_radius(box, near_box))
            .withColumn("goes_on", needs_split)
            .drop("box")
        )
        pairs, counts = materialize_with_metrics(
            pairs, stage, unsettled=F.count_if("goes_on")
        )
        results.append(
            _resolve_cube_pairs(
                cube_points, pairs.filter("NOT goes_on"), keys, measures
            )
        )
        if not counts["unsettled"]:
            break
        unresolved = pairs.filter("goes_on")
    columns = [*locations.columns, *(f"near_{name}" for name in measures)]
    return reduce(DataFrame.unionByName, results).select(*columns)


def fine_grid_key(radius_km: float) -> Column:
    """Return a grid key that only locations within the radius of each other can share."""
    diagonal = math.sqrt(len(_AXES))
    return F.array(
        *(
            F.floor(value * diagonal)
            for value in _scaled_coordinates(radius_km).values()
        )
    )


def _scaled_coordinates(radius_km: float) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian coordinates, scaled so that the radius is 1."""
    if not 0 < radius_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(f"a radius of {radius_km} km does not fit on the globe")
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) / chord,
        "y": F.cos(latitude) * F.sin(longitude) / chord,
        "z": F.sin(latitude) / chord,
    }


def _bounding_boxes(
    points: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    box = F.struct(
        F.count("*").alias("places"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        *(agg_func(name).alias(f"near_{name}") for name, agg_func in measures.items()),
    )
    return points.groupBy(*keys, "cube").agg(box.alias("box"))


def _cube_pairs(
    boxes: DataFrame, keys: Sequence[str], unsettled: DataFrame | None
) -> DataFrame:
    """Pair adjacent cubes or, at deeper levels, the octants of the parent pairs in `unsettled`."""
    near_boxes = boxes.withColumnsRenamed({"cube": "near_cube", "box": "near_box"})
    if unsettled is None:
        # Only cubes on a block boundary are replicated, to the adjacent blocks.
        block_cols = [f"block_{axis}" for axis in _AXES]
        for i, block_col in enumerate(block_cols):
            block_range = (
                F.shiftright(F.col("near_cube")[i] + offset, _BLOCK_BITS)
                for offset in (-1, 1)
            )
            near_boxes = near_boxes.withColumn(
                block_col, F.explode(F.sequence(*block_range))
            )
            boxes = boxes.withColumn(
                block_col, F.shiftright(F.col("cube")[i], _BLOCK_BITS)
            )
        offsets = (
            F.abs(F.col("cube")[i] - F.col("near_cube")[i]) for i in range(len(_AXES))
        )
        candidates = boxes.join(near_boxes.hint("merge"), [*keys, *block_cols])
        return candidates.filter(F.greatest(*offsets) <= 1).drop(*block_cols)
    pairs = unsettled.select(*keys, "cube", "near_cube").toDF(
        *keys, "in_cube", "in_near_cube"
    )
    for name, octants in (("cube", boxes), ("near_cube", near_boxes)):
        parent = F.array(*(F.shiftright(F.col(name)[i], 1) for i in range(len(_AXES))))
        children = octants.withColumn(f"in_{name}", parent).hint("merge")
        pairs = pairs.join(children, [*keys, f"in_{name}"])
    return pairs.drop("in_cube", "in_near_cube")


def _resolve_cube_pairs(
    points: DataFrame, pairs: DataFrame, keys: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Match points to candidate cubes: in aggregate if fully in range, otherwise point by point."""
    candidate_cubes = F.collect_list(F.struct("near_cube", "near_box")).alias(
        "partners"
    )
    probes = lookup(
        points, pairs.groupBy(*keys, "cube").agg(candidate_cubes), [*keys, "cube"]
    )
    probes = probes.select(*points.columns, F.inline("partners"))

    point_box = [(F.col(axis),) * 2 for axis in _AXES]
    near_box = _box_bounds("near_box")
    measure_cols = [f"near_{name}" for name in measures]
    cube_matches = probes.filter(_is_fully_within_radius(point_box, near_box)).select(
        *points.columns, "near_box.*"
    )
    neighbour_cols = (
        F.col(name).alias(f"near_{name}") for name in ("cube", *_AXES, *measures)
    )
    point_matches = (
        probes.filter(
            _may_be_within_radius(point_box, near_box)
            & ~_is_fully_within_radius(point_box, near_box)
        )
        .join(points.select(*keys, *neighbour_cols).hint("merge"), [*keys, "near_cube"])
        .filter(
            _is_within_radius([F.col(axis) - F.col(f"near_{axis}") for axis in _AXES])
        )
    )
    return cube_matches.select(*points.columns, *measure_cols).union(
        point_matches.select(*points.columns, *measure_cols)
    )


def _is_within_radius(deltas: Iterable[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= 1


def _box_bounds(box: str) -> Box:
    return [(F.col(box)[f"low_{axis}"], F.col(box)[f"high_{axis}"]) for axis in _AXES]


def _may_be_within_radius(box: Box, other: Box) -> Column:
    """Check whether the minimum distance between the two boxes is within the radius."""
    intervals = zip(box, other, strict=True)
    return _is_within_radius(
        F.greatest(c - b, a - d, F.lit(0.0)) for (a, b), (c, d) in intervals
    )


def _is_fully_within_radius(box: Box, other: Box) -> Column:
    """Check whether the boxes' maximum distance and the diagonal of `other` are within the radius."""
    max_deltas = (
        F.greatest(b - c, d - a) for (a, b), (c, d) in zip(box, other, strict=True)
    )
    return _is_within_radius(max_deltas) & _is_within_radius(
        high - low for low, high in other
    )
