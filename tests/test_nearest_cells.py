"""Test that nearest-neighbour search is exact across cell boundaries and keeps shuffle volume low."""

import random

from forecourt.operators import nearest
from tests.comparison import assert_rows_equal
from tests.traffic import shuffled


def test_shuffled_rows_per_point_are_bounded(spark):
    axis_exprs = {axis: f"randn({n * 100}) AS {axis}" for n, axis in enumerate("wxyz")}
    points_df = spark.range(40_000).selectExpr(
        "id", "0 AS part", "id % 7 AS kind", *axis_exprs.values()
    )
    with shuffled(spark) as shuffle_metrics:
        neighbours_df = nearest.nearest_of_other_kinds(
            points_df, "part", "kind", "id", list(axis_exprs), k=5
        )
        assert neighbours_df.count() == 5 * 40_000
    assert 0 < shuffle_metrics["rows"] < 8 * 40_000


def test_ties_across_cells_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_CELL_POINTS", 100)
    rng = random.Random(0)
    rows = [
        (n, 0, rng.choice("aaaab"), rng.randrange(12), rng.randrange(12))
        for n in range(800)
    ]
    rows += [
        (n, 1, "b" if n < 802 else "a", rng.randrange(99), n % 9)
        for n in range(800, 1200)
    ]
    expected = []
    for point_id, partition, kind, x, y in rows:
        candidates = (row for row in rows if row[1] == partition and row[2] != kind)
        top_k = sorted(
            ((x - u) ** 2 + (y - v) ** 2, other_id)
            for other_id, _, _, u, v in candidates
        )[:3]
        expected += [
            (point_id, rank, other_id, sq_dist**0.5)
            for rank, (sq_dist, other_id) in enumerate(top_k, 1)
        ]

    points_df = spark.createDataFrame(
        rows, "name long, part int, kind string, x int, y int"
    )
    neighbours_df = nearest.nearest_of_other_kinds(
        points_df, "part", "kind", "name", ["x", "y"], k=3
    )
    assert_rows_equal(neighbours_df, expected)
