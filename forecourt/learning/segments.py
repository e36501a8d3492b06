"""Market segments: clusters of listings with similar price, mileage and engine specs."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.logic import all_of
from forecourt.functions.numbers import is_finite
from forecourt.operators.filters import filter_positive
from forecourt.sources.scratch import materialize_with_metrics

MEASURES = ("price", "mileage", "horsepower", "engine_displacement")

Center = Sequence[float]


def vehicle_segments(
    listings: DataFrame, k: int = 8, seed: int = 0, tolerance: float = 0.005
) -> DataFrame:
    """Assign each listing with four valid measures to one of `k` segments, ordered by price.

    Runs k-means on the log-transformed, standardized measures. Training converges when no
    center moves by more than `tolerance` standard deviations. Segment 0 is the cheapest.
    """
    all_finite = all_of(is_finite(F.col(name)) for name in MEASURES)
    positive_df = filter_positive(
        listings, [name for name in MEASURES if name != "mileage"]
    )
    log_cols = [F.log1p(name) for name in MEASURES]
    valid_df, stats = materialize_with_metrics(
        positive_df.filter(all_finite & (F.col("mileage") >= 0)).select(
            "listing_id", *MEASURES
        ),
        size=F.count("*"),
        **{f"mean_{n}": F.avg(value) for n, value in enumerate(log_cols)},
        **{f"deviation_{n}": F.stddev_pop(value) for n, value in enumerate(log_cols)},
    )
    if not stats["size"]:
        return valid_df.withColumn("segment", F.lit(0))

    standardized = (
        (value - stats[f"mean_{n}"]) / (stats[f"deviation_{n}"] or 1.0)
        for n, value in enumerate(log_cols)
    )
    points_df = valid_df.withColumn("point", F.array(*standardized))
    vectors_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=1_000, tol=tolerance).fit(vectors_df)
    centers = _fill_empty_segments(
        points_df, [c.tolist() for c in model.clusterCenters()], k
    )
    return points_df.withColumn("segment", _nearest_center(centers)["segment"]).drop(
        "point"
    )


def _nearest_center(centers: Sequence[Center]) -> Column:
    """Return a struct of the squared `distance` and `segment` of the center nearest to `point`."""

    def build_candidate_sql(segment: int, center: Center) -> str:
        diffs = (f"(point[{n}] - {value!r}D)" for n, value in enumerate(center))
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"named_struct('distance', {distance}, 'segment', {segment})"

    return F.array_min(
        F.array(*(F.expr(build_candidate_sql(*entry)) for entry in enumerate(centers)))
    )


def _fill_empty_segments(
    points_df: DataFrame, centers: list[Center], k: int
) -> list[Center]:
    """Return sorted centers of non-empty clusters: `k` of them, given `k` distinct points.

    K-means can produce fewer clusters when most listings are similar. Each missing cluster is
    seeded with the point farthest from its nearest center.
    """
    while True:
        centers = sorted(centers)
        assigned_df = points_df.select(
            "point", _nearest_center(centers).alias("nearest")
        )
        farthest = F.max(F.struct("nearest.distance", "point")).alias("worst")
        segments = assigned_df.groupBy("nearest.segment").agg(farthest).take(k)
        centers = sorted(centers[row["segment"]] for row in segments)
        distance, point = max(row["worst"] for row in segments)
        if len(centers) == k or distance == 0:
            return centers
        centers.append(point)
