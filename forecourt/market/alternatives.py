"""Recommend similar listings from other makes to a buyer viewing a listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import has_price, all_not_null
from forecourt.functions.numbers import is_finite, is_finite_positive
from forecourt.operators.nearest import nearest_of_other_kinds
from forecourt.operators.ranking import first_per_group
from forecourt.sources.scratch import materialize_with_metrics

AMOUNTS = ("price", "horsepower", "mileage")


def recommend_alternatives(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's exact `k` nearest neighbors with the same body type and another make.

    Distance is Euclidean over the standardized year and log-transformed `AMOUNTS`. Rows without
    valid values for all of these are dropped, then deduplicated to the cheapest row per listing.
    """
    attribute_cols = (*AMOUNTS, "year", "body_type", "make_name")
    has_mileage = is_finite(F.col("mileage")) & (F.col("mileage") >= 0)
    has_amounts = has_price() & is_finite_positive(F.col("horsepower")) & has_mileage
    valid = listings.filter(all_not_null(*attribute_cols) & has_amounts).select(
        "listing_id", *attribute_cols
    )

    features = {"year": F.col("year").cast("double")} | {
        name: F.log1p(name) for name in AMOUNTS
    }
    deduplicated, stats = materialize_with_metrics(
        first_per_group(valid, ["listing_id"], attribute_cols).withColumns(features),
        **{f"mean_{name}": F.avg(name) for name in features},
        **{f"deviation_{name}": F.stddev_pop(name) for name in features},
    )
    standardized = {
        name: (F.col(name) - stats[f"mean_{name}"])
        / (stats[f"deviation_{name}"] or 1.0)
        for name in features
    }
    points = deduplicated.withColumns(standardized)
    nearest = nearest_of_other_kinds(
        points, "body_type", "make_name", "listing_id", list(features), k
    )
    return nearest.toDF("listing_id", "alternative_rank", "alternative_id", "distance")
