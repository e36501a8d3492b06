"""Predict how likely a listing is to stay on the market for a long time."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import has_price
from forecourt.functions.numbers import clamp
from forecourt.functions.text import normalize_name
from forecourt.learning.additive import feature_array, fit_classifier, probability
from forecourt.learning.evaluation import (
    Predictions,
    area_under_roc,
    report_predictions,
)
from forecourt.operators.joins import lookup
from forecourt.schema import COHORT_KEYS
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize

_GROUPINGS = (("sp_id",), ("make", "model"))


def predict_slow_sellers(
    listings: DataFrame, days: int = 60, folds: int = 3
) -> Predictions:
    """Predict each listing's probability of staying on the market for more than `days`.

    Scores are out-of-fold predictions. Folds are assigned by hashing the listing id, so no row of
    a listing leaks into the model that scores it. Training rows are deduplicated. The evaluation
    metric is the area under the ROC curve.
    """
    features_df = materialize(
        _build_features(listings.filter(F.col("daysonmarket") >= 0), days, folds)
    )
    training_df = materialize(features_df.distinct())

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        model = fit_classifier(
            training_df.filter(~is_held_out), _GROUPINGS, shrinkage=4
        )
        return model.score(features_df.filter(is_held_out)).select(
            "listing_id",
            (F.col("label") == 1).alias("is_slow"),
            probability(F.col("score")).alias("slow_score"),
        )

    fold_dfs = run_concurrently(
        listings.sparkSession, *(partial(score_fold, n) for n in range(folds))
    )
    scores_df = materialize(reduce(DataFrame.unionByName, fold_dfs))
    metrics = {"area_under_roc": area_under_roc(scores_df, "is_slow", "slow_score")}
    return report_predictions("slow seller model", scores_df, metrics)


def _build_features(listings: DataFrame, days: int, folds: int) -> DataFrame:
    log_price = F.when(has_price(), F.log("price"))
    market_df = listings.groupBy(*COHORT_KEYS).agg(
        F.avg(log_price).alias("market_log_price")
    )
    features = {
        "markup": clamp(log_price - F.col("market_log_price"), -0.5, 0.5),
        "price": clamp(log_price, 7, 13),
        "saving": clamp(F.try_divide("savings_amount", "price"), 0, 0.3),
        "is_new": F.col("is_new"),
    }
    return lookup(listings, market_df, COHORT_KEYS).select(
        "listing_id",
        F.pmod(F.xxhash64("listing_id"), F.lit(folds)).alias("fold"),
        (F.col("daysonmarket") > days).cast("double").alias("label"),
        feature_array(features).alias("features"),
        normalize_name(F.col("make_name")).alias("make"),
        normalize_name(F.col("model_name")).alias("model"),
        "sp_id",
    )
