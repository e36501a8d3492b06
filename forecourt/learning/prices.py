"""Price and band prediction for the newest listings, from vehicle attributes or descriptions."""

import datetime
import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import BANDS, price_band
from forecourt.functions.numbers import clamp
from forecourt.functions.text import normalize_name, null_to_empty, words
from forecourt.learning.additive import feature_array, fit_regression
from forecourt.learning.evaluation import (
    DEFAULT_CUTOFF,
    Predictions,
    report_predictions,
    split_by_date,
)
from forecourt.sources.scratch import materialize, materialize_with_metrics

_HISTORY_FLAGS = (
    "is_new",
    "is_cpo",
    "has_accidents",
    "frame_damaged",
    "salvage",
    "fleet",
)

# Ordered from coarse to fine, so a rare vehicle model uses its make's effect as a baseline.
_PRICE_GROUPINGS = (
    ("make",),
    ("make", "model", "body_type"),
    ("trimid",),
    ("city", "sp_id"),
)

# Training prices are clamped to within a factor of 20 of the median.
_LOG_PRICE_SPREAD = math.log(20)
_PRICE_RANGE = (1.0, 1e9)


def _vehicle_features(as_of_date: datetime.date) -> dict[str, Column]:
    """Build features clamped to plausible ranges, so data entry errors do not distort the fit."""
    age = clamp(as_of_date.year + 1.0 - F.col("year"), 0, 30)
    return {
        "age": age,
        "age_squared": age * age,
        "wear": F.sqrt(clamp(F.col("mileage"), 0, 300_000)),
        "power": clamp(F.log("horsepower"), 3, 8),
        "engine": clamp(F.log("engine_displacement"), 6, 10),
    } | {flag: F.col(flag) for flag in _HISTORY_FLAGS}


def predict_price(
    listings: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> Predictions:
    """Train a log-price model on listings before `cutoff` and predict prices for the rest.

    Training rows are deduplicated. The metrics compare mean absolute log error with a baseline
    that always predicts the median.
    """

    def featurize(df: DataFrame) -> DataFrame:
        return df.select(
            "listing_id",
            "price",
            F.log("price").alias("label"),
            feature_array(_vehicle_features(cutoff)).alias("features"),
            normalize_name(F.col("make_name")).alias("make"),
            normalize_name(F.col("model_name")).alias("model"),
            "body_type",
            "trimid",
            "city",
            "sp_id",
        )

    raw_train_df, test_df = map(featurize, split_by_date(listings, cutoff))
    median = raw_train_df.agg(F.percentile_approx("label", 0.5)).first()[0] or 0.0
    label = clamp(
        F.col("label"), median - _LOG_PRICE_SPREAD, median + _LOG_PRICE_SPREAD
    )
    train_df = materialize(raw_train_df.withColumn("label", label).distinct())
    model = fit_regression(train_df, _PRICE_GROUPINGS, shrinkage=3, largest_error=0.5)

    estimate = clamp(F.col("score"), *map(math.log, _PRICE_RANGE))
    predictions, metrics = materialize_with_metrics(
        model.score(test_df).select(
            "listing_id", "price", F.exp(estimate).alias("predicted_price")
        ),
        log_error=F.avg(F.abs(F.log("predicted_price") - F.log("price"))),
        baseline_log_error=F.avg(F.abs(median - F.log("price"))),
    )
    return report_predictions("price model", predictions, metrics)


def predict_band_from_words(
    listings: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> Predictions:
    """Train a band classifier on descriptions before `cutoff` and predict bands for the rest.

    Uses naive Bayes on hashed tokens, so model size is independent of the vocabulary. Training
    descriptions are deduplicated per band to keep repeated text from dominating the fit. The
    metrics compare accuracy with a majority-class baseline.
    """
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True
    )

    def featurize(df: DataFrame) -> DataFrame:
        tokens = words(null_to_empty(F.col("description")))
        return hasher.transform(df.withColumn("words", tokens))

    train_df, test_df = split_by_date(listings.withColumn("band", price_band()), cutoff)
    sizes = train_df.agg(
        *(F.count_if(F.col("band") == band).alias(band) for band in BANDS)
    ).first()
    observed_bands = [band for band in BANDS if sizes[band]]
    majority_band = max(BANDS, key=lambda band: sizes[band])

    if len(observed_bands) > 1:
        label = F.array_position(F.lit(observed_bands), F.col("band")) - 1
        descriptions = train_df.select(label.alias("label"), "description").distinct()
        model = NaiveBayes(smoothing=0.05).fit(featurize(descriptions))
        predicted = F.get(F.lit(observed_bands), F.col("prediction").cast("int"))
        test_df = model.transform(featurize(test_df))
    else:
        predicted = F.lit(majority_band)

    predictions, metrics = materialize_with_metrics(
        test_df.select(
            "listing_id", "price", "band", predicted.alias("predicted_band")
        ),
        accuracy=F.avg((F.col("band") == F.col("predicted_band")).cast("int")),
        baseline_accuracy=F.avg((F.col("band") == majority_band).cast("int")),
    )
    return report_predictions("band model", predictions, metrics)
