"""Test ML models for holdout accuracy, target leakage and handling of degenerate input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.learning.evaluation import DEFAULT_CUTOFF, split_by_date
from forecourt.learning.prices import predict_band_from_words, predict_price
from forecourt.learning.segments import MEASURES, vehicle_segments
from forecourt.learning.slow_sellers import predict_slow_sellers
from forecourt.learning.topics import description_topics
from tests import awkward
from tests.builders import make_df, make_listing
from tests.comparison import assert_rows_equal, collect_rows

OLD, NEW = "2023-01-01", "2023-09-20"

DEGENERATE_INPUTS = {
    "awkward": awkward.listings(),
    "nothing to learn from": [make_listing(listed_date=NEW)],
    "all alike": [
        make_listing(listing_id=n, listed_date=OLD if n else NEW) for n in range(12)
    ],
    "all null": [
        {
            "listing_id": n,
            "price": 9e3 * (n + 1),
            "daysonmarket": 9 * n,
            "listed_date": date,
        }
        for n, date in enumerate([OLD, NEW] * 8)
    ],
}


@pytest.fixture(params=DEGENERATE_INPUTS)
def degenerate(request, spark):
    return make_df(spark, "listings", DEGENERATE_INPUTS[request.param])


def test_price_model_halves_median_baseline_error(sample_listings):
    predictions = predict_price(sample_listings)
    pdf = predictions.rows.toPandas()
    train_df, test_df = split_by_date(sample_listings, DEFAULT_CUTOFF)
    median = np.median(collect_rows(train_df.select("price")))
    error = np.abs(np.log(pdf.predicted_price / pdf.price)).mean()
    baseline_error = np.abs(np.log(median / pdf.price)).mean()

    assert len(pdf) == test_df.count()
    assert error < baseline_error / 2
    assert predictions.metrics == pytest.approx(
        {"log_error": error, "baseline_log_error": baseline_error}, rel=1e-3
    )


def test_band_model_halves_majority_class_baseline_error(sample_listings):
    predictions = predict_band_from_words(sample_listings)
    pdf = predictions.rows.toPandas()
    accuracy = (pdf.band == pdf.predicted_band).mean()
    assert 1 - accuracy < (1 - pdf.band.value_counts(normalize=True).max()) / 2
    assert predictions.metrics["accuracy"] == pytest.approx(accuracy)


def test_models_are_robust_to_heavily_duplicated_outlier(spark, sample_listings):
    outlier = make_listing(
        listed_date=OLD, price=1e15, description="frugal basic cloth seats"
    )
    listings_df = sample_listings.unionByName(
        make_df(spark, "listings", [outlier] * 3000)
    )
    price_metrics = predict_price(listings_df).metrics
    band_metrics = predict_band_from_words(listings_df).metrics
    assert price_metrics["log_error"] < 0.2
    assert band_metrics["accuracy"] > 0.7


@pytest.mark.parametrize(
    ("job", "column"),
    [(predict_price, "predicted_price"), (predict_band_from_words, "predicted_band")],
)
def test_holdout_prices_do_not_leak_into_predictions(sample_listings, job, column):
    price = F.col("price") * F.when(
        F.col("listed_date") >= str(DEFAULT_CUTOFF), 3
    ).otherwise(1)
    perturbed_df = sample_listings.withColumns(
        {"price": price, "savings_amount": F.lit(1.0)}
    )
    before_df, after_df = (
        job(df).rows.select("listing_id", column)
        for df in (sample_listings, perturbed_df)
    )
    assert_rows_equal(before_df, after_df, tolerance=1e-6)


def test_predicts_price_and_band_for_every_holdout_listing(degenerate):
    holdout_count = split_by_date(degenerate, DEFAULT_CUTOFF)[1].count()
    prices = predict_price(degenerate).rows.toPandas().predicted_price
    bands = predict_band_from_words(degenerate).rows.toPandas().predicted_band
    assert len(prices) == len(bands) == holdout_count
    assert (np.isfinite(prices) & (prices > 0)).all()
    assert set(bands) <= {"bassa", "media", "alta"}


def test_band_model_handles_class_missing_from_training_data(spark):
    rows = [
        make_listing(listed_date=date, price=price, description=description)
        for date in (OLD, NEW)
        for price, description in ((9e3, "cheap"), (9e4, "luxury"))
    ]
    predictions = predict_band_from_words(make_df(spark, "listings", rows))
    assert predictions.metrics == {"accuracy": 1.0, "baseline_accuracy": 0.5}


def test_slow_seller_model_exceeds_auc_threshold(sample_listings):
    predictions = predict_slow_sellers(sample_listings)
    pdf = predictions.rows.toPandas()
    positive_scores, negative_scores = (
        pdf.slow_score[pdf.is_slow == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert auc > 0.64
    assert predictions.metrics["area_under_roc"] == pytest.approx(auc)


def test_own_label_does_not_leak_into_slow_score(sample_listings):
    fast_seller = sample_listings.where("daysonmarket BETWEEN 0 AND 60").first()
    is_selected = F.col("listing_id") == fast_seller.listing_id
    perturbed_days = F.when(is_selected, 999).otherwise(F.col("daysonmarket"))
    before_df, after_df = (
        predict_slow_sellers(df).rows.where(is_selected).select("slow_score")
        for df in (
            sample_listings,
            sample_listings.withColumn("daysonmarket", perturbed_days),
        )
    )
    assert_rows_equal(before_df, after_df, tolerance=1e-6)


def test_predicts_slow_score_for_every_listing_with_valid_days_on_market(degenerate):
    scores = predict_slow_sellers(degenerate).rows.toPandas().slow_score
    assert len(scores) == degenerate.where("daysonmarket >= 0").count()
    assert scores.between(0, 1).all()


def test_segments_converge_to_compact_clusters(sample_listings):
    pdf = vehicle_segments(sample_listings).toPandas()
    points, segments = np.log1p(pdf[list(MEASURES)].to_numpy()), pdf.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(8))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.25 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    rows = [make_listing(mileage=0.0)] * 3000 + [
        make_listing(mileage=None),
        make_listing(mileage=-1.0),
    ]
    rows += [make_listing(mileage=1e5 + n) for n in range(distinct - 1)]
    segments_df = vehicle_segments(make_df(spark, "listings", rows))
    assignments = set(collect_rows(segments_df.select("mileage", "segment")))
    assert sorted(segment for _, segment in assignments) == list(range(distinct))


@pytest.mark.parametrize("size", [300, 7_000])
def test_topic_model_recovers_per_city_vocabulary(spark, size):
    vocabulary_by_city = {
        "Farm": "tow hitch diesel hauling payload trailer rugged winch crew flatbed",
        "Coast": "leather massage chrome walnut panoramic premium quilted ambient alloy luxury",
        "Suburb": "stroller school booster sliding cupholders family roomy kids safe carpool",
    }
    rng = random.Random(0)
    rows = [
        make_listing(
            city=city,
            description="the car " + " ".join(rng.choices(words.split(), k=12)),
        )
        for city, words in vocabulary_by_city.items()
        for _ in range(size)
    ]
    rows += [
        make_listing(city="Farm", description=None),
        make_listing(city="Farm", description="!!! 42"),
    ]
    weights_pdf = description_topics(
        make_df(spark, "listings", rows), topics=3
    ).toPandas()

    assert set(weights_pdf.num_auto) == {size}
    first_topic_pdf = weights_pdf[weights_pdf.topic == 0]
    assert (first_topic_pdf.num_auto + first_topic_pdf.num_unweighed).sum() == len(rows)
    assert weights_pdf.groupby("city").weight.sum().to_numpy() == pytest.approx(1)
    for row in weights_pdf.loc[
        weights_pdf.groupby("city").weight.idxmax()
    ].itertuples():
        assert row.weight > 0.8
        assert set(row.top_terms.split()) == set(vocabulary_by_city[row.city].split())


def test_topics_account_for_every_listing(degenerate):
    weights_pdf = (
        description_topics(degenerate, topics=2, passes=2).where("topic = 0").toPandas()
    )
    assert (
        weights_pdf.num_auto + weights_pdf.num_unweighed
    ).sum() == degenerate.count()
    assert (weights_pdf.weight.isna() == (weights_pdf.num_auto == 0)).all()
