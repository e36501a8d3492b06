"""Test that joins against large lookup tables shuffle only the required rows and columns."""

from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.quality.specs import fill_engine_specs
from tests.builders import make_df, make_listing
from tests.comparison import assert_rows_equal
from tests.traffic import shuffled


def test_skewed_lookup_prunes_unused_columns_before_shuffle(spark, as_if_huge):
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id DIV 19990 AS key", "sha2(hex(id), 512) wide"
    )
    joined_df = lookup(
        skewed_df, spark.range(2).selectExpr("id AS key", "id + 1 AS value"), ["key"]
    )
    with shuffled(spark) as shuffle_metrics:
        assert joined_df.agg(F.sum("value")).first()[0] == 20_010
    assert 0 < shuffle_metrics["bytes"] < 20 * 20_000


def test_listings_with_complete_engine_specs_are_not_shuffled(spark, as_if_huge):
    listings_df = make_df(
        spark, "listings", [make_listing()] * 5000 + [make_listing(horsepower=None)]
    )
    with shuffled(spark) as shuffle_metrics:
        source_counts_df = (
            fill_engine_specs(listings_df)
            .groupBy("horsepower", "horsepower_source")
            .count()
        )
        assert_rows_equal(
            source_counts_df, [(150.0, "own", 5000), (150.0, "model_year", 1)]
        )
    assert 0 < shuffle_metrics["rows"] < 1000
