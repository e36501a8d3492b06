"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from forecourt import city_band_report, clean_listings, model_stats
from forecourt.learning.additive import AdditiveModel
from forecourt.market.prices import model_price_quantiles, with_market_price
from forecourt.operators.joins import LookupTable
from forecourt.operators.lines import parse_listing_records
from forecourt.plans import city_report, model_report
from forecourt.quality.duplicates import get_latest_listings
from forecourt.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


def test_cleaning_does_not_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(clean_listings(read_table(spark, sample_dir, "raw_listings")))
    assert "Exchange" not in operators(plan)


def test_model_report_uses_column_pruning_and_partial_aggregation(
    sample_listings, plan_of
):
    plan = plan_of(model_stats(sample_listings))
    plan_nodes = operators(plan)
    assert get_scanned_columns(plan) == set(model_report.INPUT_COLUMNS)
    assert "IsNotNull(make_name)" in re.search("PushedFilters: .*", plan)[0]
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize("preset", city_report.PRESETS)
def test_city_report_uses_one_shuffle_and_no_joins(sample_listings, plan_of, preset):
    plan = plan_of(city_band_report(sample_listings, preset))
    plan_nodes = operators(plan)
    assert get_scanned_columns(plan) == set(city_report.INPUT_COLUMNS)
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, 1)
    assert not [node for node in plan_nodes if "Join" in node or "Python" in node]


def test_skewed_city_report_limits_top_words_before_shuffle(
    sample_listings, plan_of, as_if_huge
):
    report_df = city_band_report(sample_listings.withColumn("city", F.lit("Hot")))
    assert "WindowGroupLimit Exchange" in " ".join(operators(plan_of(report_df)))


def test_get_latest_listings_deduplicates_before_shuffle(sample_listings, plan_of):
    latest_df = get_latest_listings(sample_listings)
    assert "WindowGroupLimit Exchange" in " ".join(operators(plan_of(latest_df)))


def test_lines_are_parsed_once(spark, sample_dir, plan_of):
    lines_df = read_table(spark, sample_dir, "listing_lines")
    plan = plan_of(
        model_stats(parse_listing_records(lines_df, *model_report.INPUT_COLUMNS), "mr")
    )
    assert plan.count("regexp_extract_all") == 1


def test_quantiles_scan_input_once(sample_listings, plan_of):
    quartiles_df = model_price_quantiles(sample_listings)
    quartiles_df.collect()
    assert "ReusedExchange" in operators(plan_of(quartiles_df))


def test_small_lookup_uses_broadcast_join_without_shuffle(sample_listings, plan_of):
    plan_nodes = operators(plan_of(with_market_price(sample_listings)))
    assert "BroadcastHashJoin" in plan_nodes and "Exchange" not in plan_nodes


def test_large_lookup_broadcasts_only_hot_keys(sample_listings, plan_of, as_if_huge):
    plan_nodes = operators(
        plan_of(with_market_price(sample_listings.filter("year = 2023")))
    )
    assert (
        plan_nodes.count("SortMergeJoin"),
        plan_nodes.count("BroadcastHashJoin"),
    ) == (1, 2)
    assert " ".join(plan_nodes).count("LocalTableScan BroadcastExchange") == 2


def test_chained_lookups_with_hot_keys_scan_input_once(
    sample_listings, plan_of, as_if_huge
):
    join_keys = ("make_name", "year", "body_type", "is_new")
    effect = F.avg("mileage").alias("effect")
    lookup_tables = [
        LookupTable(sample_listings.groupBy(key).agg(effect), [key])
        for key in join_keys
    ]
    plan = plan_of(
        AdditiveModel(0.0, effects=lookup_tables).score(
            sample_listings.select(*join_keys)
        )
    )
    assert operators(plan).count("SortMergeJoin") == 4
    assert len(re.findall(r"(?m)^\(\d+\) Scan parquet", plan)) == 1
