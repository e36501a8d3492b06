"""Compare every query that has an exact result with an independent SQL reference."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature

import pytest

from forecourt.expected import expected_sql
from forecourt.registry import all_queries
from tests.builders import TABLES, append_to_table
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
EXPECTED_SQL = expected_sql()

# Approximations, samples and ML models have no single correct result and are tested separately,
# as are jobs whose reference implementation is clearer as a Python loop than as SQL.
QUERIES_WITHOUT_SQL = {
    "approx_band_limits",
    "approx_distinct_vehicles",
    "approx_frequent_terms",
    "build_listing_warehouse",
    "city_price_index",
    "description_topics",
    "predict_band_from_words",
    "predict_price",
    "predict_slow_sellers",
    "recommend_alternatives",
    "recover_broken_records",
    "stratified_subset",
    "vehicle_segments",
}

# Queries that use a different plan for large lookup tables or skewed keys.
SIZE_DEPENDENT_QUERIES = [
    "city_band_report_core",
    "city_band_report_sql",
    "city_top_terms_without_common",
    "dealer_networks",
    "dealer_scorecard",
    "description_vocabulary",
    "feed_drift",
    "fill_engine_specs",
    "frequent_option_sets",
    "key_spelling_variants",
    "load_new_files_once",
    "market_areas",
    "model_band_report",
    "model_spelling_groups",
    "nearby_comparables",
    "option_price_premium",
    "price_history",
    "price_outliers",
    "rank_terms",
    "refresh_city_band_report",
    "relisted_vehicles",
    "repeated_listings",
    "stream_deal_alerts",
    "stream_price_drops",
    "stream_time_to_removal",
    "time_on_market_curves",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_to_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run all selected cases of a parametrized test concurrently and report each result separately.

    Planning dominates query time on tiny tables, so running serially would leave the cores idle.
    """

    def run_check(check, name):
        if request.function not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(5) as pool:
                outcomes[request.function] = {
                    query_name: pool.submit(check, query_name)
                    for query_name in query_names
                }
        outcomes[request.function][name].result()

    return run_check


def matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), EXPECTED_SQL[name], data_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    side_by_side(partial(matches_sql, spark, sample_dir), name)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, side_by_side, name):
    side_by_side(partial(matches_sql, spark, awkward_dir), name)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, side_by_side, name):
    side_by_side(partial(matches_sql, spark, empty_dir), name)


@pytest.mark.parametrize(
    "name", [n for n in EXPECTED_SQL if "folder" in signature(QUERIES[n]).parameters]
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, side_by_side, name):
    def check_rerun(query_name):
        run_query = partial(
            QUERIES[query_name], spark, awkward_dir, folder=str(tmp_path / query_name)
        )
        run_query()
        assert_matches_sql(run_query(), EXPECTED_SQL[query_name], awkward_dir)

    side_by_side(check_rerun, name)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
