"""Test sketches and the iterative solver against exact results computed in Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.descriptions.vocabulary import approx_frequent_terms
from forecourt.functions.listings import price_band
from forecourt.market.city_index import city_price_index
from forecourt.market.prices import approx_band_limits
from forecourt.market.stock import approx_distinct_vehicles
from forecourt.sources.tables import read_table
from tests.builders import make_df, make_listing
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def wide_listings(spark):
    """Return listings with more distinct vehicles, prices and words than the sketches can store."""
    word = F.concat(F.lit("w"), F.floor(F.exp(F.rand(1) * 8)))
    return spark.range(150_000, numPartitions=6).select(
        F.lpad(F.col("id") % 120_000, 17, "0").alias("vin"),
        F.expr("IF(id % 3 = 0, 'Hot', string(id % 50))").alias("city"),
        F.lit("Arden").alias("make_name"),
        (2018 + F.col("id") % 2).cast("int").alias("year"),
        F.exp(8 + F.rand(2) * 4).alias("price"),
        F.concat_ws(" ", word, "id").alias("description"),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_listings"])
def listings(request, spark):
    source = request.getfixturevalue(request.param)
    return read_table(spark, source, "listings") if isinstance(source, str) else source


def is_valid_price(price):
    return price is not None and 0 < price < math.inf


def test_distinct_vehicle_estimates_are_within_five_percent(listings):
    vins = defaultdict(list)
    for vin, city, make in collect_rows(listings.select("vin", "city", "make_name")):
        for scope in (("city", city), ("make", make), ("all", "")):
            if len(vin or "") == 17 and scope[1] is not None:
                vins[scope].append(vin)

    result = collect_rows(approx_distinct_vehicles(listings))
    assert {(scope, value): row_count for scope, value, row_count, _ in result} == {
        scope: len(scope_vins) for scope, scope_vins in vins.items()
    }
    for scope, value, _, estimate in result:
        assert estimate == pytest.approx(len(set(vins[scope, value])), rel=0.05, abs=2)


def test_band_limits_are_within_rank_error_bound(listings):
    prices = defaultdict(list)
    for year, price in collect_rows(listings.select("year", "price")):
        if year is not None and is_valid_price(price):
            prices[year].append(price)
            prices[None].append(price)

    result = collect_rows(approx_band_limits(listings))
    assert {row[0]: row[1] for row in result} == {
        year: len(p) for year, p in prices.items()
    }
    for year, n, *limits in result:
        for q, limit in zip((1 / 3, 1 / 2, 2 / 3), limits, strict=True):
            assert limit in prices[year]
            assert sum(price < limit for price in prices[year]) <= (q + 0.001) * n + 1
            assert sum(price <= limit for price in prices[year]) >= (q - 0.001) * n - 1


def test_finds_all_frequent_terms_within_count_error_bound(listings):
    counts = defaultdict(Counter)
    for band, description in collect_rows(listings.select(price_band(), "description")):
        counts[band].update(re.findall(r"\w+", (description or "").lower()))
    totals = {band: terms.total() for band, terms in counts.items()}

    result = collect_rows(approx_frequent_terms(listings))
    for band, term, estimate, total in result:
        assert total == totals[band]
        assert counts[band][term] >= 0.001 * total
        assert abs(estimate - counts[band][term]) <= 0.001 * total
    frequent = {
        (b, t) for b in counts for t, n in counts[b].items() if n >= 0.002 * totals[b]
    }
    assert frequent and frequent <= {row[:2] for row in result}


def solve_exact_city_indexes(listings, penalty=10):
    """Solve the full ridge regression, including make/model/year effects, as one dense system."""
    rows = collect_rows(
        listings.select("city", "make_name", "model_name", "year", "price")
    )
    rows = [row for row in rows if None not in row and is_valid_price(row[4])]
    city_counts = Counter(row[0] for row in rows)
    column_index = {
        key: n for n, key in enumerate([*city_counts, *{row[1:4] for row in rows}])
    }
    design = np.zeros((len(rows), len(column_index)))
    for n, row in enumerate(rows):
        design[n, [column_index[row[0]], column_index[row[1:4]]]] = 1
    ridge = np.diag(
        [penalty * (n < len(city_counts)) for n in range(len(column_index))]
    )
    solution = np.linalg.solve(
        design.T @ design + ridge, design.T @ np.log([r[4] for r in rows])
    )
    return [
        (city, count, math.exp(solution[column_index[city]]))
        for city, count in city_counts.items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_city_indexes_match_dense_solution(spark, request, folder):
    listings_df = read_table(spark, request.getfixturevalue(folder), "listings")
    assert_rows_equal(
        city_price_index(listings_df),
        solve_exact_city_indexes(listings_df),
        tolerance=1e-7,
    )


def make_city_chain(spark, length):
    """Build listings where only consecutive cities share a model, which slows solver convergence."""
    rng = random.Random(0)
    rows = [
        make_listing(
            city=f"City {city}",
            model_name=f"Model {model}",
            price=rng.uniform(1, 2) * 2**city,
        )
        for city in range(length)
        for model in (city, city + 1)
        for _ in range(rng.randint(1, 300))
    ]
    return make_df(spark, "listings", [*rows, make_listing(city="Apart")])


def test_city_indexes_converge_when_cities_share_few_models(spark):
    listings_df = make_city_chain(spark, 12)
    assert_rows_equal(
        city_price_index(listings_df),
        solve_exact_city_indexes(listings_df),
        tolerance=1e-7,
    )


def test_city_indexes_do_not_require_broadcast(spark, as_if_huge):
    listings_df = make_city_chain(spark, 6)
    assert_rows_equal(
        city_price_index(listings_df),
        solve_exact_city_indexes(listings_df),
        tolerance=1e-7,
    )
