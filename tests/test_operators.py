"""Test distributed operators against brute-force implementations on skewed data."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.market.alternatives import AMOUNTS, recommend_alternatives
from forecourt.market.places import nearby_comparables
from forecourt.operators import queries, skew
from forecourt.operators.components import with_components
from forecourt.operators.joins import lookup
from forecourt.operators.nearest import nearest_of_other_kinds
from forecourt.operators.ordered import walk_groups
from forecourt.operators.proximity import EARTH_RADIUS_KM, neighbours_within
from forecourt.operators.quantiles import lower_medians, quantiles
from forecourt.operators.scaling import NestedSubsets, expand_copies, replicate
from forecourt.sources.tables import read_table
from tests.builders import append_to_table, make_df, make_listing
from tests.comparison import assert_rows_equal, collect_rows


def generate_skewed_keys(count):
    rng = random.Random(0)
    return [
        rng.choice(["hot", "hot", None, f"key{rng.randrange(25)}"])
        for _ in range(count)
    ]


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_walk_groups_matches_brute_force(spark, any_size, keys):
    rng = random.Random(1)
    rows = [
        (key, n, rng.choice([None] * 30 + [n]))
        for n, key in enumerate(generate_skewed_keys(400))
    ]
    expected = []
    for key, n, value in rows:
        values = [
            (m, v) for k, m, v in rows if v is not None and (k == key or not keys)
        ]
        preceding = [None] + [v for m, v in values if m < n]
        following = [v for m, v in values if m > n] + [None]
        expected.append(
            (
                key,
                n,
                value,
                preceding[-1],
                following[0],
                sum(v for m, v in values if m <= n),
            )
        )

    value = F.col("value")
    result_df = walk_groups(
        spark.createDataFrame(rows, "key string, n int, value int"),
        keys,
        ["n"],
        previous={"before": value},
        following={"after": value},
        running={"total": value},
    )
    assert_rows_equal(result_df, expected)


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([100.0, 1e-9, rng.uniform(99, 101), rng.uniform(1, 1e6)]))
        for key in [*generate_skewed_keys(600), "single"]
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = spark.createDataFrame(rows, "key string, value double")

    probabilities = {"lowest": 0.0, "quarter": 0.25, "half": 0.5, "highest": 1.0}
    assert_rows_equal(
        quantiles(df, ["key"], "value", probabilities),
        [
            (k, len(v), *np.quantile(v, [*probabilities.values()]).tolist())
            for k, v in groups.items()
        ],
    )
    assert_rows_equal(
        lower_medians(df, ["key"], "value", "median"),
        [(k, len(v), sorted(v)[(len(v) - 1) // 2]) for k, v in groups.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_dict_lookup(spark, any_size, how):
    keys = generate_skewed_keys(200)
    mapping = {"hot": 1, None: 2, "key3": 3, "unused": 4}
    expected = {
        "inner": [(key, mapping[key]) for key in keys if key in mapping],
        "left": [(key, mapping.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in mapping],
        "left_anti": [(key,) for key in keys if key not in mapping],
    }
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    lookup_df = spark.createDataFrame(mapping.items(), "key string, value int")
    assert_rows_equal(lookup(df, lookup_df, ["key"], how), expected[how])


def test_lookup_matches_hot_keys_across_integer_types(spark, as_if_huge):
    df = spark.createDataFrame([(1,)] * 50, "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2**40, "too large")], "key bigint, name string"
    )
    assert_rows_equal(lookup(df, lookup_df, ["key"]), [(1, "one")] * 50)


def test_salted_repartition_splits_only_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    salted_df = skew.repartition_with_salt(
        spark.range(600_000).select(key, "id"), ["key"], text=None
    )
    partition_ids_df = salted_df.withColumn("task", F.spark_partition_id())
    partitions_per_key = dict(
        partition_ids_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )

    assert partitions_per_key.pop(-1) >= 8
    assert set(partitions_per_key.values()) == {1}
    sizes = get_partition_sizes(salted_df)
    assert sum(sizes) == 600_000 and max(sizes) < 120_000


def test_estimate_skew_detects_hot_key_by_text_size(spark):
    df = spark.range(50_000).selectExpr(
        "id % 50 AS key", "space(if(key = 0, 50000, 9)) AS text"
    )
    assert len(skew.estimate_skew(df, ["key"], "text").pieces) == 1


def test_estimate_skew_finds_no_hot_keys_in_uniform_data(spark):
    df = spark.range(600_000).select((F.col("id") % 500).alias("key"))
    assert skew.estimate_skew(df, ["key"]).pieces == {}


def test_connected_components_handle_long_chains_and_large_stars(spark, any_size):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:], strict=False), *((300, n) for n in range(301, 400))]
    edges += [(400, 401), (401, 400), (402, 402), (403, None)]
    nodes = [*range(200), *range(300, 405)]

    components_df = with_components(
        spark.createDataFrame([(n,) for n in nodes], "id int"),
        "id",
        spark.createDataFrame(edges, "one int, other int"),
    )
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = [set(range(200)), set(range(300, 400)), {400, 401}, {402}, {403}, {404}]
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_graph_contraction_does_not_inflate_size_estimates(spark, as_if_huge, capsys):
    edges_df = spark.range(29).selectExpr("id", "id + 1")
    with_components(spark.range(30), "id", edges_df).explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert all(int(exponent) < 30 for exponent in exponents)


def test_connected_components_do_not_truncate_ids_at_null_byte(spark):
    edges_df = spark.createDataFrame(
        [("a", "b"), ("a\0", "c")], "id string, other string"
    )
    components_df = with_components(edges_df.select("id"), "id", edges_df)
    assert components_df.select("component").distinct().count() == 2


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def neighbours(spark, points):
    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    return neighbours_within(points_df.withColumn("n", F.lit(1)), [], 50, {"n": F.sum})


def test_radius_search_matches_brute_force_at_pole_and_antimeridian(spark, any_size):
    rng = random.Random(4)
    points = [(rng.uniform(39, 41), rng.uniform(-1, 1)) for _ in range(250)]
    points += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.uniform(0, 0.5), sign * rng.uniform(179.6, 180)) for sign in [-1, 1] * 30
    ]
    points += [(90.0, float(longitude)) for longitude in range(0, 180, 20)]

    counts_df = (
        neighbours(spark, points).groupBy("latitude", "longitude").agg(F.sum("near_n"))
    )
    assert_rows_equal(
        counts_df, [(*a, sum(haversine_km(a, b) <= 50 for b in points)) for a in points]
    )


def test_radius_search_avoids_pair_explosion_in_dense_cluster(spark):
    rng = random.Random(5)
    points = [(rng.uniform(40, 40.1), rng.uniform(5, 5.1)) for _ in range(5000)]
    row_count, pair_count = (
        neighbours(spark, points).agg(F.count("*"), F.sum("near_n")).first()
    )
    assert pair_count == len(points) ** 2
    assert row_count < pair_count / 20


def test_outlier_price_does_not_cause_precision_loss_in_comparables(spark):
    prices = enumerate([1e22, 15000.0, 1e-22])
    rows = [
        make_listing(listing_id=n, price=price, latitude=0, longitude=n / 3)
        for n, price in prices
    ]
    means_df = nearby_comparables(make_df(spark, "listings", rows)).drop("price")
    assert_rows_equal(means_df, [(0, 1, 15000.0), (1, 2, 5e21), (2, 1, 15000.0)])


def assert_nearest_neighbours(points_pdf, actual, k):
    """Check ranked neighbours by brute force; `points_pdf` holds ID, group, category and coordinates."""
    ids, groups, categories = (points_pdf.iloc[:, n].to_numpy() for n in range(3))
    coords = points_pdf.iloc[:, 3:].to_numpy()
    index_by_id = {point_id: n for n, point_id in enumerate(ids)}
    expected = []
    for n, point_id in enumerate(ids):
        candidates = coords[(groups == groups[n]) & (categories != categories[n])]
        distances = np.sort(np.linalg.norm(candidates - coords[n], axis=1))[:k].tolist()
        expected += [
            (int(point_id), rank, distance)
            for rank, distance in enumerate(distances, 1)
        ]
    actual = collect_rows(actual)
    assert_rows_equal(
        [(point_id, rank, distance) for point_id, rank, _, distance in actual],
        expected,
        1e-6,
    )
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in actual}
    ) == len(actual)
    for point_id, _, neighbour_id, distance in actual:
        a = index_by_id[point_id]
        b = index_by_id[neighbour_id]
        assert groups[a] == groups[b] and categories[a] != categories[b]
        assert math.isclose(math.dist(coords[a], coords[b]), distance, rel_tol=1e-6)


def test_cross_category_nearest_neighbours_match_brute_force(spark, any_size):
    rng = random.Random(6)
    rows = [
        ("mixed", f"kind{rng.randrange(4)}", rng.gauss(0, 1), rng.random())
        for _ in range(400)
    ]
    rows += [
        ("mixed", "crowd", rng.gauss(9, 0.01), rng.gauss(9, 0.01)) for _ in range(400)
    ]
    rows += [("mixed", "copied", 0.0, 0.5)] * 300 + [("alone", "a", 0.0, 0.0)] * 2
    rows += [("few", category, 1.0, 1.0) for category in "aab"]
    schema = "name long, part string, kind string, x double, y double"
    points_df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    neighbours_df = nearest_of_other_kinds(
        points_df, "part", "kind", "name", ["x", "y"], k=3
    )
    assert_nearest_neighbours(points_df.toPandas(), neighbours_df, k=3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_alternatives_are_nearest_listings_of_other_makes(spark, request, folder):
    listings_df = read_table(spark, request.getfixturevalue(folder), "listings")
    feature_cols = [*AMOUNTS, "year"]
    category_cols = ["body_type", "make_name"]
    pdf = listings_df.select("listing_id", *category_cols, *feature_cols).toPandas()
    pdf = (
        pdf.replace(np.inf, np.nan)
        .dropna()
        .query("price > 0 & horsepower > 0 & mileage >= 0")
    )
    pdf = pdf.sort_values(feature_cols + category_cols).drop_duplicates("listing_id")
    features = pdf[feature_cols].assign(**np.log1p(pdf[list(AMOUNTS)]))
    pdf[feature_cols] = (features - features.mean()) / features.std(ddof=0)
    assert_nearest_neighbours(pdf, recommend_alternatives(listings_df), k=5)


def test_sort_report_orders_by_key_with_nulls_first(spark, sample_dir):
    keys = [row[:2] for row in queries.sort_report(spark, sample_dir).collect()]
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


def test_take_subset_returns_lowest_ids(spark, tmp_path, capsys):
    for start in (1, 0):
        append_to_table(
            tmp_path,
            "listings",
            [make_listing(listing_id=-n) for n in range(start, 12_000, 2)],
        )
    subset_df = queries.take_subset(spark, str(tmp_path))
    assert sorted(subset_df.toArrow()["listing_id"].to_pylist()) == list(
        range(-11_999, -1_999)
    )
    subset_df.explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out


def test_replicate_repeats_every_row(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert Counter(row.key for row in replicate(df, 3).collect()) == {"a": 6, None: 3}
    with pytest.raises(ValueError):
        replicate(df, 0)


def test_expand_copies_assigns_consecutive_numbers(spark, any_size):
    counts = [0, 1, 3, 4, 6, 20]
    df = spark.createDataFrame([(count,) for count in counts], "copies bigint")
    expected = [(count, n + 1) for count in counts for n in range(count)]
    assert_rows_equal(expand_copies(df, "copies", "copy"), expected)


def test_subsets_are_exactly_sized_nested_and_distributed(spark):
    subsets = NestedSubsets(
        spark.range(0, 1000, numPartitions=10).where("id < 250 OR id >= 450")
    )
    id_sets = [
        {row.id for row in subsets.take(n).collect()}
        for n in (0, 1, 250, 251, 800, 801)
    ]

    assert [len(ids) for ids in id_sets] == [0, 1, 250, 251, 800, 800]
    assert all(
        smaller <= larger for smaller, larger in zip(id_sets, id_sets[1:], strict=False)
    )
    assert len(get_partition_sizes(subsets.take(700))) > 1
