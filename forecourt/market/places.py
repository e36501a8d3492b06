"""Geospatial market analyses based on distance rather than city name."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import has_coordinates, all_not_null
from forecourt.functions.numbers import split_amount
from forecourt.market.prices import comparable
from forecourt.operators.components import with_components
from forecourt.operators.joins import LookupTable, lookup
from forecourt.operators.proximity import neighbours_within, fine_grid_key
from forecourt.schema import COHORT_KEYS
from forecourt.sources.scratch import materialize, stage

LOCATION_COLUMNS = ("latitude", "longitude")
ZIP_LENGTH = 5

# Prices are summed in separate magnitude buckets, each spanning this many bits. Much smaller
# prices are then not lost to cancellation when a listing's own offers are subtracted from a sum.
_CLASS_BITS = 20


def nearby_comparables(listings: DataFrame, radius_km: float = 50) -> DataFrame:
    """Return the count and mean price of other nearby offers of each listing's model and year.

    To avoid a pairwise join of listings, offers are aggregated per location and summed over
    neighbouring locations. Each listing's own offers are then subtracted from that total.
    """
    listing_keys = [*COHORT_KEYS, "listing_id"]
    df = (
        comparable(listings)
        .filter(has_coordinates())
        .select(*listing_keys, *LOCATION_COLUMNS, "price")
    )
    magnitude_bucket = F.floor(F.log2("price") / _CLASS_BITS)
    parts = [
        F.when(magnitude_bucket == bucket, part).otherwise(0.0)
        for bucket in sorted(df.agg(F.collect_set(magnitude_bucket)).first()[0])
        for part in split_amount(F.col("price"))
    ]
    measures = {"offers": F.lit(1)} | {f"sum_{i}": part for i, part in enumerate(parts)}

    def aggregate_nearby(
        offers: DataFrame, keys: Sequence[str], alias: str
    ) -> LookupTable:
        sums = (F.sum(value).alias(measure) for measure, value in measures.items())
        locations = stage(offers.groupBy(*keys, *LOCATION_COLUMNS).agg(*sums))
        return LookupTable(
            _sum_within_radius(locations, keys, measures, radius_km, alias),
            [*keys, *LOCATION_COLUMNS],
        )

    # Nearly every listing has a single row, so only duplicate IDs need their own offers aggregated.
    duplicate_ids = (
        df.groupBy("listing_id").count().filter(F.col("count") > 1).drop("count")
    )
    own_totals = aggregate_nearby(
        lookup(df, duplicate_ids, ["listing_id"], "left_semi"), listing_keys, "own"
    )
    totals = own_totals.join_to(
        aggregate_nearby(df, COHORT_KEYS, "everyone").join_to(df), "left", keys_like=df
    )
    count, *price_parts = (
        F.col("everyone")[name] - F.coalesce(F.col("own")[name], value)
        for name, value in measures.items()
    )
    return totals.select(
        "listing_id",
        "price",
        count.alias("num_comparables"),
        F.try_divide(sum(price_parts, F.lit(0.0)), count).alias("avg_comparable_price"),
    )


def _sum_within_radius(
    locations: DataFrame,
    keys: Sequence[str],
    measures: Collection[str],
    radius_km: float,
    alias: str,
) -> DataFrame:
    neighbours = neighbours_within(
        locations, keys, radius_km, dict.fromkeys(measures, F.sum)
    )
    sums = F.struct(*(F.sum(f"near_{measure}").alias(measure) for measure in measures))
    return neighbours.groupBy(*keys, *LOCATION_COLUMNS).agg(sums.alias(alias))


def market_areas(listings: DataFrame, radius_km: float = 25) -> DataFrame:
    """Cluster postal codes into connected components of neighbours at most `radius_km` apart.

    Each postal code uses its most frequent coordinates, so a few bad records do not move it.
    """
    zips = materialize(
        listings.filter(all_not_null("dealer_zip") & has_coordinates())
        .groupBy(
            F.substring("dealer_zip", 1, ZIP_LENGTH).alias("zip"), *LOCATION_COLUMNS
        )
        .count()
        .groupBy("zip")
        .agg(
            F.sum("count").alias("num_rows"),
            F.min(F.struct(-F.col("count"), *LOCATION_COLUMNS)).alias("at"),
        )
        .select("zip", "num_rows", "at.latitude", "at.longitude")
    )
    # All codes in a fine grid cell are connected, so the lowest represents them to limit the edges.
    cells = zips.withColumn("cell", fine_grid_key(radius_km))
    with_leader = lookup(
        cells, cells.groupBy("cell").agg(F.min("zip").alias("leader")), ["cell"]
    )
    locations = materialize(with_leader.select(*LOCATION_COLUMNS, "leader").distinct())
    neighbours = neighbours_within(locations, [], radius_km, {"leader": F.min})
    edges = with_leader.select("zip", "leader").union(
        neighbours.select("leader", "near_leader")
    )

    components = with_components(zips.drop(*LOCATION_COLUMNS), "zip", edges)
    areas = components.groupBy("component").agg(
        F.min("zip").alias("area_id"),
        F.count("*").alias("area_zips"),
        F.sum("num_rows").alias("area_rows"),
    )
    return lookup(components, areas, ["component"]).drop("component")
