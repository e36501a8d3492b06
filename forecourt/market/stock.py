"""Inventory analyses: top models, stock aging, distinct vehicles and relistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_iso_date
from forecourt.functions.listings import has_price, all_not_null, has_vin, price_band
from forecourt.functions.logic import holds
from forecourt.functions.numbers import is_finite
from forecourt.operators.ordered import walk_groups
from forecourt.operators.ranking import top_per_group
from forecourt.schema import MODEL_KEYS
from forecourt.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6%, in at most 32 KB per group.
_SKETCH_BITS = 15


def top_models_per_city(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's `k` most listed models, with their city and overall market shares."""
    df = listings.filter(all_not_null("city", *MODEL_KEYS))
    counts = materialize(
        df.groupBy("city", *MODEL_KEYS).agg(F.count("*").alias("num_auto"))
    )
    total_listings = F.sum("num_auto")
    return (
        top_per_group(
            counts, ["city"], [F.desc("num_auto"), *MODEL_KEYS], k, "model_rank"
        )
        .join(counts.groupBy("city").agg(total_listings.alias("in_city")), "city")
        .join(
            counts.groupBy(*MODEL_KEYS).agg(total_listings.alias("of_model")),
            list(MODEL_KEYS),
        )
        .select(
            "city",
            "model_rank",
            *MODEL_KEYS,
            "num_auto",
            (F.col("num_auto") / F.col("in_city")).alias("city_share"),
            (F.col("of_model") / counts.agg(total_listings).scalar()).alias(
                "market_share"
            ),
        )
    )


def stock_aging(listings: DataFrame) -> DataFrame:
    """Return listing counts by age bucket and the stock value over 90 days, per city and band."""
    days = F.col("daysonmarket")
    return (
        listings.filter(has_price())
        .groupBy("city", price_band().alias("band"))
        .agg(
            F.count_if(days.between(0, 30)).alias("days_0_30"),
            F.count_if(days.between(31, 60)).alias("days_31_60"),
            F.count_if(days.between(61, 90)).alias("days_61_90"),
            F.count_if(days > 90).alias("days_over_90"),
            F.count_if(~holds(days >= 0)).alias("days_unknown"),
            F.sum(F.when(days > 90, F.col("price")).otherwise(0.0)).alias(
                "value_over_90"
            ),
        )
    )


def approx_distinct_vehicles(listings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct vehicles per city, per make and overall in a single scan.

    Only HyperLogLog sketches are shuffled, not VINs.
    """
    scopes = {"city": F.col("city"), "make": F.col("make_name"), "all": F.lit("")}
    stack_args = [arg for name, value in scopes.items() for arg in (F.lit(name), value)]
    return (
        listings.filter(has_vin())
        .select(
            "vin",
            F.stack(F.lit(len(scopes)), *stack_args).alias("scope", "scope_value"),
        )
        .filter(all_not_null("scope_value"))
        .groupBy("scope", "scope_value")
        .agg(
            F.count("*").alias("num_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("vin", _SKETCH_BITS)).alias(
                "approx_vehicles"
            ),
        )
    )


def relisted_vehicles(listings: DataFrame) -> DataFrame:
    """Compare the price and mileage of each relisting with the vehicle's previous listing."""
    mileage = F.col("mileage")
    offers = (
        listings.withColumn("listed_on", parse_iso_date(F.col("listed_date")))
        .filter(has_vin() & all_not_null("listed_on"))
        .groupBy("vin", "listing_id")
        .agg(
            F.min("listed_on").alias("listed_on"),
            F.min(F.when(has_price(), F.col("price"))).alias("price"),
            F.max(F.when(is_finite(mileage), mileage)).alias("mileage"),
        )
    )
    offer = F.struct("listing_id", "listed_on", "price", "mileage")
    with_previous = walk_groups(
        materialize(offers),
        ["vin"],
        ["listed_on", "listing_id"],
        previous={"before": offer},
    )
    mileage_change = mileage - F.col("before.mileage")
    return with_previous.filter(all_not_null("before")).select(
        "vin",
        "listing_id",
        F.col("before.listing_id").alias("previous_listing_id"),
        F.datediff("listed_on", "before.listed_on").alias("days_between"),
        "price",
        F.col("before.price").alias("previous_price"),
        mileage_change.alias("mileage_change"),
        holds(mileage_change < 0).alias("mileage_fell"),
    )
