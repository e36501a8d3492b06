"""Dealer scorecards and networks of dealers that list the same vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import all_not_null, has_vin
from forecourt.market.prices import comparable, with_market_price
from forecourt.operators.components import with_components
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import first_per_group
from forecourt.sources.scratch import materialize


def dealer_scorecard(listings: DataFrame) -> DataFrame:
    """Return each dealer's stock, price index, mean days on market and accident share."""
    scores = (
        with_market_price(listings)
        .filter(all_not_null("sp_id"))
        .groupBy("sp_id")
        .agg(
            F.count("*").alias("num_auto"),
            F.count_distinct("make_name").alias("num_makes"),
            F.sum("price").alias("stock_value"),
            (F.sum("price") / F.sum("market_price")).alias("price_index"),
            F.avg("daysonmarket").alias("avg_days"),
            F.avg(F.col("has_accidents").cast("int")).alias("accident_share"),
        )
    )
    named_listings = comparable(listings).filter(all_not_null("sp_name"))
    name_counts = named_listings.groupBy("sp_id", "sp_name").count()
    names = first_per_group(name_counts, ["sp_id"], [F.desc("count"), "sp_name"])
    return scores.join(names, "sp_id", "left").select(
        "sp_id", "sp_name", *scores.columns[1:]
    )


def dealer_networks(listings: DataFrame) -> DataFrame:
    """Group dealers into connected components linked by shared VINs.

    Each VIN links its dealers to the one with the lowest ID rather than pairwise, so the edge
    count stays linear in the number of listings even for a heavily skewed VIN.
    """
    vin = F.when(has_vin(), F.col("vin")).alias("vin")
    dealer_vins = materialize(
        listings.filter(all_not_null("sp_id")).select("sp_id", vin).distinct()
    )
    known_vins = dealer_vins.filter(all_not_null("vin"))
    vehicles = materialize(
        known_vins.groupBy("vin").agg(
            F.min("sp_id").alias("first"), F.count("*").alias("dealers")
        )
    )
    edges = lookup(known_vins, vehicles.filter(F.col("dealers") > 1), ["vin"])

    # All dealers of a vehicle share a network, so count it once, under the lowest dealer ID.
    vin_counts = vehicles.select(
        F.col("first").alias("sp_id"), F.lit(1).alias("vehicles")
    )
    zeros = dealer_vins.select("sp_id", F.lit(0).alias("vehicles"))
    dealers = (
        vin_counts.union(zeros)
        .groupBy("sp_id")
        .agg(F.sum("vehicles").alias("vehicles"))
    )

    components = materialize(
        with_components(dealers, "sp_id", edges.select("sp_id", "first"))
    )
    networks = components.groupBy("component").agg(
        F.min("sp_id").alias("network_id"),
        F.count("*").alias("network_dealers"),
        F.sum("vehicles").alias("network_vehicles"),
    )
    return lookup(components, networks, ["component"]).drop("vehicles", "component")
