"""Kaplan-Meier estimates of time on market for new listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.feed.events import EVENT_ORDER, is_addition, is_removal
from forecourt.functions.dates import MICROS_PER_HOUR
from forecourt.functions.listings import has_price, price_band
from forecourt.operators.joins import LookupTable
from forecourt.operators.ranking import first_per_group

GROUP_KEYS = ("make_name", "band")


def time_on_market_curves(events: DataFrame) -> DataFrame:
    """Estimate the survival probability `still_listed` per make, band and whole `days_listed`.

    A listing is tracked from its first addition, if that has a valid price, to the next removal.
    If never removed, it is `censored` at the feed's last event: `at_risk` until then, but without
    lowering the estimate. Window size depends on distinct durations, not on the listing count.
    """
    event_order = F.struct(*EVENT_ORDER)
    first_adds = first_per_group(
        events.filter(is_addition()), ["listing_id"], EVENT_ORDER
    )
    cohort = first_adds.filter(has_price()).withColumns(
        {"band": price_band(), "added": event_order}
    )
    cohort = LookupTable(
        cohort.select("listing_id", *GROUP_KEYS, "added"), ["listing_id"]
    )
    removals = (
        cohort.join_to(events.filter(is_removal()).select("listing_id", *EVENT_ORDER))
        .filter(event_order > F.col("added"))
        .groupBy("listing_id")
        .agg(F.min(F.unix_micros("event_time")).alias("removed_at"))
    )
    feed_end = F.lit(events.agg(F.max(F.unix_micros("event_time"))).first()[0]).cast(
        "bigint"
    )
    duration_micros = F.coalesce("removed_at", feed_end) - F.unix_micros(
        "added.event_time"
    )
    days = F.call_function("div", duration_micros, F.lit(24 * MICROS_PER_HOUR)).cast(
        "int"
    )
    exits = (
        cohort.table.join(removals, "listing_id", "left")
        .groupBy(*GROUP_KEYS, days.alias("days_listed"))
        .agg(F.count("removed_at").alias("removed"), F.count("*").alias("leaving"))
    )

    window = Window.partitionBy(*GROUP_KEYS)
    exits = exits.withColumn(
        "at_risk", F.sum("leaving").over(window.orderBy(F.desc("days_listed")))
    )
    survival_rate = 1 - F.col("removed") / F.col("at_risk")
    return exits.select(
        *GROUP_KEYS,
        "days_listed",
        "at_risk",
        "removed",
        (F.col("leaving") - F.col("removed")).alias("censored"),
        F.product(survival_rate)
        .over(window.orderBy("days_listed"))
        .alias("still_listed"),
    )
