"""Reconcile each city's stock value between the crawl snapshot and the end of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.events import is_offer, last_events
from forecourt.functions.listings import has_price
from forecourt.operators.ranking import first_per_group


def stock_value_bridge(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the listing count and `amount` per city and `movement`.

    A listing's opening state is its priced crawl row with the most days on market. Its closing
    state comes from its latest event, if any. A change is classified as `added`, `removed`,
    `moved_out` of one city and `moved_in` to another, or otherwise as a `raised` or `lowered`
    price. `closing` is the sum of all other movements. Both inputs are deduplicated to one row per
    listing before the join.
    """
    offer = F.struct("city", "price")
    order = [F.desc_nulls_last("daysonmarket"), "price", F.asc_nulls_last("city")]
    snapshot = first_per_group(listings.filter(has_price()), ["listing_id"], order)
    updates = last_events(events).select(
        "listing_id", "event_id", F.when(is_offer(), offer)
    )
    joined = snapshot.select("listing_id", offer.alias("old")).join(
        updates.toDF("listing_id", "event_id", "new"), "listing_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    joined = joined.withColumn(
        "new", F.when(F.col("event_id").isNull(), old).otherwise(new)
    )

    is_retained = old.isNotNull() & new.isNotNull()
    city_changed = is_retained & ~old["city"].eqNullSafe(new["city"])
    price_delta = new["price"] - old["price"]
    movements = {
        "opening": (old.isNotNull(), old, old["price"]),
        "closing": (new.isNotNull(), new, new["price"]),
        "added": (new.isNotNull() & ~is_retained, new, new["price"]),
        "removed": (old.isNotNull() & ~is_retained, old, -old["price"]),
        "moved_out": (city_changed, old, -old["price"]),
        "moved_in": (city_changed, new, new["price"]),
        "raised": (~city_changed & (price_delta > 0), new, price_delta),
        "lowered": (~city_changed & (price_delta < 0), new, price_delta),
    }
    entries = (
        F.struct(
            condition.alias("applies"),
            state["city"].alias("city"),
            F.lit(name).alias("movement"),
            amount.alias("amount"),
        )
        for name, (condition, state, amount) in movements.items()
    )
    grouped = (
        joined.select(F.inline(F.array(*entries)))
        .filter("applies")
        .groupBy("city", "movement")
    )
    return grouped.agg(F.count("*").alias("num_auto"), F.sum("amount").alias("amount"))
