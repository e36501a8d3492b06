"""Reconstruct price history and end-of-day stock levels from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.feed.events import EVENT_ORDER, is_offer, is_removal, last_events
from forecourt.functions.dates import utc_date
from forecourt.functions.listings import BANDS, has_price, all_not_null, price_band
from forecourt.operators.ordered import walk_groups
from forecourt.operators.skew import estimate_skew
from forecourt.sources.scratch import materialize

_TOTALS = ("num_auto", "price_sum")


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing and price period, with its end reason."""
    price = F.col("price")
    price_events = materialize(
        events.filter(is_removal() | is_offer())
        .select("listing_id", *EVENT_ORDER, F.when(is_offer(), price).alias("price"))
        .distinct()
    )
    group_sizes = estimate_skew(price_events, ["listing_id"])
    apply_window = partial(
        walk_groups, keys=["listing_id"], order=EVENT_ORDER, sizes=group_sizes
    )
    # Removals have a null price, so comparing with the previous price detects every state change.
    with_previous = apply_window(price_events, previous={"before": F.struct(price)})
    price_changes = apply_window(
        with_previous.filter(~price.eqNullSafe(F.col("before.price"))).drop("before"),
        following={"after": F.struct("event_time", price)},
        running={"version_no": price.isNotNull().cast("int")},
    )
    end_reason = F.when(all_not_null("after.price"), "repriced").when(
        all_not_null("after"), "removed"
    )
    return price_changes.filter(price.isNotNull()).select(
        "listing_id",
        F.col("version_no").cast("int"),
        price,
        F.col("event_time").alias("valid_from"),
        F.col("after.event_time").alias("valid_to"),
        end_reason.alias("end_reason"),
    )


def daily_stock_by_band(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each band's end-of-day listing count and average price for every day of the feed.

    No daily snapshots are built. Offers are aggregated by entry and exit date, and each day's level
    is the sum of the entries still active on that day. Nothing is subtracted, so an extreme price
    leaves no floating-point error behind once it is removed.
    """
    dated_events = events.withColumn("day", utc_date(F.col("event_time")))
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in dated_events.agg(F.min("day"), F.max("day")).first()
    )

    latest_exit_first = Window.partitionBy("band", "entered").orderBy(
        F.desc_nulls_first("left")
    )
    active_totals = _aggregate_stock_intervals(listings, dated_events).select(
        "band",
        F.coalesce(F.lead("left").over(latest_exit_first), "entered", first_day).alias(
            "since"
        ),
        F.coalesce(F.date_sub("left", 1), last_day).alias("until"),
        *(F.sum(name).over(latest_exit_first).alias(name) for name in _TOTALS),
    )
    zero_totals = events.sparkSession.range(1).select(
        F.explode(F.lit(list(BANDS))), first_day, last_day, *(F.lit(0) for _ in _TOTALS)
    )
    periods = active_totals.union(zero_totals).filter(F.col("since") <= F.col("until"))
    daily = periods.withColumn("stock_date", F.explode(F.sequence("since", "until")))
    count, price_sum = map(F.sum, _TOTALS)
    avg_price = F.try_divide(price_sum, count).alias("avg_price")
    return daily.groupBy("stock_date", "band").agg(count.alias("num_auto"), avg_price)


def _aggregate_stock_intervals(
    listings: DataFrame, dated_events: DataFrame
) -> DataFrame:
    """Aggregate offers by band and by the dates they `entered` and `left` the stock.

    `entered` is null for crawled rows, which predate the feed. `left` is null for active offers.
    """
    # With one event per listing and day, window size is bounded by days even for hot keys.
    by_day = Window.partitionBy("listing_id").orderBy("day")
    feed_intervals = last_events(dated_events, "day").select(
        F.when(is_offer(), F.col("price")).alias("price"),
        F.col("day").alias("entered"),
        F.lead("day").over(by_day).alias("left"),
    )
    first_event_days = dated_events.groupBy("listing_id").agg(
        F.min("day").alias("left")
    )
    crawl_intervals = _aggregate_offers(listings, "listing_id").join(
        first_event_days, "listing_id", "left"
    )
    intervals = _aggregate_offers(feed_intervals, "entered", "left").unionByName(
        crawl_intervals, allowMissingColumns=True
    )
    return intervals.groupBy("band", "entered", "left").agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


def _aggregate_offers(offers: DataFrame, *keys: str) -> DataFrame:
    grouped = offers.filter(has_price()).groupBy(*keys, price_band().alias("band"))
    return grouped.agg(
        F.count("*").alias("num_auto"), F.sum("price").alias("price_sum")
    )
