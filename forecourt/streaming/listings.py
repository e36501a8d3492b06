"""Listing-level streaming jobs: cleaning, latest state and deal alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.events import EVENT_ORDER, is_offer, is_removal
from forecourt.market.prices import build_price_guide
from forecourt.operators.joins import LookupTable
from forecourt.operators.lines import with_raw_listing
from forecourt.plans.cleaning import clean_listings
from forecourt.schema import COHORT_KEYS
from forecourt.streaming.jobs import AppendingJob, UpdatingJob, deduplicate_events


class CleanListings(AppendingJob):
    """Appends the CSV lines that pass cleaning, with their 66 fields and source metadata."""

    def transform(self, source_df: DataFrame) -> DataFrame:
        return clean_listings(with_raw_listing(source_df).drop("line", "field_count"))


class CurrentListings(UpdatingJob):
    """Maintains the latest state of each listing.

    The state is the maximum of a listing's events in event-time order. A maximum is unaffected by
    arrival order or duplicates, so late and repeated events need no special handling.
    """

    keys = ("listing_id",)

    def transform(self, source_df: DataFrame) -> DataFrame:
        value_cols = ("city", *COHORT_KEYS, "price")
        state = F.struct(
            *(F.col(name).alias(f"last_{name}") for name in EVENT_ORDER),
            (~is_removal()).alias("is_active"),
            *value_cols,
        )
        latest_df = source_df.groupBy("listing_id").agg(F.max(state).alias("state"))
        output_cols = ("last_event_id", "last_event_time", "is_active", *value_cols)
        return latest_df.select(
            "listing_id", *(f"state.{name}" for name in output_cols)
        )


class DealAlerts(AppendingJob):
    """Appends an alert for each offer at least 20% below its cohort median price in `listings`."""

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self.guide = LookupTable(
            build_price_guide(listings).select(*COHORT_KEYS, "median_price"),
            COHORT_KEYS,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        offers_df = source_df.filter(is_offer()).select(
            "event_id", "listing_id", *COHORT_KEYS, "price"
        )
        deals_df = self.guide.join_to(offers_df).filter(
            5 * F.col("price") <= 4 * F.col("median_price")
        )
        # Duplicates pass or fail the filter together, so state only needs the events that alerted.
        return deduplicate_events(deals_df)
