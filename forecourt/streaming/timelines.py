"""Streaming jobs whose results depend on per-listing event order, which late events can change.

A late event may fall anywhere in a listing's history, so the full history must be retained. In
streaming state, a hot listing's history would be a single unbounded value in one task. It is
stored in a narrow table bucketed by listing instead. Each batch reads the buckets for its listings
and recomputes the results for new events and the events adjacent to them.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.events import EVENT_ORDER, is_addition, is_offer, is_removal
from forecourt.functions.dates import MICROS_PER_HOUR, hours_between
from forecourt.functions.logic import holds
from forecourt.operators.ordered import walk_groups
from forecourt.sources.batches import KeyedTable
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import materialize
from forecourt.streaming.jobs import UpdatingJob


class TimelineJob(UpdatingJob):
    """Base class for jobs that process the event history of each listing in a batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = join_path(folder, "history")
        self.history = KeyedTable(
            spark, path, ["listing_id", "event_id"], bucket_by=["listing_id"]
        )

    @abstractmethod
    def revise(self, timelines: DataFrame, batch_id: str) -> None:
        """Update the table from the affected listings' distinct events, flagged with `is_new`."""

    def relevant(self, history: DataFrame, df: DataFrame) -> DataFrame:
        """Filter `history` to the events relevant to batch `df`. Keeps all events by default."""
        return history

    def store(self, df: DataFrame, batch_id: str) -> None:
        self.history.upsert(df.distinct(), batch_id)
        events = df.withColumn("is_new", F.lit(True))
        if batch_id != self.history.batches[0]:
            history = self.relevant(
                self.history.rows_for(df, ["listing_id"], before=batch_id), df
            )
            events = history.withColumn("is_new", F.lit(False)).unionByName(events)
        timelines = events.groupBy(*df.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        self.revise(materialize(timelines), batch_id)


class PriceDrops(TimelineJob):
    """Detect offers priced at least 5% below the listing's previous offer."""

    keys = ("event_id",)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(is_offer()).select(
            "event_id", "listing_id", "event_time", "price"
        )

    def revise(self, timelines: DataFrame, batch_id: str) -> None:
        offer = F.struct("price", "is_new")
        lagged = walk_groups(
            timelines, ["listing_id"], EVENT_ORDER, previous={"before": offer}
        )
        affected = (
            lagged.filter(F.col("is_new") | F.col("before.is_new"))
            .withColumn("previous_price", F.col("before.price"))
            .drop("is_new", "before")
        )
        is_drop = holds(20 * F.col("price") <= 19 * F.col("previous_price"))
        self.table.upsert(affected, batch_id, delete_where=~is_drop)


class TimeToRemoval(TimelineJob):
    """Match each addition to the listing's first removal in the next `within_hours`, if any."""

    keys = ("add_event_id",)

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 720):
        super().__init__(spark, folder)
        self.within_hours = within_hours

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(is_addition() | is_removal()).select(
            "event_id", "listing_id", "event_time", is_removal().alias("removes")
        )

    def relevant(self, history: DataFrame, df: DataFrame) -> DataFrame:
        """Filter out history too old to match the batch's earliest event, for file skipping."""
        start = F.min(F.unix_micros("event_time")) - self.within_hours * MICROS_PER_HOUR
        cutoff = F.lit(df.agg(start).first()[0]).cast("bigint")
        return history.filter(F.col("event_time") >= F.timestamp_micros(cutoff))

    def revise(self, timelines: DataFrame, batch_id: str) -> None:
        # Removals sort last on timestamp ties, so they match a simultaneous addition.
        matched = walk_groups(
            timelines,
            ["listing_id"],
            ["event_time", "removes", "event_id"],
            following={
                "removal": F.when(F.col("removes"), F.struct("event_time", "is_new"))
            },
        )
        hours_listed = hours_between(F.col("event_time"), F.col("removal.event_time"))
        is_in_window = hours_listed <= self.within_hours
        affected = matched.filter(
            ~F.col("removes") & (F.col("is_new") | F.col("removal.is_new"))
        )
        additions = affected.select(
            F.col("event_id").alias("add_event_id"),
            "listing_id",
            F.col("event_time").alias("added_at"),
            F.when(is_in_window, F.col("removal.event_time")).alias("removed_at"),
            F.when(is_in_window, hours_listed).alias("hours_listed"),
        )
        self.table.upsert(additions, batch_id)
