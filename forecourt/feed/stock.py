"""Current stock, maintained by merging the change feed into a crawl snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.events import EVENT_ORDER, EVENT_VALUES, is_removal, last_events
from forecourt.sources.batches import KeyedTable

CRAWL = "crawl"


class StockTable:
    """A persistent listings table that accepts change feed batches in any order.

    A removed listing is kept as a tombstone with its removal time, so a late-arriving older event
    cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = EVENT_VALUES
    ):
        self.columns = ["listing_id", *columns]
        self.table = KeyedTable(spark, path, ["listing_id"])

    def load_crawl(self, listings: DataFrame) -> None:
        """Initialize the table from a full crawl snapshot, unless it is already initialized."""
        snapshot = listings.select(
            *self.columns,
            F.lit(None).cast("timestamp").alias("event_time"),
            F.lit(None).cast("bigint").alias("event_id"),
            F.lit(False).alias("is_removed"),
        )
        if not self.table.batches:
            self.table.replace(snapshot, CRAWL)

    def merge(self, events: DataFrame) -> None:
        """Upsert the latest event for each listing, unless a newer one is already stored."""
        latest = last_events(events).select(
            *self.columns, *EVENT_ORDER, is_removal().alias("is_removed")
        )
        if set(self.table.batches) - {CRAWL}:
            existing = self.table.rows_for(events).filter(F.col("event_id").isNotNull())
            versions = existing.select(
                "listing_id", F.struct(*EVENT_ORDER).alias("known")
            )
            is_newer = F.col("known").isNull() | (
                F.struct(*EVENT_ORDER) > F.col("known")
            )
            latest = (
                latest.join(versions, "listing_id", "left")
                .filter(is_newer)
                .drop("known")
            )
        self.table.upsert(latest, f"merge-{len(self.table.batches)}")

    def current(self) -> DataFrame:
        """Return the active listings with their `origin` and `last_event_id`."""
        origin = F.when(F.col("event_id").isNull(), CRAWL).otherwise("feed")
        active_listings = self.table.read().filter(~F.col("is_removed"))
        return active_listings.select(
            *self.columns,
            origin.alias("origin"),
            F.col("event_id").alias("last_event_id"),
        )

    def movements(self, batch: str) -> DataFrame:
        """Return a merge's deltas: `weight` is 1 for inserted rows and -1 for retracted rows."""
        changes = self.table.changes(batch)
        replaced = self.table.rows_for(changes, before=batch)
        deltas = changes.withColumn("weight", F.lit(1)).unionByName(
            replaced.withColumn("weight", F.lit(-1))
        )
        return deltas.filter(~F.col("is_removed")).select(*self.columns, "weight")
