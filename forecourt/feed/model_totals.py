"""Incrementally maintain the model report without rescanning previously loaded listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.events import is_addition
from forecourt.functions.dates import utc_date
from forecourt.functions.text import join_sorted
from forecourt.market.prices import comparable
from forecourt.schema import COHORT_KEYS, MODEL_KEYS
from forecourt.sources.batches import BatchLog, KeyedTable
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import materialize_with_count, materialize_with_metrics

# Maps each stored measure to the aggregate function that merges its partial values.
_MEASURES = {
    "num_auto": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "price_sum": F.sum,
}


class ModelTotals:
    """Stored totals per make, model and year. Updates are idempotent by batch name."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, COHORT_KEYS)
        self._events = BatchLog(spark, join_path(path, "events"))

    def add(self, listings: DataFrame, batch: str) -> None:
        """Add a batch of listings, unless a batch with this name has already been applied."""
        self.table.accumulate(
            _aggregate_totals(listings), batch, _measure_aggregations()
        )

    def add_feed(self, events: DataFrame) -> None:
        """Add the feed's new listings, in one batch per publication month.

        A month can be loaded partially and resubmitted; each event is counted exactly once. Events
        go to a write-ahead log before merging, so this also recovers an interrupted run.
        """
        month = (
            F.trunc(utc_date(F.col("published_at")), "month")
            .cast("string")
            .alias("month")
        )
        additions = comparable(events.filter(is_addition())).select(
            "event_id", month, *COHORT_KEYS, "price"
        )
        additions, metrics = materialize_with_metrics(
            additions.distinct(), months=F.collect_set("month")
        )
        for month_start in sorted(metrics["months"]):
            self._log_unseen(
                additions.filter(F.col("month") == month_start).drop("month"),
                f"month-{month_start}.",
            )
        for batch in self._events.batches:
            if batch not in self.table.batches:
                self.add(self._events.read(batch), batch)

    def report(self) -> DataFrame:
        """Return the model report over all applied batches."""
        years = join_sorted(F.collect_set("year"), ";").alias("years_list")
        models = (
            self.table.read().groupBy(*MODEL_KEYS).agg(*_measure_aggregations(), years)
        )
        avg_price = (F.col("price_sum") / F.col("num_auto")).alias("avg_price")
        return models.select(
            *MODEL_KEYS, "num_auto", "min_price", "max_price", avg_price, "years_list"
        )

    def _log_unseen(self, events: DataFrame, prefix: str) -> None:
        """Log a month's new events, reading only the event ids from its previous batches."""
        previous_batches = [
            batch for batch in self._events.batches if batch.startswith(prefix)
        ]
        if previous_batches:
            new_events = events.join(
                self._events.read(*previous_batches), "event_id", "left_anti"
            )
            events, count = materialize_with_count(new_events)
            if not count:
                return
        self._events.append(events, f"{prefix}{len(previous_batches)}")


def _measure_aggregations() -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in _MEASURES.items()]


def _aggregate_totals(listings: DataFrame) -> DataFrame:
    row_measures = dict.fromkeys(_MEASURES, F.col("price")) | {"num_auto": F.lit(1)}
    return (
        comparable(listings)
        .withColumns(row_measures)
        .groupBy(*COHORT_KEYS)
        .agg(*_measure_aggregations())
    )
