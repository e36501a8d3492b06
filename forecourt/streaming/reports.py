"""Reports maintained incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.city_totals import band_rows, filter_reportable
from forecourt.feed.events import is_addition, is_offer
from forecourt.functions.dates import hours_between, utc_date
from forecourt.functions.listings import has_price, all_not_null
from forecourt.functions.text import join_sorted
from forecourt.market.prices import comparable, price_summary_aggs
from forecourt.operators.ranking import first_per_group
from forecourt.operators.terms import (
    TERM_STATS_MEASURES,
    top_term_stats,
    compute_term_stats,
)
from forecourt.plans.city_report import CITY_BAND_KEYS
from forecourt.schema import COHORT_KEYS, MODEL_KEYS
from forecourt.sources.batches import BatchLog
from forecourt.sources.folders import join_path
from forecourt.streaming.jobs import UpdatingJob, deduplicate_events


class RunningModelStats(UpdatingJob):
    """Maintain the model report over newly added listings."""

    keys = MODEL_KEYS

    def transform(self, source: DataFrame) -> DataFrame:
        additions = comparable(source.filter(is_addition()))
        return (
            deduplicate_events(
                additions.select("event_id", "event_time", *COHORT_KEYS, "price")
            )
            .groupBy(*MODEL_KEYS)
            .agg(
                *price_summary_aggs(),
                join_sorted(F.collect_set("year"), ";").alias("years_list"),
                F.max("event_time").alias("last_added_at"),
            )
        )


class RunningCityReport(UpdatingJob):
    """Maintain the city report over newly added listings, with one row per city, year and band.

    The streaming state holds a count per group and term. Counts only increase, so a term can become
    a top term only in a batch that updates it. The table therefore stores each group's top terms
    and ranks them against the batch's updated terms instead of the whole vocabulary.
    """

    keys = CITY_BAND_KEYS

    def transform(self, source: DataFrame) -> DataFrame:
        additions = filter_reportable(source.filter(is_addition()))
        projected = additions.select(
            "event_id", *CITY_BAND_KEYS, "daysonmarket", "description"
        )
        return compute_term_stats(deduplicate_events(projected), CITY_BAND_KEYS)

    def store(self, df: DataFrame, batch_id: str) -> None:
        if self.table.batches:
            candidates = df.unionByName(self._tallies(self.table.rows_for(df)))
            df = first_per_group(
                candidates, [*CITY_BAND_KEYS, "term"], [F.desc("occurrences")]
            )
        top_terms = F.collect_list(F.struct("term", *TERM_STATS_MEASURES)).alias(
            "leaders"
        )
        self.table.upsert(
            top_term_stats(df, CITY_BAND_KEYS).groupBy(*CITY_BAND_KEYS).agg(top_terms),
            batch_id,
        )

    def result(self) -> DataFrame:
        return band_rows(self._tallies(self.table.read()))

    @staticmethod
    def _tallies(groups: DataFrame) -> DataFrame:
        return groups.select(*CITY_BAND_KEYS, F.inline("leaders"))


class WeeklyMakePrices(UpdatingJob):
    """Aggregate asking prices per make in seven-day windows starting at every UTC midnight."""

    keys = ("window_start", "make_name")

    def transform(self, source: DataFrame) -> DataFrame:
        offers = source.filter(is_offer() & all_not_null("make_name"))
        weekly_stats = (
            deduplicate_events(
                offers.select("event_id", "event_time", "make_name", "price")
            )
            .groupBy(F.window("event_time", "7 days", "1 day"), "make_name")
            .agg(*price_summary_aggs("num_events"))
        )
        return weekly_stats.select(
            F.col("window.start").alias("window_start"), "*"
        ).drop("window")


class DailyActivity(UpdatingJob):
    """Count events per day and type, routing late-arriving events to a separate log."""

    keys = ("event_date", "event_type")

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: float = 48):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self._late = BatchLog(spark, join_path(folder, "late"))

    def transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_events(source)

    def store(self, df: DataFrame, batch_id: str) -> None:
        is_late = (
            hours_between(F.col("event_time"), F.col("published_at"))
            > self.late_after_hours
        )
        self._late.append(df.filter(is_late), batch_id)

        price = F.when(~is_late & has_price(), F.col("price"))
        measures = {
            "on_time_events": F.count_if(~is_late),
            "late_events": F.count_if(is_late),
            "price_sum": F.sum(price),
            "price_count": F.count(price),
        }
        grouped = df.groupBy(
            utc_date(F.col("event_time")).alias("event_date"), "event_type"
        )
        totals = grouped.agg(*(expr.alias(name) for name, expr in measures.items()))
        self.table.accumulate(
            totals, batch_id, [F.sum(name).alias(name) for name in measures]
        )

    def result(self) -> DataFrame:
        stats = self.table.read().withColumn(
            "avg_price", F.try_divide("price_sum", "price_count")
        )
        return stats.drop("price_sum", "price_count")

    def late_events(self) -> DataFrame:
        """Return the deduplicated late-arriving events."""
        return self._late.read()
