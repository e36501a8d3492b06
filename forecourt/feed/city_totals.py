"""Incrementally maintain the city report as listings are added, updated and removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.stock import CRAWL, StockTable
from forecourt.functions.listings import has_price, all_not_null, price_band
from forecourt.functions.logic import any_of
from forecourt.operators.skew import aggregate_with_salt
from forecourt.operators.terms import (
    TERM_STATS_MEASURES,
    summarize_term_stats,
    compute_term_stats,
)
from forecourt.plans.city_report import CITY_BAND_KEYS, CITY_YEAR_KEYS, INPUT_COLUMNS
from forecourt.sources.batches import KeyedTable, AdditiveTable
from forecourt.sources.folders import join_path


def filter_reportable(listings: DataFrame) -> DataFrame:
    """Keep rows with a city, a year and a valid price, and add the `band` column."""
    return listings.filter(all_not_null(*CITY_YEAR_KEYS) & has_price()).withColumn(
        "band", price_band()
    )


def band_rows(term_stats: DataFrame) -> DataFrame:
    """Build the city report in long format, with one row per city, year and band."""
    bands = summarize_term_stats(term_stats, CITY_BAND_KEYS)
    return bands.withColumn("top3_terms", F.array_join("top_terms", " ")).drop(
        "top_terms"
    )


def _aggregate_weighted(weighted_listings: DataFrame) -> DataFrame:
    reportable = filter_reportable(weighted_listings).select(
        *CITY_BAND_KEYS, "daysonmarket", "description", "weight"
    )
    return aggregate_with_salt(
        reportable,
        CITY_BAND_KEYS,
        lambda df: compute_term_stats(df, CITY_BAND_KEYS, weight=F.col("weight")),
    )


class StoredCityReport:
    """A city report stored as a chain of derived tables: stock, term statistics and report.

    A refresh reads only the buckets containing the changed listings and their groups. It subtracts
    their old term counts, adds the new ones, and re-ranks only the groups that changed. Each table
    records the batches applied to it, so an interrupted run can be resumed later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.stock = StockTable(spark, join_path(folder, "stock"), INPUT_COLUMNS)
        self.tallies = AdditiveTable(
            spark,
            join_path(folder, "tallies"),
            [*CITY_BAND_KEYS, "term"],
            count="occurrences",
            bucket_by=CITY_BAND_KEYS,
        )
        self.report = KeyedTable(spark, join_path(folder, "report"), CITY_BAND_KEYS)

    def load_crawl(self, listings: DataFrame) -> None:
        """Load a crawl snapshot and build its report."""
        self.stock.load_crawl(listings)
        self._follow_stock()

    def refresh(self, events: DataFrame) -> None:
        """Apply a batch of feed events. Duplicate and stale events are ignored."""
        if CRAWL not in self.stock.table.batches:
            raise RuntimeError("load a crawl before refreshing its report")
        self._follow_stock()
        self.stock.merge(events)
        self._follow_stock()

    def read(self) -> DataFrame:
        """Read the stored report."""
        return self.report.read()

    def _follow_stock(self) -> None:
        batch = self.stock.table.batches[-1]
        if batch not in self.tallies.batches:
            self._update_tallies(batch)
        if batch not in self.report.batches:
            self._update_report(batch)

    def _update_tallies(self, batch: str) -> None:
        if batch == CRAWL:
            self.tallies.replace(
                _aggregate_weighted(
                    self.stock.current().withColumn("weight", F.lit(1))
                ),
                batch,
            )
            return
        deltas = _aggregate_weighted(self.stock.movements(batch))
        has_changed = any_of(F.col(name) != 0 for name in TERM_STATS_MEASURES)
        self.tallies.add(deltas.filter(has_changed), batch)

    def _update_report(self, batch: str) -> None:
        if batch == CRAWL:
            self.report.replace(band_rows(self.tallies.read()), batch)
            return
        changed_keys = self.tallies.changes(batch).select(*CITY_BAND_KEYS).distinct()
        recomputed = band_rows(self.tallies.groups_changed_by(batch))
        updates = changed_keys.join(
            recomputed.hint("merge"), list(CITY_BAND_KEYS), "left"
        )
        self.report.upsert(updates, batch, delete_where=F.col("num_auto").isNull())
