"""Test that incremental jobs match a single full run regardless of batching or interruptions."""

import re

import pytest

from forecourt.expected import expected_sql
from forecourt.feed.city_totals import StoredCityReport
from forecourt.feed.drop_box import FileLoader
from forecourt.feed.history import daily_stock_by_band, price_history
from forecourt.feed.model_totals import ModelTotals
from forecourt.feed.stock import CRAWL, StockTable
from tests import awkward
from tests.builders import (
    HEADER,
    make_csv_line,
    make_event,
    make_file_row,
    make_df,
    make_listing,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import Stopped, stop_at_write

EXPECTED_SQL = expected_sql()


@pytest.fixture(scope="module")
def crawl(spark):
    return make_df(spark, "listings", awkward.listings())


@pytest.fixture(scope="module")
def pieces(spark):
    """Split the feed into three batches, each with events from the full time range."""
    return [
        make_df(spark, "listing_feed", awkward.listing_feed()[n::3]) for n in range(3)
    ]


def test_stock_merge_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, awkward_dir, crawl, pieces
):
    for batch_df in (pieces[2], pieces[0], pieces[1], pieces[2]):
        stock = StockTable(spark, str(tmp_path))
        stock.load_crawl(crawl)
        stock.merge(batch_df)
    assert_matches_sql(stock.current(), EXPECTED_SQL["upsert_listings"], awkward_dir)
    assert stock.table.changes(stock.table.batches[-1]).isEmpty()


def test_model_totals_apply_each_batch_exactly_once(
    spark, tmp_path, awkward_dir, crawl
):
    feed_df = make_df(spark, "listing_feed", awkward.listing_feed())
    path = str(tmp_path / "totals")
    with stop_at_write("totals", written=True), pytest.raises(Stopped):
        ModelTotals(spark, path).add_feed(feed_df)
    for _ in range(2):
        totals = ModelTotals(spark, path)
        totals.add_feed(feed_df)
        totals.add(crawl, CRAWL)
    assert_matches_sql(totals.report(), EXPECTED_SQL["merge_model_stats"], awkward_dir)


@pytest.mark.parametrize("table", ["events", "totals"])
def test_model_totals_complete_partially_loaded_month(
    spark, tmp_path, awkward_dir, crawl, table
):
    def ingest(events):
        totals = ModelTotals(spark, str(tmp_path / "totals"))
        totals.add(crawl, CRAWL)
        totals.add_feed(make_df(spark, "listing_feed", events))
        return totals

    events = awkward.listing_feed()
    ingest([row for row in events if row["published_at"].day < 15])
    with stop_at_write(table, written=True), pytest.raises(Stopped):
        ingest(events)
    assert_matches_sql(
        ingest(events).report(), EXPECTED_SQL["merge_model_stats"], awkward_dir
    )


def test_removed_price_outlier_does_not_affect_later_daily_averages(spark):
    events = [make_event(1, 2, "add", 0, price=1e22), make_event(2, 2, "remove", 24)]
    daily_df = daily_stock_by_band(
        make_df(spark, "listings", [make_listing(price=60000.0)]),
        make_df(spark, "listing_feed", events),
    )
    in_stock_df = daily_df.filter("num_auto > 0").select("num_auto", "avg_price")
    assert_rows_equal(in_stock_df, [(2, 5e21), (1, 60000.0)])


def test_single_event_reads_only_one_stock_bucket(spark, tmp_path, crawl):
    stock = StockTable(spark, str(tmp_path))
    stock.load_crawl(crawl)
    stock.merge(make_df(spark, "listing_feed", [make_event(1, 5, "remove", 0)]))
    scanned_dirs = {
        path.split("/")[-2] for path in stock.movements("merge-1").inputFiles()
    }
    assert (
        len({name for name in scanned_dirs if re.fullmatch(r"key_bucket=\d+", name)})
        == 1
    )


def test_city_report_recovers_from_interrupted_refreshes(
    spark, tmp_path, awkward_dir, crawl, pieces
):
    def open_report():
        return StoredCityReport(spark, str(tmp_path))

    open_report().load_crawl(crawl)
    for batch_df, table in zip(pieces, ["stock", "tallies"], strict=False):
        with stop_at_write(table, written=True), pytest.raises(Stopped):
            open_report().refresh(batch_df)
        open_report().refresh(pieces[2])
    assert_matches_sql(
        open_report().read(), EXPECTED_SQL["refresh_city_band_report"], awkward_dir
    )


def test_refresh_rewrites_only_affected_groups(spark, tmp_path):
    rows = [
        make_listing(listing_id=1, city="Quiet"),
        make_listing(listing_id=2, city="Emptied"),
        make_listing(listing_id=3, city="Busy", description="rust rust rust"),
        make_listing(listing_id=4, city="Busy", description="one two three"),
    ]
    events = [
        make_event(1, 2, "change", 1, city="Moved", price=60000.0),
        make_event(2, 3, "remove", 1),
    ]
    city_report = StoredCityReport(spark, str(tmp_path))
    city_report.load_crawl(make_df(spark, "listings", rows))
    city_report.refresh(make_df(spark, "listing_feed", events))

    assert_rows_equal(
        city_report.read().select("city", "band", "num_auto", "top3_terms"),
        [
            ("Quiet", "bassa", 1, "car clean"),
            ("Moved", "alta", 1, "car clean"),
            ("Busy", "bassa", 1, "one three two"),
        ],
    )
    rewritten_df = city_report.report.changes(city_report.report.batches[-1])
    assert {row.city for row in rewritten_df.collect()} == {"Emptied", "Moved", "Busy"}


def test_files_load_exactly_once_across_reruns_and_interruptions(
    spark, tmp_path, awkward_dir
):
    def load_files(max_files):
        loader = FileLoader(spark, str(tmp_path))
        loader.load(
            make_df(spark, "listing_files", awkward.listing_files()[:max_files])
        )
        return loader

    initial_count = load_files(2).records().count()
    with stop_at_write("ledger", written=False), pytest.raises(Stopped):
        load_files(3)
    assert FileLoader(spark, str(tmp_path)).records().count() == initial_count

    for max_files in (6, None, None):
        loader = load_files(max_files)
    assert_matches_sql(
        loader.ledger(), EXPECTED_SQL["load_new_files_once"], awkward_dir
    )
    assert_rows_equal(
        loader.records().groupBy("file_id").count(),
        loader.ledger()
        .filter("records_loaded > 0")
        .select("file_id", "records_loaded"),
    )


def test_loader_uses_per_file_escape_character(spark, tmp_path):
    record = make_csv_line(description="TEXT")
    files = [
        make_file_row(
            1, f"{HEADER}\r\n" + record.replace("TEXT", '"18"" rims,\nC:\\"')
        ),
        make_file_row(
            2,
            f"{HEADER}\n" + record.replace("TEXT", '"18\\" rims,\nC:\\\\"'),
            escape="\\",
        ),
    ]
    loader = FileLoader(spark, str(tmp_path))
    loader.load(make_df(spark, "listing_files", files))
    assert_rows_equal(
        loader.records().select("file_id", "description", "year"),
        [(1, '18" rims,\nC:\\', "2020"), (2, '18" rims,\nC:\\', "2020")],
    )


def test_price_periods_end_on_removal_or_price_change(spark):
    steps = ["remove", 100.0, 100.0, None, 90.0, "remove", "remove", 90.0]
    events = [
        (
            make_event(n, 1, "remove", n)
            if step == "remove"
            else make_event(n, 1, "change", n, price=step)
        )
        for n, step in enumerate(steps)
    ]
    event_times = [row["event_time"] for row in events]
    assert_rows_equal(
        price_history(make_df(spark, "listing_feed", events[::-1] + events)),
        [
            (1, 1, 100.0, event_times[1], event_times[4], "repriced"),
            (1, 2, 90.0, event_times[4], event_times[5], "removed"),
            (1, 3, 90.0, event_times[7], None, None),
        ],
    )
