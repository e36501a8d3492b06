"""Test that streaming jobs match batch results across micro-batches and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.expected import expected_sql
from forecourt.schema import LISTING_COLUMNS
from forecourt.sources.files import stream_lines
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming import listings, reports, timelines
from tests import awkward
from tests.builders import HEADER, make_csv_line, append_to_table, make_event
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql
from tests.stops import stop_at_write

EXPECTED_SQL = expected_sql()

UPDATING_JOBS = {
    "stream_model_stats": reports.RunningModelStats,
    "stream_city_band_report": reports.RunningCityReport,
    "stream_daily_activity": reports.DailyActivity,
    "stream_weekly_make_prices": reports.WeeklyMakePrices,
    "stream_current_listings": listings.CurrentListings,
    "stream_price_drops": timelines.PriceDrops,
    "stream_time_to_removal": timelines.TimeToRemoval,
}


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends rows, restarts a job from its checkpoint and returns it caught up."""

    def append_and_run(job_factory, rows, table_name="listing_feed"):
        append_to_table(tmp_path, table_name, rows)
        job = job_factory(spark, str(tmp_path / "job"))
        job.catch_up(stream_table(spark, str(tmp_path), table_name))
        return job

    return append_and_run


def delete_batch_commit(tmp_path, batch_id):
    """Simulate a crash after a batch is written but before it is recorded in the commit log."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (tmp_path / "job" / "progress" / "commits" / file_name).unlink()


def test_cleaned_lines_are_appended_exactly_once(feed, tmp_path, awkward_dir):
    lines = awkward.listing_lines()
    feed(listings.CleanListings, lines[::2], "listing_lines")
    delete_batch_commit(tmp_path, 0)
    result_df = feed(listings.CleanListings, lines[1::2], "listing_lines").result()

    expected = run_sql(EXPECTED_SQL["stream_clean_listings"], awkward_dir)
    assert_rows_equal(result_df.select(*expected.column_names), expected)
    assert set(LISTING_COLUMNS) < set(result_df.columns)


def test_csv_files_are_cleaned_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_name in ("a.csv", "b.csv"):
        (input_dir / file_name).write_text(
            f"{HEADER}\n{make_csv_line()}\n{make_csv_line(price='call')}\n"
        )
        job = listings.CleanListings(spark, str(tmp_path / "job"))
        result_df = job.catch_up(stream_lines(spark, str(input_dir)))
    assert_rows_equal(
        result_df.select("file_name", "price"), [("a.csv", 15000.0), ("b.csv", 15000.0)]
    )


def test_alerts_are_appended_exactly_once(spark, feed, tmp_path, awkward_dir):
    job_factory = partial(
        listings.DealAlerts, listings=read_table(spark, awkward_dir, "listings")
    )
    events = awkward.listing_feed()
    feed(job_factory, events[::2])
    delete_batch_commit(tmp_path, 0)
    assert_matches_sql(
        feed(job_factory, events).result(),
        EXPECTED_SQL["stream_deal_alerts"],
        awkward_dir,
    )


def test_late_events_are_quarantined_exactly_once(feed):
    late_event = make_event(1, 1, "add", 0, delay=48.01)
    on_time_event = make_event(2, 1, "add", 0, delay=48)
    with stop_at_write("late", written=True), pytest.raises(StreamingQueryException):
        feed(reports.DailyActivity, [late_event, on_time_event, late_event])
    job = feed(reports.DailyActivity, [late_event])
    assert_rows_equal(
        job.late_events().select("event_id", "description"), [(1, "clean car")]
    )


def test_late_events_insert_update_and_retract_price_drops(feed):
    def apply_price_changes(*prices_by_hour):
        events = [
            make_event(hour, 1, "change", hour, price=price)
            for hour, price in prices_by_hour
        ]
        return (
            feed(timelines.PriceDrops, events)
            .result()
            .select("event_id", "previous_price")
        )

    assert_rows_equal(apply_price_changes((1, 100.0), (9, 95.0)), [(9, 100.0)])
    assert_rows_equal(apply_price_changes((3, 120.0)), [(9, 120.0)])
    assert_rows_equal(apply_price_changes((5, 96.0)), [(5, 120.0)])


def test_top_words_use_cumulative_counts_across_batches(feed):
    feed(
        reports.RunningCityReport,
        [make_event(1, 1, "add", 0, description="a a b b c c slow")],
    )
    job = feed(
        reports.RunningCityReport, [make_event(2, 2, "add", 1, description="slow slow")]
    )
    assert_rows_equal(job.result(), [("Northam", 2020, "bassa", 2, 10.0, "slow a b")])


def test_running_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    append_to_table(tmp_path, "listing_feed", [make_event(2, 1, "remove", 5)])
    job = listings.CurrentListings(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "listing_feed"), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_to_table(
            tmp_path,
            "listing_feed",
            [make_event(1, 1, "add", 0), make_event(3, 2, "add", 0)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("listing_id", "is_active"), [(1, False), (2, True)]
    )
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
