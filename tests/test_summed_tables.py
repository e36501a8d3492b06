"""Test additive tables, which store totals as deltas, and the city report built on them."""

import pytest

from forecourt.feed.city_totals import StoredCityReport
from forecourt.operators import joins
from forecourt.sources.batches import KeyedTable, AdditiveTable
from tests.builders import make_event, make_df, make_listing
from tests.comparison import assert_rows_equal
from tests.traffic import shuffled


def totals(spark, *rows):
    return spark.createDataFrame(rows, "city string, term string, n long")


def test_deltas_are_summed_before_and_after_compaction(spark, tmp_path):
    def open_table():
        keys = ["city", "term"]
        return AdditiveTable(
            spark, str(tmp_path), keys, "n", bucket_by=["city"], max_changes=2
        )

    open_table().add(
        totals(spark, ("a", "x", 2), ("a", "y", 1), ("b", "x", 1), (None, "x", 1)),
        "one",
    )
    for _ in range(2):
        open_table().add(totals(spark, ("a", "x", -2), (None, "x", 3)), "two")
    assert_rows_equal(
        open_table().groups_changed_by("two"), [("a", "y", 1), (None, "x", 4)]
    )
    open_table().add(totals(spark, ("a", "x", 5), ("b", "x", -1)), "three")
    assert_rows_equal(
        open_table().read(), [("a", "x", 5), ("a", "y", 1), (None, "x", 4)]
    )


def test_additive_table_rejects_keyed_table_directory(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["city", "term"]).replace(
        totals(spark, ("a", "x", 1)), "one"
    )
    with pytest.raises(ValueError, match="new folder"):
        AdditiveTable(spark, str(tmp_path), ["city", "term"], "n")


def test_city_report_shuffles_word_counts_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    text = " ".join(f"w{n:04d}" for n in range(1000))
    rows = [
        make_listing(listing_id=n, city=f"Town {n}", description=text)
        for n in range(20)
    ]
    events = [
        make_event(n, 99 + n, "add", 1, city=f"Town {n}", description=text[6:])
        for n in range(20)
    ]
    stored_report = StoredCityReport(spark, str(tmp_path))
    with shuffled(spark) as shuffle_metrics:
        stored_report.load_crawl(make_df(spark, "listings", rows))
        stored_report.refresh(make_df(spark, "listing_feed", events))

    report_df = stored_report.read().select("num_auto", "top3_terms")
    assert_rows_equal(report_df, [(2, "w0001 w0002 w0003")] * 20)
    assert 0 < shuffle_metrics["rows"] < 1.2 * 40 * 1000
