"""Test cleaning and both reports on 16 manually verified rows that distinguish the four presets."""

import dataclasses
import math

import pytest

from forecourt import city_band_report, clean_listings, model_stats
from forecourt.plans import city_report, model_report
from forecourt.plans.report_run import RowCounts
from tests.builders import make_df, make_raw_listing, read_output_lines
from tests.comparison import assert_rows_equal, collect_rows

FIELDS = (
    "make_name",
    "model_name",
    "price",
    "year",
    "city",
    "daysonmarket",
    "description",
)
CLEAN_ROWS = [
    ("Fenn", "Flick", "19999", "2018", "Ashby", "10", "Clean car, clean title"),
    ("Fenn", "Flick", "10000", "2018", "Ashby", "15", "A/C a car"),
    ("Fenn", "Flick", "20000", "2019", "Ashby", "30", "New 4-door"),
    (" fenn ", "flick", "50000", "2019", "Ashby", None, "door door"),
    ("Bora", "X5", "50001", "2019", "Ashby", "7", None),
    ("Bora", "X5", "60000", "2020", "Brook", "1", "Café café top"),
    ("Bora", "X5", "30000", "2020", None, "4", "no city"),
    ("Kite", "Rio", "15000", "2018", "Ashby", "12", "!!!"),
]
INVALID_FIELD_OVERRIDES = [
    {"price": None},
    {"price": "0"},
    {"price": "12abc"},
    {"make_name": None},
    {"model_name": ""},
    {"year": "n/a"},
    {"horsepower": "0"},
    {"engine_displacement": None},
]

ABSENT, ZEROS = (None, None, None), (0, 0.0, "")


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        dict(zip(FIELDS, row, strict=True)) for row in CLEAN_ROWS
    ] + INVALID_FIELD_OVERRIDES
    return make_df(spark, "raw_listings", [make_raw_listing(**row) for row in rows])


@pytest.fixture(scope="module")
def clean(raw):
    return clean_listings(raw)


def create_raw_listings_df(spark, column, *values):
    return make_df(
        spark, "raw_listings", [make_raw_listing(**{column: value}) for value in values]
    )


def test_cleaning_preserves_columns_and_is_idempotent(raw, clean):
    assert clean.columns == raw.columns
    assert clean.count() == len(CLEAN_ROWS)
    assert_rows_equal(clean_listings(clean), clean)


def test_cleaning_downcasts_prices_and_keeps_nan(spark):
    cleaned_df = clean_listings(
        create_raw_listings_df(spark, "price", "19999.9999", "NaN", "1e-60", "-1")
    )
    assert_rows_equal(cleaned_df.select("price"), [(20000.0,), (math.nan,)])


def test_cleaning_preserves_cent_precision(spark):
    report_df = model_stats(
        clean_listings(create_raw_listings_df(spark, "price", "19999.99"))
    )
    assert report_df.first()["min_price"] == 19999.99


@pytest.mark.parametrize(
    ("preset", "mean", "separator"),
    [("sql", 49999 / 3, ";"), ("hive", 16666.33, ","), ("core", 16666.33, "|")],
)
def test_model_report_groups_by_exact_names(clean, preset, mean, separator):
    assert collect_rows(model_stats(clean, preset)) == [
        (" fenn ", "flick", 1, 50000, 50000, 50000, "2019"),
        ("Bora", "X5", 3, 30000, 60000, 46667, f"2019{separator}2020"),
        ("Fenn", "Flick", 3, 10000, 20000, mean, f"2018{separator}2019"),
        ("Kite", "Rio", 1, 15000, 15000, 15000, "2018"),
    ]


def test_model_report_normalises_names_and_writes_sorted_lines(clean, tmp_path):
    model_report.run_model_report(clean, str(tmp_path), "mr")
    assert read_output_lines(tmp_path) == [
        "BORA::X5\t3\t30000.0\t60000.0\t46667.0\t2019|2020",
        "FENN::FLICK\t4\t10000.0\t50000.0\t24999.75\t2018|2019",
        "KITE::RIO\t1\t15000.0\t15000.0\t15000.0\t2018",
    ]


def test_malformed_price_with_leading_digit_is_counted_with_null_stats(spark):
    report_df = model_stats(
        create_raw_listings_df(spark, "price", "12abc", "-5", ".5", " 7"), "hive"
    )
    assert collect_rows(report_df) == [("Arden", "Comet", 1, None, None, None, "2020")]


@pytest.mark.parametrize(
    ("preset", "valid"), [("sql", 11), ("hive", 12), ("core", 13), ("mr", 11)]
)
def test_model_report_counts_input_and_valid_rows(raw, tmp_path, caplog, preset, valid):
    caplog.set_level("INFO", "forecourt")
    run = model_report.run_model_report(raw, str(tmp_path), preset)
    assert run.counts == RowCounts(input_rows=16, valid_rows=valid)
    assert f"total_vehicles: {valid}" in caplog.messages
    assert collect_rows(run.report) == collect_rows(model_stats(raw, preset))


EXPECTED_CITY_REPORTS = {
    "sql": [
        ("Ashby", 2018, 3, 37 / 3, "car, clean, a", *ABSENT, *ABSENT),
        ("Ashby", 2019, *ABSENT, 2, 30.0, "door, 4door, new", 1, 7.0, None),
        ("Brook", 2020, *ABSENT, *ABSENT, 1, 1.0, "caf, top"),
        (None, 2020, *ABSENT, 1, 4.0, None, *ABSENT),
    ],
    "hive": [
        ("Ashby", 2018, 3, 12.3, "car clean title", *ABSENT, *ABSENT),
        ("Ashby", 2019, *ABSENT, 2, 30.0, "door new", 1, 7.0, ""),
        ("Brook", 2020, *ABSENT, *ABSENT, 1, 1.0, "caf top"),
    ],
    "core": [
        ("Ashby", 2018, 3, 12.33, "car  clean  a", *ABSENT, *ABSENT),
        ("Ashby", 2019, *ABSENT, 1, 30.0, "4door  new", *ABSENT),
        ("Brook", 2020, *ABSENT, *ABSENT, 1, 1.0, "café  top"),
        ("", 2020, *ABSENT, 1, 4.0, "city  no", *ABSENT),
    ],
    "mr": [
        ("Ashby", "2018", 3, 12.3, "a car clean", *ZEROS, *ZEROS),
        ("Ashby", "2019", *ZEROS, 1, 30.0, "4 door new", 1, 7.0, ""),
        ("Brook", "2020", *ZEROS, *ZEROS, 1, 1.0, "café top"),
    ],
}


@pytest.mark.parametrize("preset", EXPECTED_CITY_REPORTS)
def test_city_report(clean, preset):
    assert_rows_equal(city_band_report(clean, preset), EXPECTED_CITY_REPORTS[preset])


def test_city_report_writes_single_header_and_nulls_as_empty_fields(clean, tmp_path):
    for _ in range(2):
        run = city_report.run_city_report(clean, str(tmp_path), "core")
    assert (run.counts.valid_rows, run.counts.discarded_rows) == (7, 1)
    assert read_output_lines(tmp_path) == [
        ",".join(run.report.columns),
        ",2020,,,,1,4.0,city  no,,,",
        "Ashby,2018,3,12.33,car  clean  a,,,,,,",
        "Ashby,2019,,,,1,30.0,4door  new,,,",
        "Brook,2020,,,,,,,1,1.0,café  top",
    ]


def test_preset_supports_custom_band_limits_and_top_words(clean):
    preset = dataclasses.replace(
        city_report.PRESETS["sql"], band_limits=(0, 1e6), top_words=1
    )
    report_df = city_band_report(clean, preset).filter("city = 'Ashby' AND year = 2019")
    assert collect_rows(report_df) == [
        ("Ashby", 2019, *ABSENT, 3, 18.5, "door", *ABSENT)
    ]


def test_unknown_preset_error_lists_valid_presets(clean):
    with pytest.raises(ValueError, match="sql, hive, core, mr"):
        model_stats(clean, "other")


def test_rounded_means_do_not_depend_on_partitioning(sample_listings):
    reports = [
        collect_rows(model_stats(sample_listings.repartition(n), "core"))
        for n in (1, 7)
    ]
    assert_rows_equal(*reports, tolerance=0)
