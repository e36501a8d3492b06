"""Test batch job outputs and rerun behaviour."""

import csv
import math
from collections import Counter

import pytest

from forecourt import city_band_report, model_stats
from forecourt.cli import main
from forecourt.plans import full_run, ladder, model_report, publishing
from forecourt.plans.cleaning import cleaning_audit
from forecourt.plans.sampling import stratified_subset
from forecourt.quality import lines as line_checks
from forecourt.quality.duplicates import latest_listing_per_vehicle
from forecourt.quality.presets import reconcile_model_presets
from forecourt.schema import LISTING_COLUMNS
from forecourt.sources.catalog import scan_table
from tests import awkward
from tests.builders import (
    HEADER,
    make_csv_line,
    make_df,
    make_line_rows,
    make_listing,
    make_raw_listing,
    read_output_lines,
)
from tests.comparison import assert_rows_equal, collect_rows


def read_csv_records(folder):
    """Read the records from all CSV part files in a directory, using each file's own header."""
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_scaled_datasets_are_exact_subsets_and_multiples(spark, tmp_path):
    rows = [
        make_raw_listing(listing_id=n // 2, description="two\nlines") for n in range(40)
    ]
    raw_df = make_df(
        spark, "raw_listings", [*rows, make_raw_listing(listing_id=99, price="call")]
    )
    sizes = {
        "few": ladder.DatasetSize(rows=13),
        "all": ladder.DatasetSize(rows=50),
        "x3": ladder.DatasetSize(copies=3),
    }
    for _ in range(2):
        counts_df = ladder.write_scaled_datasets(raw_df, str(tmp_path), sizes)

    id_counts = {
        name: Counter(row["listing_id"] for row in read_csv_records(tmp_path / name))
        for name in sizes
    }
    assert id_counts["all"] == {str(n): 2 for n in range(20)}
    assert id_counts["x3"] == {str(n): 6 for n in range(20)}
    assert id_counts["few"].total() == 13 and id_counts["few"] <= id_counts["all"]
    header = list(read_csv_records(tmp_path / "few")[0])
    assert tuple(map(str.lower, header)) == LISTING_COLUMNS and {
        "isCab",
        "trimId",
    } < set(header)
    assert_rows_equal(counts_df, [("few", 13), ("all", 40), ("x3", 120)])


def test_scaled_datasets_support_trimming_and_backslash_escaping(spark, tmp_path):
    raw_df = make_df(
        spark, "raw_listings", [make_raw_listing(description=' 18" rims ')]
    )
    ladder.write_scaled_datasets(
        raw_df, str(tmp_path), {"all": ladder.DatasetSize()}, escape="\\", trim=True
    )
    assert ',"18\\" rims",' in read_output_lines(tmp_path / "all")[-1]


def test_restarted_full_run_matches_uninterrupted_run(spark, tmp_path):
    raw_df = make_df(spark, "raw_listings", awkward.raw_listings())
    outputs = ("cars_full", "cars_full_x5", full_run.MODEL_REPORT, full_run.CITY_REPORT)
    for name in outputs:
        (tmp_path / "restarted" / name).mkdir(parents=True)
        (tmp_path / "restarted" / name / "part-left-over.csv").write_text(
            f"{HEADER}\n{make_csv_line()}"
        )

    for folder in ("undisturbed", "restarted"):
        reports = full_run.run_all_jobs(raw_df, str(tmp_path / folder))
    for name in outputs:
        expected, actual = (
            read_csv_records(tmp_path / run / name)
            for run in ("undisturbed", "restarted")
        )
        assert expected and sorted(map(repr, expected)) == sorted(map(repr, actual))
    report_rows = read_csv_records(tmp_path / "restarted" / full_run.MODEL_REPORT)
    assert (
        sum(int(row["count"]) for row in report_rows)
        == reports.models.counts.valid_rows
    )


def test_report_with_missing_rows_fails_reconciliation(spark):
    report_df = model_stats(make_df(spark, "listings", [make_listing()] * 3))
    with pytest.raises(full_run.ReconciliationError, match="3 of 4"):
        full_run.check_total(report_df, valid_rows=4)


def test_reports_can_read_published_tables(spark, tmp_path):
    listings_df = make_df(
        spark,
        "listings",
        [make_listing(), make_listing(make_name=""), make_listing(price=0.0)],
    )
    for _ in range(2):
        publishing.publish_listing_tables(listings_df, str(tmp_path))
    assert_rows_equal(
        scan_table(spark, "used_cars_full"), listings_df.filter("price > 0")
    )
    report_df = city_band_report(scan_table(spark, "used_cars_fullx5"), "hive")
    assert collect_rows(report_df)[0][:5] == ("Northam", 2020, 10, 10.0, "car clean")


def test_invalid_lines_are_quarantined_with_first_failure_reason(spark, tmp_path):
    # Synthetic invalid lines, keyed by expected rejection reason.
    invalid_lines = {
        "short": "a,b,c",
        "bad_price": make_csv_line(price="NaN", year="n/a"),
        "bad_year": make_csv_line(year="2019.0", daysonmarket="new"),
        "bad_days": make_csv_line(daysonmarket=None, make_name=None),
        "blank_key": make_csv_line(model_name="\xa0"),
    }
    valid_row = make_listing(description='18" rims, nice', is_new=True)
    lines_df = make_df(
        spark,
        "listing_lines",
        make_line_rows(HEADER, "", make_csv_line(**valid_row), *invalid_lines.values()),
    )
    for _ in range(2):
        line_checks.load_lines_with_quarantine(lines_df, str(tmp_path))

    loaded_df = spark.read.parquet(str(tmp_path / line_checks.LISTINGS_TABLE))
    assert_rows_equal(
        loaded_df.drop("line_id"), make_df(spark, "listings", [valid_row])
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / line_checks.QUARANTINE_TABLE)),
        [
            (n, "export.csv", n + 1, line, reason)
            for n, (reason, line) in enumerate(invalid_lines.items(), start=3)
        ],
    )


def test_latest_listing_is_written_with_all_columns(spark, tmp_path):
    vin = "1" * 17
    latest = make_listing(
        vin=vin, listing_id=1, listed_date="2023-09-02", price=math.nan, bed="Long"
    )
    other_listings = [
        make_listing(vin=vin, listing_id=2, listed_date="2023-09-01"),
        make_listing(vin=vin, listing_id=3, listed_date="2023-09-31"),
        make_listing(vin="UNKNOWN", listing_id=4, listed_date="2023-09-03"),
    ]
    latest_listing_per_vehicle(
        make_df(spark, "listings", [latest, *other_listings]), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), make_df(spark, "listings", [latest])
    )


def test_stratified_subset_samples_ten_percent_of_each_stratum(spark, any_size):
    listings_df = make_df(spark, "listings", awkward.listings())
    sample_df = stratified_subset(listings_df)

    def get_band(price):
        price = math.nan if price is None else price
        return "bassa" if price < 20000 else "media" if price <= 50000 else "alta"

    stratum_sizes = Counter(
        (row.get("make_name"), get_band(row.get("price"))) for row in awkward.listings()
    )
    assert Counter(
        collect_rows(sample_df.select("make_name", "band", "stratum_rows"))
    ) == {
        (*stratum, size): math.ceil(size / 10)
        for stratum, size in stratum_sizes.items()
    }
    sampled_row_counts = Counter(
        map(repr, collect_rows(sample_df.select(*LISTING_COLUMNS)))
    )
    assert sampled_row_counts <= Counter(map(repr, collect_rows(listings_df)))


def test_stratified_subset_is_deterministic_and_unbiased_with_duplicates(spark):
    rows = [
        make_listing(listing_id=n, city="Early" if n < 2000 else "Late")
        for n in range(4000)
    ]
    rows += [make_listing(listing_id=-1, city="Copied")] * 2000

    def collect_sample(input_rows, **options):
        sample_df = stratified_subset(make_df(spark, "listings", input_rows), **options)
        return sorted(collect_rows(sample_df.select("listing_id", "city")))

    sample = collect_sample(rows)
    assert sample == collect_sample(rows[::-1])
    assert sample != collect_sample(rows, seed=1)
    city_counts = Counter(city for _, city in sample)
    assert len(city_counts) == 3 and all(
        160 < count < 240 for count in city_counts.values()
    )


@pytest.mark.parametrize("input_format", ["csv", "lines"])
def test_cli_writes_reports_from_csv_files(spark, tmp_path, input_format):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for price in (10000, 30000):
        (export_dir / f"{price}.csv").write_text(
            f"{HEADER}\n{make_csv_line(price=price)}\n"
        )

    def run_cli(command, *options):
        main(
            [
                command,
                str(export_dir),
                str(tmp_path / command),
                "--format",
                input_format,
                *options,
            ]
        )
        return tmp_path / command

    model_lines = read_output_lines(run_cli("model-report", "--preset", "core"))
    assert model_lines == ["Arden,Comet,2,10000.0,30000.0,20000.0,2020"]
    city_lines = read_output_lines(run_cli("city-report", "--preset", "mr"))
    assert city_lines[1:] == ["Northam,2020,1,10.0,car clean,1,10.0,car clean,0,0.0,"]
    full_run_dir = run_cli("run", "--dataset", "cars_full_x2")
    assert [
        row["count"] for row in read_csv_records(full_run_dir / full_run.MODEL_REPORT)
    ] == ["4"]


def test_model_report_matches_full_run_with_infinite_prices(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        f"{HEADER}\n{make_csv_line()}\n{make_csv_line(price=math.inf)}\n"
    )
    main(["model-report", str(export_path), str(tmp_path / "alone")])
    main(["run", str(export_path), str(tmp_path / "run"), "--dataset", "cars_full"])
    report_rows = read_csv_records(tmp_path / "alone")
    assert report_rows == read_csv_records(tmp_path / "run" / full_run.MODEL_REPORT)
    assert [(row["count"], row["max_price"]) for row in report_rows] == [
        ("2", "Infinity")
    ]


@pytest.mark.parametrize(
    ("command", "absent"),
    [
        ("ladder", "horsepower"),
        ("model-report", "model_name"),
        ("city-report", "description"),
    ],
)
def test_job_reports_missing_input_column(spark, tmp_path, command, absent):
    (tmp_path / "export.csv").write_text(
        HEADER.replace(absent, "other") + f"\n{make_csv_line()}\n"
    )
    with pytest.raises(SystemExit, match=f"export.csv lacks {absent}$"):
        main([command, str(tmp_path / "export.csv"), str(tmp_path / "output")])


def test_model_report_csv_round_trip(spark, tmp_path):
    listings_df = make_df(
        spark, "listings", [make_listing(make_name="", model_name='Comet, 18"')]
    )
    model_report.run_model_report(listings_df, str(tmp_path), "core")
    expected = ["", 'Comet, 18"', "1", "15000.0", "15000.0", "15000.0", "2020"]
    assert list(csv.reader(read_output_lines(tmp_path))) == [expected]


def test_audits_accept_arbitrarily_large_integers(spark):
    large_values = {"year": "9" * 11, "daysonmarket": "9" * 30}
    raw_df = make_df(spark, "raw_listings", [make_raw_listing(**large_values)])
    audit_df = line_checks.line_audit(
        make_df(spark, "listing_lines", make_line_rows(make_csv_line(**large_values)))
    )
    assert_rows_equal(audit_df.select("model_valid", "city_valid"), [(1, 1)])
    assert_rows_equal(cleaning_audit(raw_df).select("valid_rows", "bad_year"), [(1, 0)])
    assert_rows_equal(
        reconcile_model_presets(raw_df).select("discarded_rows"), [(0,)] * 4
    )


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "stock_aging" in capsys.readouterr().out
    main(["query", "stock_aging", sample_dir, "--output", str(tmp_path)])
    assert "value_over_90" in spark.read.parquet(str(tmp_path)).columns
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", sample_dir])
