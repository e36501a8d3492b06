"""Test CSV recovery against a sequential parser, and warehouse builds. Malformed input is synthetic."""

import csv
import io
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt import clean_listings
from forecourt.plans import warehouse
from forecourt.quality import recovery
from forecourt.schema import HEADER_PREFIX, LISTING_COLUMNS
from forecourt.sources.tables import read_table
from tests import awkward
from tests.builders import make_df, make_line_rows, make_listing
from tests.comparison import assert_rows_equal
from tests.stops import Stopped, stop_at_write


def parse_records_sequentially(lines, dialect):
    """Parse lines in order, yielding each record's start index, line count and fields."""
    quoted_char_pattern, escape_pattern = {
        "doubled": ('[^"]|""', '"(")'),
        "backslash": (r'[^"\\]|\\["\\]', r"\\(.)"),
    }[dialect]
    field_pattern = f'"(?:{quoted_char_pattern})*"|[^",\\n]*'
    start = 0
    while start < len(lines):
        match = re.match(
            rf"(?:{field_pattern})(?:,(?:{field_pattern}))*(?=\n|\Z)",
            "\n".join(lines[start:]),
        )
        fields = re.findall(f",({field_pattern})", f",{match[0]}") if match else []
        line_count = match[0].count("\n") + 1 if len(fields) >= 66 else 1
        if len(fields) >= 66:
            values = (
                re.sub(escape_pattern, r"\1", f[1:-1]) if f[:1] == '"' else f
                for f in fields[:66]
            )
            yield start, line_count, [value or None for value in values]
        start += line_count


def assert_recovers_records(lines_df, folder):
    rows_by_file = defaultdict(list)
    expected_records = []
    expected_quarantine = []
    for row in lines_df.orderBy("line_no", "line_id").collect():
        rows_by_file[row.file_name].append(row)
    for file_name, rows in rows_by_file.items():
        lines = [row.line for row in rows]
        records_by_dialect = {
            name: list(parse_records_sequentially(lines, name))
            for name in recovery.DIALECTS
        }
        dialect, parsed_records = max(
            records_by_dialect.items(), key=lambda item: len(item[1])
        )
        data_records = (
            record
            for record in parsed_records
            if not lines[record[0]].startswith(HEADER_PREFIX)
        )
        expected_records += [
            (rows[n].line_id, file_name, dialect, count, *fields)
            for n, count, fields in data_records
        ]
        consumed_indices = {
            n + offset for n, count, _ in parsed_records for offset in range(count)
        }
        expected_quarantine += [
            tuple(row)
            for n, row in enumerate(rows)
            if n not in consumed_indices and row.line
        ]

    recovered_df = recovery.recover_broken_records(lines_df, str(folder))
    assert_rows_equal(recovered_df, expected_records)
    assert_rows_equal(
        lines_df.sparkSession.read.parquet(str(folder / recovery.QUARANTINE_TABLE)),
        expected_quarantine,
    )
    return recovered_df


def test_recovers_sample_records_for_cleaning(spark, sample_dir, tmp_path):
    recovered_df = assert_recovers_records(
        read_table(spark, sample_dir, "listing_lines"), tmp_path
    )
    assert not clean_listings(recovered_df).filter("num_lines > 1").isEmpty()


def test_overlapping_record_candidates_are_resolved_in_line_order(
    spark, tmp_path, any_size
):
    commas, rng = "," * 33, random.Random(0)
    fragments = [f'{commas}"{commas}'] * 6 + [
        commas * 2,
        f'{commas}"a',
        f'b"{commas}',
        '""',
        "",
        'x"y',
        '"',
    ]
    fragments += [
        f'{commas}"\\""{commas}',
        f'"{commas}"{commas}',
        "\\",
        f'{commas}"\\\\',
    ]
    rows = awkward.listing_lines()
    for n in range(1, 40):
        lines = rng.choices(fragments, k=n)
        rows += make_line_rows(*lines, file_name=f"{n}.csv", first_id=100_000 * n)
    assert_recovers_records(make_df(spark, "listing_lines", rows[::-1]), tmp_path)


def test_warehouse_preserves_all_rows_and_values(spark, tmp_path):
    rows = [
        *awkward.listings(),
        make_listing(sp_id="7", city=None),
        make_listing(sp_name="7", city=None),
    ]
    builds = []
    for input_rows in (rows, rows[::-1]):
        builds.append(warehouse.Warehouse(spark, str(tmp_path)))
        builds[-1].build(listings_df := make_df(spark, "listings", input_rows))

    assert_rows_equal(builds[1].listings().select(*LISTING_COLUMNS), listings_df)
    assert len(builds[1].table(warehouse.FACTS).columns) == 55 + 2
    for name, columns in warehouse.DIMENSIONS.items():
        assert (
            builds[1].table(name).count()
            == listings_df.select(*columns).distinct().count()
        )
        assert_rows_equal(builds[0].table(name), builds[1].table(name))


def test_interrupted_build_preserves_previous_warehouse(spark, tmp_path):
    def build(city):
        warehouse.Warehouse(spark, str(tmp_path)).build(
            make_df(spark, "listings", [{"city": city}])
        )

    def read_cities():
        return warehouse.Warehouse(spark, str(tmp_path)).listings().select("city")

    build("Old")
    with stop_at_write("builds", written=False), pytest.raises(Stopped):
        build("Stopped")
    assert_rows_equal(read_cities(), [("Old",)])
    build("New")
    assert_rows_equal(read_cities(), [("New",)])


def test_surrogate_keys_are_rehashed_on_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warehouse, "_key", lambda columns, seed: F.xxhash64(*columns) * seed
    )
    listing_warehouse = warehouse.Warehouse(spark, str(tmp_path))
    listing_warehouse.build(
        make_df(spark, "listings", [make_listing(city="A"), make_listing(city="B")])
    )
    assert_rows_equal(listing_warehouse.listings().select("city"), [("A",), ("B",)])
