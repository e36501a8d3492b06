"""Test file I/O, catalog tables, shared scratch storage and tables persisted across runs."""

import csv
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from forecourt.operators.lines import drop_short_records, parse_listing_records
from forecourt.sources import catalog, files, folders, scratch
from forecourt.sources.batches import BatchLog, KeyedTable
from tests.builders import (
    HEADER,
    make_csv_line,
    make_df,
    make_listing,
    read_output_lines,
)
from tests.comparison import assert_rows_equal

# Synthetic descriptions covering CSV quoting, escaping, whitespace and encoding edge cases.
EDGE_CASE_TEXTS = [
    '18", nice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\\",
    '\\"',
    " padded\t",
    '"',
    "#1 车 🚗",
]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_listings_csv_round_trip(spark, tmp_path, escape):
    rows = [make_listing(vin=text, description=text) for text in EDGE_CASE_TEXTS]
    rows += [
        make_listing(price=price, is_new=True)
        for price in (float("nan"), float("inf"), 1e7)
    ]
    listings_df = make_df(spark, "listings", [*rows, {}])

    files.write_csv(listings_df, str(tmp_path), escape=escape)
    assert_rows_equal(
        files.scan_listings(spark, str(tmp_path), escape=escape), listings_df
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path, multi_line):
    (tmp_path / "whole.csv").write_text(f"{HEADER}\n{make_csv_line(city='Whole')}\n")
    (tmp_path / "narrow one.csv").write_text(
        '\ufeffPRICE,"City",colour\r\n5,"Narrow, 1",red\r\n'
    )
    (tmp_path / "no_price.csv").write_text("\nyear,city\n2001,Late\n2002\n")
    (tmp_path / "empty.csv").write_text("")

    raw_df = files.scan_raw_listings(
        spark, str(tmp_path), ["city"], multi_line=multi_line
    )
    expected = [
        ("Whole", "15000.0", "2020"),
        ("Narrow, 1", "5", None),
        ("Late", None, "2001"),
    ]
    assert_rows_equal(
        raw_df.select("city", "price", "year"), [*expected, (None, None, "2002")]
    )
    with pytest.raises(files.HeaderError, match="no_price.csv lacks price"):
        files.scan_raw_listings(spark, str(tmp_path), ["city", "price"])


def test_write_csv_adds_header_per_part_and_overwrites_output(spark, tmp_path):
    files.write_csv(spark.range(100, numPartitions=5), str(tmp_path))
    files.write_csv(spark.range(2, numPartitions=2), str(tmp_path))
    assert read_output_lines(tmp_path) == ["id", "0", "id", "1"]


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_csv_trims_whitespace_when_enabled(spark, tmp_path):
    files.write_csv(spark.sql("SELECT ' padded ' AS name"), str(tmp_path), trim=True)
    assert read_output_lines(tmp_path) == ["name", "padded"]


def test_schema_inference_falls_back_to_string_on_malformed_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text("year,price,mileage\n2019,1.5,1.5\n2020,call,\n")
    inferred_df = files.scan_csv_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("year", "int"),
        ("price", "string"),
        ("mileage", "double"),
    ]


def test_line_ingestion_skips_headers_blank_lines_and_non_csv_files(spark, tmp_path):
    short_line = make_csv_line(city="Short").rsplit(",", 1)[0]
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{make_csv_line(city='Ann, East')}\n\n{short_line}\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{HEADER}\r\n{make_csv_line(city='Long')},extra\r\n"
    )
    (tmp_path / "notes.txt").write_text(make_csv_line(city="Ignored"))
    lines_df = files.scan_lines(spark, str(tmp_path))

    complete_rows = [("a.csv", "Ann, East", "2020"), ("b.csv", "Long", "2020")]
    assert_rows_equal(
        parse_listing_records(lines_df, "city", "year"),
        [*complete_rows, ("a.csv", "Short", None)],
    )
    assert_rows_equal(
        parse_listing_records(drop_short_records(lines_df), "city", "year"),
        complete_rows,
    )


def test_write_lines_writes_null_as_empty_field(spark, tmp_path):
    df = spark.createDataFrame([("a,b", None, 1.5)], "name string, n int, price double")
    files.write_lines(df, str(tmp_path), "\t")
    assert read_output_lines(tmp_path) == ["a,b\t\t1.5"]


def test_write_report_writes_single_header_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, 0), *((f"Town, {n:03d}", n) for n in range(200))]
    report_df = session.createDataFrame(rows[::-1], "city string, n int")

    files.write_report(report_df, str(tmp_path), ["city"])
    assert len(list(tmp_path.glob("part-*"))) > 1
    expected = [["city", "n"], *([city or "", str(n)] for city, n in rows)]
    assert list(csv.reader(read_output_lines(tmp_path))) == expected


def test_publish_table_overwrites_existing_table(spark, tmp_path):
    for row_count in (5, 2):
        catalog.publish_table(spark.range(row_count), "published_twice", str(tmp_path))
        assert catalog.scan_table(spark, "published_twice").count() == row_count


def test_query_views_runs_statements_in_order(spark):
    sql = """
        -- it's a comment; not a statement
        CREATE OR REPLACE TEMPORARY VIEW tagged AS SELECT id, 'a;b' AS tag FROM numbers;
        SELECT tag, sum(id) FROM tagged /* ; */ GROUP BY tag;
        -- the end
    """
    assert_rows_equal(
        catalog.query_views(spark, sql, numbers=spark.range(4)), [("a;b", 6)]
    )
    with pytest.raises(ValueError):
        catalog.query_views(spark, " ; -- nothing")


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(
        master="yarn",
        applicationId="app",
        getCheckpointDir=lambda: None,
        setCheckpointDir=Mock(),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        **{scratch.CHECKPOINT_SETTING: "hdfs://cluster/shared"}
    )
    assert scratch.scratch_folder(session, "test").startswith("hdfs://cluster/shared/")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://cluster/shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_fake_cluster_session())


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:").lstrip("/")
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )


def test_stage_marks_only_new_directory_for_deletion_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "scratch_folder", lambda *_: str(tmp_path / "stage"))
    file_system, staging_path = folders.resolve_hadoop_path(
        spark, str(tmp_path / "stage")
    )
    scratch.stage(spark.range(3))
    assert file_system.cancelDeleteOnExit(staging_path)
    assert not file_system.cancelDeleteOnExit(staging_path.getParent())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        scratch.stage(spark.range(3))
    assert not file_system.cancelDeleteOnExit(staging_path)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def test_batch_log_append_is_idempotent(spark, tmp_path):
    for batch_id in ("first", "second", "first"):
        BatchLog(spark, str(tmp_path)).append(pairs(spark, (batch_id, 1)), batch_id)
    log = BatchLog(spark, str(tmp_path))
    assert log.batches == ["first", "second"]
    assert_rows_equal(log.read(), [("first", 1), ("second", 1)])
    with pytest.raises(ValueError):
        log.append(pairs(spark), "../elsewhere")


@pytest.mark.parametrize("max_changes", [2, 16])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, max_changes
):
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": None},
        {None: 3},
        {"b": 4},
        {"a": None},
        {},
    ]
    expected = {}
    for batch_index, batch in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_changes)
        table.upsert(
            pairs(spark, *batch.items()), f"b{batch_index}", F.col("value").isNull()
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(table.read(before="b2"), [("a", 2), (None, 1)])


def create_key_value_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("string(id) AS key", "int(id) AS value")


def test_lookup_and_compaction_skip_unaffected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2, buckets=8)
    table.replace(create_key_value_df(spark, 1000), "start")
    initial_files = set(table.read().inputFiles())
    matched_df = table.rows_for(pairs(spark, ("7", 0)))
    assert_rows_equal(matched_df, [("7", 7)])
    assert (len(initial_files), len(matched_df.inputFiles())) == (8 + 1, 1 + 1)
    assert_rows_equal(
        table.rows_for(create_key_value_df(spark, 500, 2000)),
        create_key_value_df(spark, 500, 1000),
    )

    for value in (1, 2):
        table.upsert(pairs(spark, ("7", value)), f"b{value}")
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"], buckets=3)
    assert len(initial_files & set(reopened_table.read().inputFiles())) == 7
    assert_rows_equal(
        reopened_table.rows_for(create_key_value_df(spark, 6, 9)),
        [("6", 6), ("7", 2), ("8", 8)],
    )


def test_keyed_table_spreads_hot_key_across_partitions(spark, tmp_path, as_if_huge):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, str(tmp_path), ["key"])
    table.replace(
        session.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id"), "start"
    )
    table.upsert(session.range(1, 3).selectExpr("id AS key", "id"), "next")
    sizes = table.read().groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 9000 and sizes.max() < 2500


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"])

    open_table().replace(pairs(spark, ("a", 1), ("a", 1), ("b", 1)), "start")
    updates_df = pairs(spark, ("a", 2), ("c", 2))
    failing_df = updates_df.withColumn(
        "value", F.expr("IF(key = 'a', value, raise_error('stop'))")
    )
    with pytest.raises(SparkRuntimeException):
        open_table().upsert(failing_df, "next")
    assert_rows_equal(open_table().read(), [("a", 1), ("a", 1), ("b", 1)])

    open_table().upsert(updates_df, "next")
    assert_rows_equal(open_table().read(), [("a", 2), ("b", 1), ("c", 2)])


def test_reading_table_without_batches_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path / "missing"), ["key"]).read()
