"""Incremental ingestion of incoming CSV files, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import (
    parse_with_row_dialect,
    record_values,
    split_records,
)
from forecourt.operators.joins import lookup
from forecourt.operators.lines import with_raw_listing
from forecourt.sources.batches import BatchLog
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import materialize_with_count
from forecourt.sources.tables import write_table


class FileLoader:
    """Load files into a records table and track processed files in a ledger.

    A run writes its records first and commits by appending to the ledger. Records are visible only
    after that commit, so readers never see an interrupted run, and the next run overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._ledger = BatchLog(spark, join_path(folder, "ledger"))

    def ledger(self) -> DataFrame:
        """Return each file's status, loaded record count and first file with the same content."""
        return self._ledger.read().drop("digest")

    def records(self) -> DataFrame:
        """Read the loaded records: `file_id`, `record_no`, `field_count` and 66 string columns."""
        return self.spark.read.parquet(*map(self._records_path, self._ledger.batches))

    def load(self, files: DataFrame) -> None:
        """Ingest new files, given as rows of `file_id`, `file_name`, `escape_char`, `content`."""
        num_runs = len(self._ledger.batches)
        if num_runs:
            files = lookup(
                files, self._ledger.read().select("file_id"), ["file_id"], "left_anti"
            )
        digests = files.select(
            "file_id", "file_name", F.sha2("content", 256).alias("digest")
        )
        digests, num_new_files = materialize_with_count(digests)
        if num_runs and not num_new_files:
            return

        run_id = f"run-{num_runs}"
        entries = lookup(digests, self._first_files(digests), ["digest"])
        is_first = F.col("file_id") == F.col("first_file_id")
        files_to_load = lookup(
            files, entries.filter(is_first).select("file_id"), ["file_id"], "left_semi"
        )
        records = write_table(parse_files(files_to_load), self._records_path(run_id))

        entries_with_counts = entries.join(
            records.groupBy("file_id").count(), "file_id", "left"
        )
        ledger = entries_with_counts.select(
            "file_id",
            "file_name",
            F.when(is_first, "loaded").otherwise("duplicate").alias("status"),
            "first_file_id",
            F.coalesce("count", F.lit(0)).alias("records_loaded"),
            "digest",
        )
        self._ledger.append(ledger, run_id)

    def _first_files(self, digests: DataFrame) -> DataFrame:
        """Map each incoming digest to its previously loaded file id, or else its lowest new one."""
        first_files = digests.groupBy("digest").agg(
            F.min("file_id").alias("first_file_id")
        )
        if not self._ledger.batches:
            return first_files
        loaded = (
            self._ledger.read()
            .filter(F.col("status") == "loaded")
            .select("digest", "file_id")
        )
        first_file_id = F.coalesce("file_id", "first_file_id").alias("first_file_id")
        return first_files.join(loaded, "digest", "left").select(
            "digest", first_file_id
        )

    def _records_path(self, run_id: str) -> str:
        return join_path(self.folder, "records", run_id)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into records using its own `escape_char`, skipping the header."""
    record_array = parse_with_row_dialect(split_records, F.col("content"))
    numbered = F.posexplode(record_array).alias("record_no", "record")
    records = files.select("file_id", "escape_char", numbered).filter(
        F.col("record_no") > 0
    )
    # One large file can skew the partitions, so rebalance before the expensive field parsing.
    rebalanced = records.hint("rebalance")
    parsed = with_raw_listing(
        rebalanced, parse_with_row_dialect(record_values, F.col("record"))
    )
    return parsed.drop("escape_char", "record")
