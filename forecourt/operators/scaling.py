"""Replicate and subset DataFrames for scalability testing."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import stage

# Number of low bits `monotonically_increasing_id` uses for the row offset within a partition.
_ROW_BITS = 33
_ROW_ID = "_row_id"

COPIES_PER_CHUNK = 10_000


def replicate(rows: DataFrame, times: int) -> DataFrame:
    """Repeat each row `times` times, using a single scan and no shuffle."""
    if times < 1:
        raise ValueError(f"times must be at least 1, not {times}")
    if times == 1:
        return rows
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop(
        "_copy"
    )


def expand_copies(rows: DataFrame, copies: str, number: str) -> DataFrame:
    """Repeat each row by the count in column `copies`, adding a 1-based index column `number`.

    The first chunk of copies is generated without a shuffle. Remaining chunks are repartitioned
    to avoid skew, since one row may expand into a large share of the output. Scans `rows` twice.
    """

    def explode_chunk_indices(start: Column) -> Column:
        return F.explode(
            F.sequence(start, F.least(start + COPIES_PER_CHUNK - 1, F.col(copies)))
        )

    first_chunk_df = rows.filter(F.col(copies) > 0).withColumn(
        number, explode_chunk_indices(F.lit(1))
    )
    chunk_starts = F.sequence(
        F.lit(COPIES_PER_CHUNK + 1), F.col(copies), F.lit(COPIES_PER_CHUNK)
    )
    extra_chunks_df = rows.filter(F.col(copies) > COPIES_PER_CHUNK).withColumn(
        "_start", F.explode(chunk_starts)
    )
    repartitioned_df = extra_chunks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return first_chunk_df.unionByName(
        repartitioned_df.withColumn(
            number, explode_chunk_indices(F.col("_start"))
        ).drop("_start")
    )


class NestedSubsets:
    """Exact-size subsets of a DataFrame, where each subset is contained in all larger ones.

    Avoids `limit`, which moves all selected rows through a single task. The input is staged once
    with a row ID, and each subset is an ID range filter that skips files using Parquet statistics.
    """

    def __init__(self, rows: DataFrame):
        self._numbered = stage(
            rows.withColumn(_ROW_ID, F.monotonically_increasing_id())
        )

    @cached_property
    def _partition_sizes(self) -> list[tuple[int, int]]:
        """Sorted (partition ID, row count) pairs, the only data collected to the driver."""
        return sorted(
            self._numbered.groupBy(F.shiftright(_ROW_ID, _ROW_BITS)).count().collect()
        )

    def take(self, n: int | None = None) -> DataFrame:
        """Return `n` arbitrary rows, or all rows if `n` is None or exceeds the row count."""
        end_id = None if n is None else _id_after(self._partition_sizes, n)
        rows = (
            self._numbered
            if end_id is None
            else self._numbered.filter(F.col(_ROW_ID) < end_id)
        )
        return rows.drop(_ROW_ID)


def _id_after(partition_sizes: Iterable[tuple[int, int]], n: int) -> int | None:
    """Return the ID of the row following the first `n` rows, or None if there is no such row."""
    if n < 0:
        raise ValueError(f"a subset cannot have {n} rows")
    for partition_id, row_count in partition_sizes:
        if n < row_count:
            return (partition_id << _ROW_BITS) + n
        n -= row_count
    return None
