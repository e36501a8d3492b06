"""Spans of a text, from `start` up to but not including `end`, in built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, merge the rows of `start` and `end` that overlap or touch. A key is one text."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.select(
        *keys, "start", "end", (F.col("start") > reached).alias("after_gap")
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("gaps", F.count_if("after_gap").over(so_far))
    bounds = (F.min("start").alias("start"), F.max("end").alias("end"))
    return numbered.groupBy(*keys, "gaps").agg(*bounds).drop("gaps")


def collect_spans(spans: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Per key, its merged spans in order, as the array `name`."""
    listed = F.sort_array(F.collect_list(F.struct("start", "end"))).cast(SPANS)
    return merge_spans(spans, keys).groupBy(*keys).agg(listed.alias(name))


def spans_or_empty(name: str) -> Column:
    """The array `name`, which is empty where a join found none."""
    return F.coalesce(name, F.array())


def total_length(spans: Column) -> Column:
    """How much merged spans cover."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]
    )


def parts_outside_spans(text: Column, spans: Column) -> Column:
    """What is left of a string or binary value before, between and after merged spans."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    return F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
