"""Detect hot keys and mitigate data skew with salting.

Key sizes are estimated from a sample of key hashes. The estimates only affect how rows are
distributed across tasks, never the results.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

SAMPLE_FRACTION = 0.01

# A key is hot if it exceeds both a quarter of a task's rows and an absolute minimum size.
SALTS_PER_TASK = 4
MIN_HOT_ROWS = 20_000
MAX_HOT_KEYS = 100_000

# When weighting by a text column, this many bytes count as one additional row.
BYTES_PER_ROW = 200

# Target maximum rows per task, even if that takes more tasks than `spark.sql.shuffle.partitions`.
MAX_TASK_ROWS = 1_000_000

_HASHABLE_TYPES = (BinaryType, DateType, NumericType, StringType, TimestampType)


class SkewEstimate(NamedTuple):
    """The recommended partition count (`tasks`) and salt count per hot key hash (`pieces`)."""

    tasks: int
    pieces: dict[int, int]


def estimate_skew(
    rows: DataFrame, keys: Sequence[str], text: str | None = None
) -> SkewEstimate:
    """Estimate key skew from a sample, optionally weighted by the byte length of column `text`."""
    spark = rows.sparkSession
    weight = (
        F.lit(1)
        if text is None
        else 1 + F.zeroifnull(F.octet_length(text)) / BYTES_PER_ROW
    )
    weighted_df = rows.select(F.xxhash64(*keys).alias("hash"), weight.alias("weight"))
    sample_df = weighted_df.sample(SAMPLE_FRACTION, seed=0)
    sizes_df = sample_df.rollup("hash").agg(
        (F.sum("weight") / SAMPLE_FRACTION).alias("size")
    )
    large_keys_df = sizes_df.filter(F.col("size") > MIN_HOT_ROWS).orderBy(
        F.desc("size")
    )
    key_sizes = dict(large_keys_df.take(MAX_HOT_KEYS + 1))
    total_size = key_sizes.pop(None, 0)

    num_cores = spark.sparkContext.defaultParallelism
    default_partitions = max(
        num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    task_waves = max(
        1, math.ceil(total_size / (num_cores * SALTS_PER_TASK * MIN_HOT_ROWS))
    )
    num_partitions = max(
        min(default_partitions, task_waves * num_cores),
        math.ceil(total_size / MAX_TASK_ROWS),
    )
    rows_per_salt = max(MIN_HOT_ROWS, total_size / (SALTS_PER_TASK * num_partitions))
    salt_counts = {
        key: math.ceil(size / rows_per_salt) for key, size in key_sizes.items()
    }
    return SkewEstimate(
        num_partitions, {key: count for key, count in salt_counts.items() if count > 1}
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_salt_count(
    rows: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int], name: str
) -> DataFrame:
    """Add column `name` with the salt count for each row's key, or 1 if the key is not hot."""
    hash_col = temp_column_name("hash")
    values_sql = ", ".join(f"({key}L, {count}L)" for key, count in salt_counts.items())
    hot_keys_df = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql}").toDF(hash_col, name)
    )
    joined_df = rows.join(
        hot_keys_df, F.xxhash64(*keys) == F.col(hash_col), "left"
    ).drop(hash_col)
    return joined_df.withColumn(name, F.coalesce(name, F.lit(1)))


def salt_column(
    rows: DataFrame, count: Column, max_columns: int | None = None
) -> Column:
    """Build a salt in the range [0, `count`) by hashing up to `max_columns` columns of `rows`.

    Long columns are preferred because they are compact and often IDs. String and binary columns
    have the lowest priority.
    """
    type_priority = {"long": 0, "string": 2, "binary": 2}
    hashable_fields = [
        field for field in rows.schema if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    selected_fields = sorted(
        hashable_fields, key=lambda f: type_priority.get(f.dataType.typeName(), 1)
    )[:max_columns]
    col_names = (field.name for field in hashable_fields if field in selected_fields)
    hash_inputs = (F.col(f"`{name.replace('`', '``')}`") for name in col_names)
    # The partition ID spreads duplicate rows and, unlike a random value, is stable across retries.
    salt = F.pmod(F.xxhash64(*hash_inputs, F.spark_partition_id()), count)
    return F.when(count > 1, salt).otherwise(0)


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], text: str | None = "description"
) -> DataFrame:
    """Repartition by `keys`, salting hot keys across multiple partitions.

    A downstream aggregation on these keys can then combine nearly all rows map-side. If there are
    no hot keys, Spark skips that aggregation's shuffle entirely. Partition and key sizes are
    weighted by the byte length of column `text`.
    """
    num_partitions, salt_counts = estimate_skew(rows, keys, text)
    if not salt_counts:
        return rows.repartition(num_partitions, *keys)
    salt_count_col = temp_column_name("pieces")
    partition_id = (
        F.pmod(F.xxhash64(*keys), F.lit(num_partitions))
        + salt_column(rows, F.col(salt_count_col))
    ) % num_partitions
    with_counts_df = with_salt_count(rows, keys, salt_counts, salt_count_col)
    return with_counts_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).drop(salt_count_col)


def aggregate_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    text: str | None = "description",
) -> DataFrame:
    """Apply `aggregate_fn` to hot and non-hot keys separately and union the results.

    Intended for aggregations that group by `keys` plus other columns and return many rows per key.
    Non-hot keys are repartitioned by `keys`, so their results need no further shuffle. Hot keys are
    distributed by the aggregation's full grouping key, so only they incur that shuffle cost.
    """
    num_partitions, salt_counts = estimate_skew(rows, keys, text)
    if not salt_counts:
        return aggregate_fn(rows.repartition(num_partitions, *keys))
    is_hot = F.xxhash64(*keys).isin(list(salt_counts))
    non_hot_df = aggregate_fn(rows.filter(~is_hot).repartition(num_partitions, *keys))
    return non_hot_df.unionByName(aggregate_fn(rows.filter(is_hot)))
