"""Exact order statistics that never hold or sort a whole group in one task.

Spark's `percentile` keeps all of a group's distinct values in memory. Here a per-group histogram
locates the bucket containing a target rank, and only that bucket's distinct values are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.logic import any_of
from forecourt.operators.joins import join_null_safe

GROUP_ROWS = "group_rows"


def narrow_band(value: Column) -> Column:
    """Assign finite, positive values to logarithmic buckets, each 0.4% wide."""
    return F.floor(F.log(value) * 256)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, Column],
    bucket_func: Callable[[Column], Column] = narrow_band,
) -> DataFrame:
    """Return each group's row count in `GROUP_ROWS` and the value of `column` at each named rank.

    Ranks are 1-based expressions over `GROUP_ROWS`. `bucket_func` must be order-preserving, and
    the values must not be null.
    """
    counts = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    counts = counts.withColumn("_bucket", bucket_func(F.col(column)))
    bucket_keys = [*keys, "_bucket"]

    group_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*bucket_keys).agg(F.sum("_rows").alias("_size"))
    histogram = histogram.withColumns(
        {
            GROUP_ROWS: F.sum("_size").over(group_window),
            "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
            - F.col("_size"),
        }
    )
    target_buckets = histogram.filter(
        any_of(
            (rank - F.col("_below")).between(1, F.col("_size"))
            for rank in ranks.values()
        )
    )

    last_rank = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy(*bucket_keys).orderBy(column)
    )
    ranked = join_null_safe(counts, target_buckets, bucket_keys).withColumn(
        "_last_rank", last_rank
    )
    return ranked.groupBy(*keys, GROUP_ROWS).agg(
        *(
            F.min(F.when(F.col("_last_rank") >= rank, F.col(column))).alias(name)
            for name, rank in ranks.items()
        )
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return each group's lower median, the value at rank ceil(n/2), of a finite, positive column."""
    return values_at_ranks(
        df, keys, column, {output_col: F.ceil(F.col(GROUP_ROWS) / 2)}
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of a finite, positive column, using linear interpolation."""
    positions = {name: (F.col(GROUP_ROWS) - 1) * q for name, q in probabilities.items()}
    ranks = {}
    for name, position in positions.items():
        ranks[f"{name}_below"] = F.floor(position) + 1
        ranks[f"{name}_above"] = F.ceil(position) + 1

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return lower + (upper - lower) * (positions[name] - F.floor(positions[name]))

    bounds = values_at_ranks(df, keys, column, ranks)
    return bounds.select(
        *keys, GROUP_ROWS, *(interpolate(n).alias(n) for n in probabilities)
    )
