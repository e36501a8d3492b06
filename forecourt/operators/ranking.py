"""Top-k rows per group.

Spark applies the per-group limit inside each task, before the shuffle, so these operators scale
even when one group has most of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, with a 1-based rank in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def collect_ranked(
    rank_col: str, value_col: str, where: Column | None = None
) -> Column:
    """Aggregate values into an array in rank order, for groups limited by `top_per_group`."""
    entry = F.struct(rank_col, value_col)
    if where is not None:
        entry = F.when(where, entry)
    return F.sort_array(F.collect_list(entry)).getField(value_col)
