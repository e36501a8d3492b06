"""Skew-tolerant lag, lead and running sums within groups of any size.

A window sorts each group in one task, which fails when a group holds a large part of the table.
Such a table is range-partitioned instead. Windows then run within each partition, and values are
carried across partition boundaries by a summary with at most one row per group and partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.joins import join_null_safe
from forecourt.operators.skew import SkewEstimate, estimate_skew
from forecourt.sources.scratch import materialize

_SLICE = "_slice"


def walk_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    sizes: SkewEstimate | None = None,
) -> DataFrame:
    """Add lag, lead and running-sum columns per group. Without keys, all rows form one group.

    The `order` columns sort ascending and must uniquely identify rows within a group. Each mapping
    goes from an output column name to its source expression:

    - `previous`: its last non-null value before the row
    - `following`: its first non-null value after the row
    - `running`: its sum up to and including the row, with nulls counting as zero

    Estimating skew recomputes `rows`, so pass a precomputed `sizes` when chaining calls.
    """
    previous, following = previous or {}, following or {}
    running = {
        name: F.coalesce(value, F.lit(0)) for name, value in (running or {}).items()
    }
    inputs = rows.withColumns({**previous, **following, **running})

    def apply_windows(
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        inclusive: bool,
    ) -> DataFrame:
        lag_window = _preceding_rows_window(partition_by, order_by)
        lead_window = _preceding_rows_window(
            partition_by, [F.desc(name) for name in order_by]
        )
        sum_window = _preceding_rows_window(partition_by, order_by, inclusive=inclusive)
        return df.withColumns(
            {name: F.last(name, ignorenulls=True).over(lag_window) for name in previous}
            | {
                name: F.last(name, ignorenulls=True).over(lead_window)
                for name in following
            }
            | {name: F.sum(name).over(sum_window) for name in running}
        )

    # Without keys the table is always range-partitioned; sampling only sets the partition count.
    num_partitions, hot_keys = sizes or estimate_skew(rows, keys or order)
    if keys and not hot_keys:
        return apply_windows(inputs, keys, order, inclusive=True)

    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    ranged = inputs.repartitionByRange(num_partitions, *keys, *order)
    partitioned = materialize(ranged.withColumn(_SLICE, F.spark_partition_id()))
    partition_keys = [*keys, _SLICE]

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*order))

    summaries = partitioned.groupBy(*partition_keys).agg(
        *(F.max_by(name, sort_key_if_not_null(name)).alias(name) for name in previous),
        *(F.min_by(name, sort_key_if_not_null(name)).alias(name) for name in following),
        *(F.sum(name).alias(name) for name in running),
    )
    # Each boundary splits at most one group, so at most two rows per partition are broadcast.
    summaries = summaries.withColumn(
        "_pieces", F.count("*").over(Window.partitionBy(*keys))
    )
    split_groups = summaries.filter(F.col("_pieces") > 1)
    carryovers = apply_windows(split_groups, keys, [_SLICE], inclusive=False).select(
        *partition_keys, F.struct(*previous, *following, *running).alias("_carried")
    )
    windowed = apply_windows(
        partitioned.repartitionById(num_partitions, _SLICE),
        partition_keys,
        order,
        inclusive=True,
    )
    joined = join_null_safe(windowed, F.broadcast(carryovers), partition_keys, "left")
    carryover = F.col("_carried")
    return joined.withColumns(
        {name: F.coalesce(name, carryover[name]) for name in (*previous, *following)}
        | {
            name: F.col(name) + F.coalesce(carryover[name], F.lit(0))
            for name in running
        }
    ).drop(_SLICE, "_carried")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str], inclusive: bool = False
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
