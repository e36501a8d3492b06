"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from forecourt.functions.logic import all_of
from forecourt.operators.skew import (
    estimate_skew,
    salt_column,
    temp_column_name,
    with_salt_count,
)
from forecourt.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 8 << 20
STREAM_SALTS = 16

# Limit the columns used to derive the salt: they are shuffled even if nothing else uses them.
_SALT_COLUMNS = 3

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality. The join keys appear once in the result."""
    right_keys = {key: temp_column_name("right") for key in on}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus any variable-width data."""
    size = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


class LookupTable:
    """A materialized table with at most one row per key, whose size determines the join strategy.

    Disable `may_broadcast` for a table that is only small when the other join side is small too.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], may_broadcast: bool = True
    ):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, size=F.sum(_estimate_row_bytes(table))
        )
        self.is_empty = metrics["size"] is None
        broadcast_threshold = MAX_BROADCAST_BYTES if may_broadcast else 0
        self.fits_in_memory = self.is_empty or metrics["size"] <= broadcast_threshold

    def hint_like(self, other: DataFrame) -> DataFrame:
        """Apply this table's join hint to a similarly sized table, without measuring that one."""
        return F.broadcast(other) if self.fits_in_memory else other.hint("merge")

    def join_to(
        self, rows: DataFrame, how: str = "inner", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` to this table with a null-safe inner, left, left_semi or left_anti join.

        A table within the broadcast threshold is broadcast to avoid a shuffle. Otherwise both
        sides are shuffled: hot keys are salted across tasks, and their lookup rows are replicated
        for each salt. Pass `keys_like` to estimate skew on a cheaper DataFrame with the same keys.
        """
        if self.fits_in_memory:
            return join_null_safe(rows, F.broadcast(self.table), self.keys, how)
        salt_count_col = temp_column_name("pieces")
        salt_col = temp_column_name("salt")
        if rows.isStreaming:
            # A stream cannot be sampled for hot keys, so salt every key.
            sides = (
                side.withColumn(salt_count_col, F.lit(STREAM_SALTS))
                for side in (rows, self.table)
            )
        elif salt_counts := estimate_skew(keys_like or rows, self.keys).pieces:
            inputs = (rows, self._with_key_types_of(rows))
            sides = (
                with_salt_count(side, self.keys, salt_counts, salt_count_col)
                for side in inputs
            )
        else:
            return join_null_safe(rows, self.table.hint("merge"), self.keys, how)
        left, right = sides
        salt = salt_column(rows.drop(*self.keys), F.col(salt_count_col), _SALT_COLUMNS)
        salted = left.withColumn(salt_col, salt).drop(salt_count_col)
        replicated = right.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))
        )
        joined = join_null_safe(
            salted,
            replicated.drop(salt_count_col).hint("merge"),
            [*self.keys, salt_col],
            how,
        )
        return joined.drop(salt_col)

    def _with_key_types_of(self, rows: DataFrame) -> DataFrame:
        """Cast the join keys to their types in `rows`, dropping rows where the cast is lossy.

        Hot keys are identified by hash, and hashes only match when the types do.
        """
        cast_keys = {
            key: F.col(key).try_cast(rows.schema[key].dataType) for key in self.keys
        }
        is_lossless = all_of(
            F.col(key).eqNullSafe(value) for key, value in cast_keys.items()
        )
        return self.table.filter(is_lossless).withColumns(cast_keys)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with a `table` that has at most one row per key; see `LookupTable`."""
    return LookupTable(table, on).join_to(rows, how)
