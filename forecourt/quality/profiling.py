"""Column profiling and type inference.

Tables are first unpivoted into (column, value) rows. This needs a few aggregates in total instead
of a few per column, and distributes each column's distinct values across all tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from forecourt.functions import numbers


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each string column and count the values matching each type."""
    value = F.col("value")
    values = _cells(df, df.columns, "string").withColumn("value", F.trim(value))
    counts = (
        values.filter(value != "")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("value_count"),
            F.count(numbers.parse_integer(value, "int")).alias("int_count"),
            F.count(numbers.parse_integer(value, "bigint")).alias("integer_count"),
            F.count_if(numbers.is_number(value, numbers.NAN)).alias("number_count"),
            F.count(numbers.parse_boolean(value)).alias("boolean_count"),
        )
    )
    total = F.col("value_count")
    inferred_type = (
        F.when(total == 0, "string")
        .when(F.col("int_count") == total, "int")
        .when(F.col("integer_count") == total, "bigint")
        .when(F.col("number_count") == total, "double")
        .when(F.col("boolean_count") == total, "boolean")
        .otherwise("string")
    )
    count_columns = ["value_count", "integer_count", "number_count", "boolean_count"]
    return (
        _include_all_columns(df, counts)
        .fillna(0, count_columns)
        .select(
            "column_name",
            "column_no",
            inferred_type.alias("inferred_type"),
            *count_columns,
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty/NaN and exact distinct counts, and its numeric range."""
    columns_by_type: dict[str, list[str]] = {}
    for field in df.schema:
        if isinstance(field.dataType, IntegralType):
            common_type = "bigint"
        else:
            common_type = (
                "double" if isinstance(field.dataType, FractionalType) else "string"
            )
        columns_by_type.setdefault(common_type, []).append(field.name)
    type_profiles = (
        _profile_columns(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    )
    profile = _include_all_columns(df, reduce(DataFrame.unionByName, type_profiles))
    return profile.drop("column_no").fillna(
        0, ["null_count", "empty_count", "distinct_count"]
    )


def _profile_columns(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    value, row_count = F.col("value"), F.col("count")
    is_empty = value == "" if dtype == "string" else F.isnan(value)
    numeric_value = F.lit(None) if dtype == "string" else F.when(~is_empty, value)
    value_counts = _cells(df, columns, dtype).groupBy("column_no", "value").count()
    return value_counts.groupBy("column_no").agg(
        F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
        F.sum(F.when(is_empty, row_count)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(numeric_value.cast("double")).alias("min_value"),
        F.max(numeric_value.cast("double")).alias("max_value"),
    )


def _cells(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot `columns` into one (`column_no`, `value`) row per cell."""
    cast_exprs = ", ".join(f"CAST(`{name}` AS {dtype})" for name in columns)
    positions = ", ".join(str(df.columns.index(name)) for name in columns)
    cells = df.selectExpr(f"posexplode(array({cast_exprs})) AS (index, value)")
    return cells.selectExpr(f"array({positions})[index] AS column_no", "value")


def _include_all_columns(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add column names to `metrics`, including a row for each column that has no metrics."""
    names = F.posexplode(F.lit(df.columns)).alias("column_no", "column_name")
    columns = df.sparkSession.range(1, numPartitions=1).select(names)
    return columns.join(metrics, "column_no", "left")
