"""Helpers for catalog tables and temporary views."""

import re

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import safe_overwrite_writer

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, refreshing it first to pick up writes from other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Write `df` to `path` and register it as `name`, replacing any table with that name."""
    safe_overwrite_writer(df, path).saveAsTable(
        name, format="parquet", mode="overwrite", path=path
    )


def query_views(spark: SparkSession, sql: str, /, **inputs: DataFrame) -> DataFrame:
    """Register `inputs` as temporary views, run `sql` and return the last statement's result.

    Statements are separated by semicolons. Each can use the views that earlier ones define, and
    Spark optimizes the whole chain as one plan.
    """
    statements = [
        text
        for text in _STATEMENT_PATTERN.findall(sql)
        if re.sub(_COMMENT_PATTERN, "", text, flags=re.DOTALL).strip()
    ]
    if not statements:
        raise ValueError("the SQL text holds no statement")
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    for statement in statements[:-1]:
        spark.sql(statement)
    return spark.sql(statements[-1])
