"""Parquet table I/O. Each table is a file or folder named `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import join_path, safe_overwrite_writer, size_on_disk

# Compressed input size per task: the minimum that justifies a task, and the maximum Spark assigns.
MIN_TASK_BYTES = 128 << 10
MAX_TASK_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from a data directory.

    Set `spread` for jobs with expensive per-row work. Parquet splits only at row group boundaries,
    so a small table with few files would leave most cores idle; `spread` repartitions it across
    them. A table that is large enough to saturate the cluster is never repartitioned.
    """
    path = join_path(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    if not spread:
        return df
    cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if 2 * num_files > cores:
        return df
    size = size_on_disk(spark, path)
    num_tasks = min(cores, size // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_files < num_tasks and size <= cores * MAX_TASK_BYTES
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream that picks up files as they arrive.

    Any backlog is processed in micro-batches limited to a few tasks per core.
    """
    schema = read_table(spark, data_dir, name).schema
    max_batch_bytes = 4 * spark.sparkContext.defaultParallelism * MAX_TASK_BYTES
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting previous output, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
