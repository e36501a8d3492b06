"""Path and folder helpers built on the Hadoop FileSystem API, so any URI Spark can read works."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Glob patterns for the files left by a completed or interrupted Spark write.
_SPARK_FILE_PATTERNS = "part-*,_SUCCESS,_temporary,__magic*,.spark-staging-*,.*.crc"


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI. `pathlib` would collapse the `//` in a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for tasks that open files directly."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_on_disk(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and subfolders in `folder`."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a `_SUCCESS` marker."""
    fs, marker_glob = resolve_hadoop_path(spark, join_path(folder, "*", "_SUCCESS"))
    markers = fs.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def safe_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites `path`, or raise if it contains anything but Spark output.

    Without this check, overwrite mode would delete the contents of a mistyped path.
    """
    writer, patterns = df.write, _SPARK_FILE_PATTERNS
    if partition_by:
        writer = writer.partitionBy(partition_by)
        patterns = f"{patterns},{partition_by}=*"
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return writer
    _, spark_output_glob = resolve_hadoop_path(
        df.sparkSession, join_path(path, f"{{{patterns}}}")
    )
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(spark_output_glob)):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    return writer.mode("overwrite")
