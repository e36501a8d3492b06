"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.folders import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, or else the context's checkpoint directory.

    If neither is set, local sessions use a temporary directory and other sessions raise an error.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forecourt-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the checkpoint directory."""
    app_folder = f"forecourt-{spark.sparkContext.applicationId}"
    return join_path(
        get_checkpoint_dir(spark), app_folder, f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing them to Parquet and reading them back.

    This has more overhead than `materialize`, but two benefits. Downstream steps can prune columns
    from wide rows, and the optimizer gets accurate size statistics. A checkpoint inherits a size
    estimate instead, which iterative self-joins inflate until planning stalls.

    The data is written to a new scratch folder, which is deleted when the application's JVM exits.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    rows.write.parquet(path, mode="errorifexists")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, store: Store = materialize, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return store(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(
    rows: DataFrame, store: Store = materialize
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, store, rows_written=F.count("*")
    )
    return materialized_df, metrics["rows_written"]
