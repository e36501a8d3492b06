import os
from pathlib import Path

import pytest

from forecourt.operators import joins, nearest, proximity, scaling, skew
from forecourt.session import build_session
from tests import awkward
from tests.builders import TABLES, append_to_table

# The tests run thousands of tiny jobs, so compilation and bookkeeping overhead dominate runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_SPARK_CONF,
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains a few thousand listings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_listings(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/listings.parquet")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so small tables exercise the large-data and skew code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(proximity, "MAX_PLACES_PER_CUBE", 4)
    monkeypatch.setattr(nearest, "MAX_CELL_POINTS", 16)
    monkeypatch.setattr(scaling, "COPIES_PER_CHUNK", 3)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test once with the default size thresholds and once with the lowered ones."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory with the edge-case tables, each split across two files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in TABLES:
        rows = getattr(awkward, table)()
        append_to_table(data_dir, table, rows[::2])
        append_to_table(data_dir, table, rows[1::2])
    return str(data_dir)
