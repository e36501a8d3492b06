"""A star schema for listings: a fact table with dealer and specification dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.sources.batches import BatchLog
from forecourt.sources.folders import join_path
from forecourt.sources.tables import write_table

FACTS = "facts"

# The natural key columns of each dimension. Its surrogate key is `<name>_key`.
DIMENSIONS = {
    "dealer": ("sp_id", "sp_name", "city", "dealer_zip"),
    "spec": (
        *("make_name", "model_name", "year", "trim_name", "body_type"),
        *("horsepower", "engine_displacement"),
    ),
}

_MAX_SEEDS = 8


class IntegrityError(RuntimeError):
    """A build failed a key uniqueness or referential integrity check and was not published."""


class Warehouse:
    """A fact table and two dimensions in one folder, always read as a consistent snapshot.

    Each build writes to its own subfolder and becomes visible only once validated and logged. An
    instance reads the build that was latest when it was opened, until it commits one of its own.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._builds = BatchLog(spark, join_path(folder, "builds"))

    def build(self, listings: DataFrame) -> None:
        """Rebuild all tables. Every input row becomes a fact row, with all values preserved.

        Surrogate keys are hashes of the natural keys, so foreign keys need no join and do not
        depend on row order. On a hash collision, the next seed is tried.
        """
        build_id = f"build-{len(self._builds.batches)}"
        keys = {
            f"{name}_key": self._write_dimension(listings, build_id, name)
            for name in DIMENSIONS
        }
        dim_columns = (column for columns in DIMENSIONS.values() for column in columns)
        facts = write_table(
            listings.withColumns(keys).drop(*dim_columns), self._path(build_id, FACTS)
        )
        for name, key in zip(DIMENSIONS, keys, strict=True):
            dimension = self.spark.read.parquet(self._path(build_id, name))
            if (
                not facts.select(key)
                .distinct()
                .join(dimension, key, "left_anti")
                .isEmpty()
            ):
                raise IntegrityError(f"some facts have no {name}")
        self._builds.append(facts.agg(F.count("*").alias("facts")), build_id)

    def table(self, name: str) -> DataFrame:
        """Read the `facts` table or a dimension table by name."""
        if not self._builds.batches:
            raise FileNotFoundError(f"no warehouse has been built in {self.folder}")
        return self.spark.read.parquet(self._path(self._builds.batches[-1], name))

    def listings(self) -> DataFrame:
        """Join the facts to both dimensions to reconstruct the listings, with surrogate keys."""
        df = self.table(FACTS)
        for name in DIMENSIONS:
            df = lookup(df, self.table(name), [f"{name}_key"])
        return df

    def _write_dimension(self, listings: DataFrame, build_id: str, name: str) -> Column:
        """Write a dimension, verify its surrogate keys are unique and return the key expression."""
        dimension = listings.select(*DIMENSIONS[name]).distinct()
        for seed in range(_MAX_SEEDS):
            key = _key(dimension.columns, seed)
            keyed = dimension.select(key.alias(f"{name}_key"), "*")
            key_counts = (
                write_table(keyed, self._path(build_id, name))
                .groupBy(f"{name}_key")
                .count()
            )
            if key_counts.filter("count > 1").isEmpty():
                return key
        raise IntegrityError(f"no seed gives each {name} a key of its own")

    def _path(self, build_id: str, table: str) -> str:
        return join_path(self.folder, build_id, table)


def _key(columns: list[str], seed: int) -> Column:
    """Hash `columns` with null flags, as xxhash64 skips nulls. NaNs hash equally, as do +/-0.0."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
