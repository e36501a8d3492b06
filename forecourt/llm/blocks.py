"""Apply NumPy functions to a text column in small blocks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.llm.arrays import lengths_to_offsets, run_offsets
from forecourt.operators.skew import temp_column_name

# Bytes of text processed at once. The intermediate arrays should fit in the CPU cache.
BLOCK_BYTES = 256 << 10

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BlockFunction = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Slice texts or lists into blocks of about `block_size` bytes or items. No value is split."""
    _raise_mmap_threshold()
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy() + 64
    boundaries = run_offsets(lengths_to_offsets(lengths)[:-1] // block_size).tolist()
    return map(slice, boundaries, boundaries[1:])


def _raise_mmap_threshold() -> None:
    """Allocate and free a large buffer so that glibc reuses memory instead of calling mmap."""
    np.empty(24 << 20, np.uint8)


def with_block_results(
    df: DataFrame,
    column: str,
    block_fn: BlockFunction,
    schema: str,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `block_fn` to each block of `column` and add the result columns defined by `schema`.

    Only `column` is sent to Python, and no shuffle is needed.
    """
    limit_arrow_batches(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(batch, block_size):
                outputs = block_fn(batch[block])
                columns = [
                    pa.array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    results = F.inline(F.array(process_blocks(F.col(column))))
    temp_names = {temp_column_name(name): name for name in result_type.names}
    result_df = df.select("*", results.alias(*temp_names))
    return result_df.drop(*result_type.names).withColumnsRenamed(temp_names)
