"""Run this package's Python code in Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from functools import cache
from io import BytesIO
from itertools import batched, pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dimtide.plans.scratch import app_scratch_path
from dimtide.sources.files import SharedPath

_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_ROW_BATCH_SIZE = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package and cap the Arrow batch size, unless the session already sets one.

    With Spark's default, each task holds several copies of a 64 MB batch off-heap. Spark reads
    the setting at execution time, so it must remain set after this call returns.
    """
    _distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as an archive."""
    if not _PACKAGE_ROOT.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_ROOT.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_ROOT.parent))
    zip_path = SharedPath(spark, f"{app_scratch_path(spark)}.zip")
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())


def _iter_batch_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield row slices that each hold about ``size`` bytes of text or ``size`` list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: str,
    size: int = 1 << 18,
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow arrays, sliced so the first is about ``size`` bytes.

    Intermediate arrays are many times larger than the input text and are fastest when they fit in
    the CPU cache.
    """
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_batch_slices(columns[0], size):
                result = func(*(column[row_slice] for column in columns))
                is_list = isinstance(result, list)
                yield (
                    pa.array(result, arrow_type) if is_list else result.cast(arrow_type)
                )

    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF with :func:`make_batch_udf` that calls ``func`` on each row's Python values."""

    def apply_per_row(*columns: pa.Array) -> list:
        return list(map(func, *(column.to_pylist() for column in columns)))

    return make_batch_udf(spark, apply_per_row, return_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func`` as tuples."""
    prepare_workers(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = batch.slice(start, _ROW_BATCH_SIZE).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_rows(batches)), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_partition, schema)
