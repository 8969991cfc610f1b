"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage, and tells the optimizer its true size, so
Spark broadcasts it only if it really is under the broadcast threshold.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dimtide.sources.files import SharedPath

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimtide-"))
    return sc.getCheckpointDir()


@cache
def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a temporary directory for this application that is deleted on exit."""
    path = f"{parent_dir.rstrip('/')}/dimtide-{uuid4().hex}"
    temp_dir = SharedPath(spark, path)
    temp_dir.make_folder()
    temp_dir.remove_at_exit()
    return path


def app_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_create_temp_dir(spark, _get_scratch_root(spark))}/{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path cleaned up with the active scratch scope, or else on application exit."""
    return (
        f"{scope}/{uuid4().hex}" if (scope := _scope.get()) else app_scratch_path(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so long-running jobs do not fill storage."""
    path = scratch_path(spark)
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        SharedPath(spark, path).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch path as Parquet and reading it back."""
    path = scratch_path(df.sparkSession)
    # Dictionary encoding would slow the write and understate the table's in-memory size.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
