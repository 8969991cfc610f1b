"""Recommended Spark settings and the library's own tuning options."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SLICE_ROWS = "spark.dimtide.sliceRows"
TASK_ROWS = "spark.dimtide.taskRows"
ARRAY_ROWS = "spark.dimtide.arrayRows"
LOADS_PER_PASS = "spark.dimtide.loadsPerPass"
FOLDER_BYTES = "spark.dimtide.folderBytes"

CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# These settings affect performance only, never results.
_PLAN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Landed files are numerous and vary in size; the default packs tasks by file count over size.
    "spark.sql.files.openCostInBytes": "512k",
    # One job writes a table and its change feed to sibling folders; this avoids sorting by folder.
    CONCURRENT_WRITERS: "4",
}

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "dimtide", settings: dict[str, str] | None = None
) -> SparkSession:
    """A tuned session. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    conf = SparkConf().setAll(list((_STARTUP_SETTINGS | (settings or {})).items()))
    return apply_plan_settings(
        SparkSession.builder.appName(name).config(conf=conf).getOrCreate()
    )


def apply_plan_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended plan settings without overriding any already set on the session."""
    for name, value in _PLAN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting within a ``with`` block."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the number of rows per key, file or range that always fits in a single task."""
    return int(spark.conf.get(SLICE_ROWS, "200000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows, across all keys, that one task sorts or merges."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_array_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key to collect into an array for lookups."""
    return int(spark.conf.get(ARRAY_ROWS, "128"))


def get_loads_per_pass(spark: SparkSession) -> int:
    """Return the maximum loads per key to collect into an array and merge in one pass."""
    return int(spark.conf.get(LOADS_PER_PASS, "2048"))


def get_folder_bytes(spark: SparkSession) -> int:
    """Return the size at which a merge splits a current-state table folder into key ranges."""
    return int(spark.conf.get(FOLDER_BYTES, str(256 << 20)))
