"""Detect and handle skewed keys that have too many rows for the default plan."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize
from dimtide.session import (
    get_array_rows,
    get_shuffle_partitions,
    get_slice_rows,
    get_task_rows,
)

ARRAY_SCAN_COST = 20
"""The ``row_cost`` of scanning an array with a higher-order function, which runs without codegen."""

_SAMPLES_PER_SLICE = 200
_MAX_LISTED_KEYS = 200
_BYTES_PER_ROW = 50


class HotKeys(NamedTuple):
    """A predicate matching the rows of hot keys, and the number of tasks those rows would fill."""

    is_hot: Column
    shares: int


class KeySample(NamedTuple):
    """The hot keys, if any, and estimated row counts for hot and non-skewed keys."""

    hot: HotKeys | None
    hot_rows: float
    ordinary_rows: float


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> HotKeys | None:
    """Return the keys that would each fill more than one shuffle partition, or ``None``.

    They are estimated from a sample of the key columns, so use them only to decide how work is
    distributed. There cannot be more hot keys than partitions, which bounds what the driver
    collects. ``row_cost`` is the cost of processing a row relative to sorting it.
    """
    return sample_keys(df, keys, row_cost).hot


def sample_keys(df: DataFrame, keys: Sequence[str], row_cost: int = 1) -> KeySample:
    """Like :func:`find_hot_keys`, but also estimate row counts from the same sample."""
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    num_partitions = get_shuffle_partitions(spark)
    min_hot_rows = get_slice_rows(spark) / row_cost
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_hot_rows)
    counts = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(num_partitions + 1))
    sample_size = top_counts.pop(None, 0)
    threshold = max(sample_size / num_partitions, min_hot_rows * fraction)
    hot_counts = {
        value: count for value, count in top_counts.items() if count > threshold
    }
    hot_total = sum(hot_counts.values())
    hot_keys = (
        HotKeys(key_hash.isin(*hot_counts), ceil(hot_total / threshold))
        if hot_counts
        else None
    )
    return KeySample(
        hot_keys, hot_total / fraction, (sample_size - hot_total) / fraction
    )


def partition_by_key(df: DataFrame, keys: Sequence[str], row_count: float) -> DataFrame:
    """Repartition by key into enough partitions for ``row_count`` rows.

    AQE sizes tasks by compressed bytes and never exceeds the shuffle partition count, while sorting
    and grouping hold a task's rows uncompressed. The partition count is therefore left to AQE only
    when one task per core is enough.
    """
    spark = df.sparkSession
    num_tasks = ceil(row_count / get_task_rows(spark))
    num_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, num_partitions), *keys)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is small enough for a broadcast join."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= min(threshold, get_slice_rows(spark) * _BYTES_PER_ROW)


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    row_cost: int = 1,
) -> DataFrame:
    """Like :func:`lookup`, but use a broadcast join for hot keys to avoid shuffling their rows.

    AQE splits a join by compressed bytes, which underestimates duplicate rows and expensive per-row
    work. Here no partition needs splitting, so the join can also reuse the partitioning of
    ``lookup_df``. Pass ``sample_from`` to avoid sampling a ``df`` that is expensive to compute.
    """
    sample_source = df if sample_from is None else sample_from
    hot_keys = (
        None
        if _is_broadcastable(lookup_df)
        else find_hot_keys(sample_source, keys, row_cost)
    )
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    # Align the join key types, since equal values of different types would hash differently.
    aligned = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    shuffled = df.where(~hot_keys.is_hot).join(
        aligned.where(~hot_keys.is_hot), list(keys), how
    )
    # Safe to broadcast: one row per hot key, so no more rows than shuffle partitions.
    hot_lookup = F.broadcast(aligned.where(hot_keys.is_hot))
    return shuffled.unionByName(
        df.where(hot_keys.is_hot).join(hot_lookup, list(keys), how)
    )


class KeySet:
    """The distinct, non-null values of one key column, used to split DataFrames.

    A small set becomes an ``isin`` filter, which is pushed down to the scan. A larger one is
    materialized and joined.
    """

    def __init__(self, keys_df: DataFrame):
        (self._key,) = keys_df.columns
        limit = min(_MAX_LISTED_KEYS, get_slice_rows(keys_df.sparkSession))
        self._listed = [value for (value,) in keys_df.take(limit + 1)]
        self._table = materialize(keys_df) if len(self._listed) > limit else None

    def __bool__(self) -> bool:
        return bool(self._listed)

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._table is None:
            return df.where(F.col(self._key).isin(self._listed))
        return lookup(df, self._table, [self._key], "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        if self._table is None:
            return df.where(
                F.col(self._key).isNull() | ~F.col(self._key).isin(self._listed)
            )
        return lookup(df, self._table, [self._key], "anti")


def find_oversized_keys(df: DataFrame, key: str) -> KeySet:
    """Return the non-null keys whose exact row count exceeds the array size limit."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return KeySet(
        counts.where(F.col("count") > get_array_rows(df.sparkSession)).select(key)
    )
