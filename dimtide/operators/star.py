"""Surrogate keys for a star schema."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.functions.times import timestamp
from dimtide.model import Dimension
from dimtide.operators.as_of import join_as_of
from dimtide.operators.dml import update_where
from dimtide.operators.feed import is_delete, is_insert
from dimtide.operators.revision import validity_columns
from dimtide.plans.joins import lookup, filter_new_keys
from dimtide.plans.ordered import order_distinct_by_key, position

UNKNOWN_MEMBER = 0
"""The surrogate key and ``version_no`` assigned to facts with no matching version."""

_KEY_BUCKETS = 2**20


def _generate_surrogate_key(*key_columns: str) -> Column:
    """Generate a unique positive key for each row, deterministic for a given set of rows.

    A 64-bit hash alone would collide among billions of versions, so the hash only distributes rows
    evenly across buckets. The key combines the bucket with the row's rank within it.
    """
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(_KEY_BUCKETS))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_columns))
        .cast("long")
    )
    return rank * _KEY_BUCKETS + bucket


def build_star_dimension(
    history: DataFrame, dimension: Dimension, surrogate_key: str
) -> DataFrame:
    """Assign each distinct version a ``version_no`` and surrogate key, and add the unknown member."""
    key = dimension.key
    sort_columns = ["start_time", "end_time", *dimension.attributes]
    versions = history.where(F.col(key).isNotNull()).select(key, *sort_columns)
    numbered = (
        order_distinct_by_key(versions, [key], sort_columns)
        .add(version_no=position())
        .rows
    )
    unknown_member = history.sparkSession.range(1, numPartitions=1).select(
        *(
            F.lit(UNKNOWN_MEMBER).cast("long").alias(name)
            for name in ("version_no", surrogate_key)
        )
    )
    members = numbered.withColumn(
        surrogate_key, _generate_surrogate_key(key, "version_no")
    )
    return members.unionByName(unknown_member, allowMissingColumns=True)


def build_star_facts(
    facts: DataFrame,
    time_column: str,
    members: DataFrame,
    dimension: Dimension,
    surrogate_key: str,
) -> DataFrame:
    """Deduplicate facts and add ``version_no`` and the surrogate key with an as-of join."""
    columns = ("version_no", surrogate_key)
    lookup_dimension = replace(dimension, attributes=columns)
    joined = join_as_of(
        facts, time_column, members, lookup_dimension, columns, distinct=True
    )
    return joined.drop("version_start").fillna(UNKNOWN_MEMBER, columns)


def build_stable_members(history: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Build one member per key and start time with a permanent surrogate key, plus the unknown member."""
    validity_aggs = F.max("end_time").alias("end_time"), F.bool_or("is_current").alias(
        "is_current"
    )
    members = (
        history.dropna(subset=[key]).groupBy(key, "start_time").agg(*validity_aggs)
    )
    unknown_member = history.sparkSession.range(
        UNKNOWN_MEMBER, UNKNOWN_MEMBER + 1, 1, 1
    ).toDF(surrogate_key)
    keyed_members = members.withColumn(
        surrogate_key, _generate_surrogate_key(key, "start_time")
    )
    return keyed_members.unionByName(unknown_member, allowMissingColumns=True)


def apply_feed_to_members(
    members: DataFrame,
    feed: DataFrame,
    key: str,
    surrogate_key: str,
    run_time: datetime,
) -> DataFrame:
    """Close the current members of keys with a ``DELETE`` and add a member for each new ``INSERT``.

    Surrogate keys are never reused: new ones exceed the current maximum and no member is removed.
    """
    join_keys = [key, "start_time"]
    deleted_keys = (
        feed.where(is_delete()).select(key, F.lit(True).alias("_removed")).distinct()
    )
    close_values = {"end_time": timestamp(run_time), "is_current": F.lit(False)}
    existing = update_where(
        lookup(members, deleted_keys, [key]),
        F.col("is_current") & F.col("_removed"),
        close_values,
    )
    inserts = feed.where(is_insert()).select(
        key, *validity_columns(F.col("update_timestamp"))
    )
    max_key = members.agg(F.max(surrogate_key)).first()[0]
    new_members = filter_new_keys(members, inserts.dropna().distinct(), join_keys)
    new_members = new_members.withColumn(
        surrogate_key, max_key + _generate_surrogate_key(*join_keys)
    )
    return existing.drop("_removed").unionByName(new_members)


def lookup_surrogate_keys(
    facts: DataFrame, time_column: str, members: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Add the surrogate key and ``version_start`` of the member valid at each fact's timestamp."""
    joined = join_as_of(
        facts, time_column, members, Dimension(key, (surrogate_key,)), [surrogate_key]
    )
    return joined.fillna(UNKNOWN_MEMBER, surrogate_key)
