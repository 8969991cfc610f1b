"""Repair and compact a history table, and build derived views of it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import fields
from dimtide.functions.times import open_end
from dimtide.model import Dimension
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.ordered import (
    OrderedRows,
    order_distinct_by_key,
    next_value,
    order_groups_by_key,
    previous,
    sum_before,
)
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import skew_aware_lookup


def deduplicate_versions(history: DataFrame, dimension: Dimension) -> OrderedRows:
    """Keep one ``version`` per non-null key and start time: latest end, then greatest attributes."""
    return order_groups_by_key(
        history.where(F.col(dimension.key).isNotNull()),
        [dimension.key],
        ["start_time"],
        version=F.max(F.struct("end_time", *dimension.attributes)),
    )


def _unrepairable_reason(dimension: Dimension) -> Column:
    """Return the reason a row cannot be repaired, or null if it is repairable."""
    return F.when(F.col(dimension.key).isNull(), "null_id").when(
        F.col("end_time") <= F.col("start_time"), "empty_interval"
    )


def repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate by key and start time, trim overlaps and derive ``is_current`` from the end time."""
    repairable = history.where(_unrepairable_reason(dimension).isNull())
    ordered = deduplicate_versions(repairable, dimension).add(
        next_start=next_value("start_time")
    )
    end = F.least("version.end_time", "next_start")
    return ordered.rows.select(
        dimension.key,
        *fields("version", dimension.attributes),
        "start_time",
        end.alias("end_time"),
        (end == open_end()).alias("is_current"),
    )


def find_repair_rejects(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows dropped by :func:`repair`, with a ``reason`` and a count of dropped ``copies``."""
    join_keys = [dimension.key, "start_time"]
    reason = _unrepairable_reason(dimension)
    repairable = history.where(reason.isNull())
    duplicate_starts = materialize(
        repairable.groupBy(*join_keys).count().where(F.col("count") > 1)
    )
    candidates = (
        semi_join(repairable, duplicate_starts, join_keys)
        .groupBy(*history.columns)
        .count()
    )
    sort_key = F.struct("end_time", *dimension.attributes, "is_current")
    candidates = lookup(
        candidates,
        candidates.groupBy(*join_keys).agg(F.max(sort_key).alias("kept")),
        join_keys,
    )
    duplicates = candidates.select(
        *history.columns,
        F.lit("repeated_start").alias("reason"),
        (F.col("count") - (sort_key == F.col("kept")).cast("long")).alias("copies"),
    )
    return (
        history.where(reason.isNotNull())
        .groupBy(*history.columns, reason.alias("reason"))
        .agg(F.count("*").alias("copies"))
        .unionByName(duplicates.where(F.col("copies") > 0))
    )


def compact(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge consecutive versions with equal attributes and no gap between them.

    Exact duplicates count once. Versions with a null key are never merged.
    """
    key = dimension.key
    values = F.struct(*dimension.attributes)
    prev_version = F.col("_before")
    extends_previous = (
        F.col(key).isNotNull()
        & (values == prev_version["values"])
        & (F.col("start_time") <= prev_version["end_time"])
    )
    new_run_flag = F.when(extends_previous, 0).otherwise(1)
    sort_columns = ["start_time", "end_time", "is_current", *dimension.attributes]
    numbered = (
        order_distinct_by_key(history, [key], sort_columns)
        .add(_before=previous(F.struct(values.alias("values"), "end_time")))
        .add(runs_before=sum_before(new_run_flag))
    )
    return (
        numbered.rows.groupBy(
            *dimension.columns, (F.col("runs_before") + new_run_flag).alias("_run")
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.bool_or("is_current").alias("is_current"),
            F.count("*").alias("versions_joined"),
        )
        .drop("_run")
    )


def to_date_ranges(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest version per key and day, valid through the day before the next one starts."""
    version = F.col("version")
    daily_versions = order_groups_by_key(
        history.dropna(subset=[dimension.key]).withColumn(
            "start_date", F.to_date("start_time")
        ),
        [dimension.key],
        ["start_date"],
        version=F.max(
            F.struct("start_time", "end_time", "is_current", *dimension.attributes)
        ),
    ).add(next_date=next_value("start_date"))
    final_end = F.when(version["is_current"], open_end()).otherwise(
        F.greatest(version["start_time"], version["end_time"])
    )
    return daily_versions.rows.select(
        dimension.key,
        *fields(version, dimension.attributes),
        "start_date",
        F.coalesce(F.date_sub("next_date", 1), final_end.cast("date")).alias(
            "end_date"
        ),
        (F.col("next_date").isNull() & version["is_current"]).alias("is_active"),
    )


def build_type3_view(
    history: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    """Build an SCD Type 3 view with each key's current and last different value of ``attribute``."""
    key = dimension.key
    version = F.struct("start_time", attribute)
    current_versions = (
        history.where("is_current").groupBy(key).agg(F.max(version).alias("_now"))
    )
    current = F.col("_now")
    prev_version = F.col("_before")
    differs = ~F.col(attribute).eqNullSafe(current[attribute])
    prev_candidate = F.when(
        differs & (F.col("start_time") < current["start_time"]), version
    )
    return (
        skew_aware_lookup(history, current_versions, [key], "inner")
        .groupBy(key, "_now")
        .agg(F.max(prev_candidate).alias("_before"))
        .select(
            key,
            current[attribute].alias(attribute),
            current["start_time"].alias("current_since"),
            prev_version[attribute].alias(f"previous_{attribute}"),
            prev_version["start_time"].alias("previous_start"),
        )
    )
