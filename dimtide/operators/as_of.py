"""Point-in-time queries and as-of joins on a dimension's history.

A version is valid over ``[start_time, end_time)``, regardless of ``is_current``. Validity intervals
can overlap in practice, so the effective version is the valid one with the latest start. Ties are
broken by the latest end, then by the greatest attribute values.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import NullComparison, explode_where, fields
from dimtide.functions.times import timestamp
from dimtide.model import DELETE, INSERT, Dimension
from dimtide.plans.intervals import find_latest_covering_start
from dimtide.plans.joins import lookup
from dimtide.plans.ordered import (
    next_value,
    order_groups_by_key,
    order_by_key,
    max_before,
)
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import ARRAY_SCAN_COST, find_oversized_keys, skew_aware_lookup


def ranked_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the key and ``version`` struct of rows with a non-null key and a non-empty interval.

    The greater struct takes precedence.
    """
    version = F.struct("start_time", "end_time", *dimension.attributes).alias("version")
    is_valid = F.col(dimension.key).isNotNull() & (
        F.col("start_time") < F.col("end_time")
    )
    return history.where(is_valid).select(dimension.key, version)


def _is_valid_at(version: Column, as_of: Column) -> Column:
    return (version["start_time"] <= as_of) & (as_of < version["end_time"])


def snapshot_as_of(
    history: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Return a snapshot of the dimension at ``as_of``, including each version's start time."""
    return (
        ranked_versions(history, dimension)
        .where(_is_valid_at(F.col("version"), timestamp(as_of)))
        .groupBy(dimension.key)
        .agg(F.max("version").alias("version"))
        .select(
            dimension.key, *fields("version", [*dimension.attributes, "start_time"])
        )
    )


def changes_between(
    history: DataFrame, dimension: Dimension, since: datetime, until: datetime
) -> DataFrame:
    """Return the net change feed between the dimension's snapshots at ``since`` and ``until``.

    Each row's ``update_timestamp`` is its version's start time. Keys with the same attributes in
    both snapshots are treated as unchanged.
    """
    version = F.col("version")
    old = F.col("old")
    new = F.col("new")
    valid_at_start = _is_valid_at(version, timestamp(since))
    valid_at_end = _is_valid_at(version, timestamp(until))
    is_update = old.isNotNull() & new.isNotNull()
    changed = (
        ranked_versions(history, dimension)
        .where(valid_at_start | valid_at_end)
        .groupBy(dimension.key)
        .agg(
            F.max(F.when(valid_at_start, version)).alias("old"),
            F.max(F.when(valid_at_end, version)).alias("new"),
        )
        .where(
            ~is_update | NullComparison.STRICT.differ(old, new, dimension.attributes)
        )
    )
    row = F.when(F.col("change_action") == DELETE, old).otherwise(new)
    action_conditions = {DELETE: old.isNotNull(), INSERT: new.isNotNull()}
    return explode_where(changed, "change_action", action_conditions).select(
        dimension.key,
        *fields(row, dimension.attributes),
        row["start_time"].alias("update_timestamp"),
        "change_action",
        is_update.alias("change_is_update"),
    )


def join_as_of(
    facts: DataFrame,
    time_col: str,
    history: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Enrich facts with ``columns`` and ``version_start`` of the version effective at ``time_col``.

    The added columns are null when no version matches. Facts are never duplicated or dropped,
    except that ``distinct`` deduplicates identical facts.

    For keys with few versions, each fact scans a short array of them, which takes one join and
    avoids sorting the facts. Keys with more versions are flattened into a timeline and merged with
    their facts in time order, so the cost is the sum of the two sides rather than their product.
    """
    key = dimension.key
    version_fields = ["start_time", "end_time", *columns]
    versions = ranked_versions(history, dimension)
    fact_rows = facts.distinct() if distinct else facts
    oversized_keys = find_oversized_keys(versions, key)
    with_versions = skew_aware_lookup(
        oversized_keys.others(fact_rows),
        _collect_versions_by_key(oversized_keys.others(versions), key, version_fields),
        [key],
        sample_from=oversized_keys.others(facts),
        row_cost=ARRAY_SCAN_COST,
    )
    effective_version = F.get(
        F.filter("_versions", lambda version: _is_valid_at(version, F.col(time_col))), 0
    )
    joined = with_versions.select(*facts.columns, effective_version.alias("_version"))
    if oversized_keys:
        joined = joined.unionByName(
            _merge_with_timeline(
                oversized_keys.only(fact_rows),
                time_col,
                oversized_keys.only(versions),
                key,
                version_fields,
            )
        )
    version_start = F.col("_version.start_time").alias("version_start")
    return joined.select(*facts.columns, *fields("_version", columns), version_start)


def _collect_versions_by_key(
    versions: DataFrame, key: str, version_fields: Sequence[str]
) -> DataFrame:
    """Collect ``version_fields`` of each key's versions into an array, highest precedence first."""
    sorted_versions = F.sort_array(F.collect_list("version"), asc=False)
    projected = F.transform(
        sorted_versions, lambda version: F.struct(*fields(version, version_fields))
    )
    return versions.repartition(key).groupBy(key).agg(projected.alias("_versions"))


def _merge_with_timeline(
    facts: DataFrame,
    time_col: str,
    versions: DataFrame,
    key: str,
    version_fields: Sequence[str],
) -> DataFrame:
    transition = F.struct(
        "moment", F.struct(*fields("version", version_fields)).alias("version")
    ).alias("_turn")
    transitions = build_timeline(versions, key).select(
        key, F.col("moment").alias(time_col), transition
    )
    # Transitions have a null hash, so they sort before facts with the same timestamp. The hash
    # also allows those facts to be split across slices.
    hashed_facts = facts.withColumn("_hash", F.xxhash64(*facts.columns))
    merged = order_by_key(
        hashed_facts.unionByName(transitions, allowMissingColumns=True),
        [key],
        [time_col, "_hash"],
    )
    return (
        merged.add(last_turn=max_before("_turn"))
        .rows.where(F.col("_hash").isNotNull())
        .select(*facts.columns, F.col("last_turn.version").alias("_version"))
    )


def build_timeline(versions: DataFrame, key: str) -> DataFrame:
    """Return the effective ``version`` at each ``moment`` where it can change, or null for a gap.

    ``versions`` is the output of :func:`ranked_versions`. A newly started version always takes
    precedence. Once the most recently started version ends, an older overlapping one may become
    effective again; only those timestamps require an interval search.
    """
    version = F.col("version")
    boundary_time = F.col("moment")
    boundaries = versions.select(
        key,
        version,
        F.explode(F.array("version.start_time", "version.end_time")).alias("moment"),
    ).withColumn("version", F.when(boundary_time == version["start_time"], version))
    change_points = materialize(
        order_groups_by_key(boundaries, [key], ["moment"], version=F.max(version))
        .add(
            last_started=max_before(F.struct("version.start_time", "version.end_time")),
            reach=max_before("version.end_time"),
            next_moment=next_value(boundary_time),
        )
        .rows.where(
            version.isNotNull() | (F.col("last_started.end_time") <= boundary_time)
        )
    )
    resumes_older = version.isNull() & (F.col("reach") > boundary_time)
    transitions = change_points.where(~resumes_older).select(
        key, boundary_time, version
    )
    unresolved_points = change_points.where(resumes_older).select(key, boundary_time)
    if unresolved_points.isEmpty():
        return transitions
    overlapping_versions = change_points.where(
        F.col("next_moment") < version["end_time"]
    ).select(key, version, "version.start_time", "version.end_time")
    covering_starts = find_latest_covering_start(
        overlapping_versions, unresolved_points, key
    )
    resumed = lookup(covering_starts, overlapping_versions, [key, "start_time"])
    return transitions.unionByName(
        materialize(resumed.select(key, boundary_time, version))
    )
