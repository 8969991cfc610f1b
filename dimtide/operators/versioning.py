"""SCD Type 2 update strategies that always leave an inserted or updated key with a current version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import NullComparison, fields
from dimtide.functions.times import open_end, timestamp
from dimtide.model import DELETE, REVOKED, Dimension
from dimtide.operators.dml import update_where
from dimtide.operators.feed import is_delete, is_insert, is_revoked
from dimtide.operators.outcome import ACTION, DELETED, UPDATED
from dimtide.operators.revision import (
    CLOSED_AT,
    Revision,
    make_close_rule,
    close_where,
    validity_columns,
)
from dimtide.operators.upsert import arrival
from dimtide.plans.joins import semi_join, anti_join
from dimtide.plans.ordered import order_distinct_by_key, min_after
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import skew_aware_lookup

# The order in which changes with the same key and timestamp are applied.
_REMOVAL, _REPLACEMENT, _ADDITION = range(3)

_DESIRED = "_wanted"


def record_changes(feed: DataFrame, dimension: Dimension) -> Revision:
    """Build a revision from a CDC feed, using ``changed_at`` as the effective time.

    The feed may span any number of writes. Each distinct new row opens a version, and each update
    or delete closes the key's versions that were current at that time. A plain insert closes none.
    """
    key = dimension.key
    step = F.col("_step")
    changed_at = F.col("changed_at")
    change_type = F.when(is_delete(), _REMOVAL).when(
        F.col("change_is_update"), _REPLACEMENT
    )
    events = feed.select(
        key,
        changed_at,
        change_type.otherwise(_ADDITION).alias("_step"),
        *(
            F.when(is_insert(), F.col(name)).alias(name)
            for name in dimension.attributes
        ),
    )
    ordered = order_distinct_by_key(
        events, [key], ["changed_at", "_step", *dimension.attributes]
    ).add(_end=min_after(F.when(step != _ADDITION, changed_at)))
    new_versions = ordered.rows.where(step != _REMOVAL).select(
        *dimension.columns, *validity_columns(changed_at, F.col("_end"))
    )
    close_times = (
        feed.where(is_delete()).groupBy(key).agg(F.min(changed_at).alias(CLOSED_AT))
    )
    return Revision(new_versions, make_close_rule(close_times, [key]))


def record_corrections(feed: DataFrame, dimension: Dimension) -> Revision:
    """Like :func:`record_changes`, for a feed that first revokes previously recorded changes.

    Each key's history is rolled back first: versions starting at or after its earliest revoked
    change are deleted, and those closed by its earliest revoked update are reopened.
    """
    key = dimension.key
    changed_at = F.col("changed_at")
    revoked_end = F.when(F.col("change_action") == REVOKED + DELETE, changed_at)
    bounds = F.min(changed_at).alias("_since"), F.min(revoked_end).alias("_ended")
    rollback_points = materialize(feed.where(is_revoked()).groupBy(key).agg(*bounds))
    revision = record_changes(feed.where(~is_revoked()), dimension)
    reopen_values = {
        "end_time": open_end(),
        "is_current": F.lit(True),
        ACTION: F.lit(UPDATED),
    }

    def revise(stored: DataFrame) -> DataFrame:
        rows = skew_aware_lookup(stored, rollback_points, [key])
        rows = update_where(rows, F.col("end_time") == F.col("_ended"), reopen_values)
        delete_values = {ACTION: F.lit(DELETED), "is_current": F.lit(False)}
        rows = update_where(rows, F.col("start_time") >= F.col("_since"), delete_values)
        current = revision.revise(rows.where("is_current")).select(rows.columns)
        return current.union(rows.where("NOT is_current"))

    is_recent = F.col("end_time") >= rollback_points.select(F.min("_since")).scalar()
    return Revision(revision.added, revise, reaches_closed=True, may_change=is_recent)


def restamp_changes(
    feed: DataFrame, history: DataFrame, dimension: Dimension, run_time: datetime
) -> Revision:
    """Apply a feed so that each key with an ``INSERT`` ends up with exactly one current version.

    A key's latest ``INSERT`` starts at its own timestamp if that is after all stored start times,
    otherwise at ``run_time``. Keys with only deletes are closed at ``run_time``. Null keys are ignored.
    """
    key = dimension.key
    latest_insert = F.col("newest")
    tie_breakers = ["change_row_id"] if "change_row_id" in feed.columns else []
    row = F.struct("update_timestamp", *tie_breakers, *dimension.attributes)
    changed_keys = (
        feed.where(F.col(key).isNotNull() & (is_insert() | is_delete()))
        .groupBy(key)
        .agg(F.max(F.when(is_insert(), row)).alias("newest"))
    )
    stored = semi_join(history, feed, [key])
    latest_starts = stored.groupBy(key).agg(F.max("start_time").alias("last"))
    update_time = latest_insert["update_timestamp"]
    valid_start = F.when(
        F.col("last").isNull() | (update_time > F.col("last")), update_time
    )
    transitions = materialize(
        changed_keys.join(latest_starts, key, "left").select(
            key,
            latest_insert,
            F.coalesce(valid_start, timestamp(run_time)).alias(CLOSED_AT),
        )
    )
    new_versions = transitions.where(latest_insert.isNotNull()).select(
        key,
        *fields(latest_insert, dimension.attributes),
        *validity_columns(F.col(CLOSED_AT)),
    )
    return Revision(
        new_versions, make_close_rule(transitions.select(key, CLOSED_AT), [key])
    )


def get_latest_rows(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row for each non-null key, breaking ties by greatest attribute values."""
    latest_row = F.max(F.struct("update_timestamp", *dimension.attributes)).alias("row")
    deduped = (
        table.dropna(subset=[dimension.key]).groupBy(dimension.key).agg(latest_row)
    )
    return deduped.select(dimension.key, "row.*")


def apply_snapshot(
    snapshot: DataFrame, history: DataFrame, dimension: Dimension, run_time: datetime
) -> Revision:
    """Reconcile current versions with a full snapshot, handling new, changed and deleted keys."""
    attributes = dimension.attributes
    desired = materialize(get_latest_rows(snapshot, dimension))
    is_missing = F.col(dimension.key).isNotNull() & F.col(_DESIRED).isNull()

    def revise(versions: DataFrame) -> DataFrame:
        joined = _join_desired(versions, desired, dimension)
        return close_where(
            joined, is_missing | _differs_from_desired(attributes), timestamp(run_time)
        )

    return Revision(
        _build_missing_versions(desired, history, dimension, attributes, run_time),
        revise,
    )


def apply_mixed_types(
    staged: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    type1_columns: Sequence[str],
    run_time: datetime,
) -> Revision:
    """Apply each key's latest staged row as SCD Type 1 for ``type1_columns`` and Type 2 for the rest.

    Type 1 attributes are overwritten on all versions of the key, including closed ones.
    """
    type2_columns = [name for name in dimension.attributes if name not in type1_columns]
    latest_row = F.max_by(
        F.struct(*dimension.attributes), arrival(staged, dimension)
    ).alias("row")
    deduped = (
        staged.dropna(subset=[dimension.key]).groupBy(dimension.key).agg(latest_row)
    )
    desired = materialize(deduped.select(dimension.key, "row.*"))
    type1_values = {name: F.col(_DESIRED)[name] for name in type1_columns} | {
        ACTION: F.lit(UPDATED)
    }

    def revise(versions: DataFrame) -> DataFrame:
        joined = _join_desired(versions, desired, dimension)
        joined = update_where(
            joined, _differs_from_desired(type1_columns), type1_values
        )
        is_superseded = F.col("is_current") & _differs_from_desired(type2_columns)
        return close_where(joined, is_superseded, timestamp(run_time))

    new_versions = _build_missing_versions(
        desired, history, dimension, type2_columns, run_time
    )
    return Revision(new_versions, revise, reaches_closed=True)


def build_initial_versions(
    table: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build an open version for each key in ``table`` that has no history."""
    new_rows = get_latest_rows(anti_join(table, history, [dimension.key]), dimension)
    return new_rows.select(
        *dimension.columns, *validity_columns(F.col("update_timestamp"))
    )


def build_inferred_versions(
    facts: DataFrame, time_column: str, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build an inferred version with null attributes for each key with early-arriving facts.

    It is valid from the key's first fact until its first version, and is current if there is none.
    """
    key = dimension.key
    first_fact = F.col("first_fact")
    first_start = F.col("first_start")
    null_attributes = (
        F.lit(None).cast("string").alias(name) for name in dimension.attributes
    )
    return (
        facts.select(key, F.col(time_column).alias("fact_time"))
        .unionByName(history.select(key, "start_time"), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min("fact_time").alias("first_fact"),
            F.min("start_time").alias("first_start"),
        )
        .dropna(subset=[key, "first_fact"])
        .where(first_start.isNull() | (first_fact < first_start))
        .select(key, *null_attributes, *validity_columns(first_fact, first_start))
    )


def _join_desired(
    versions: DataFrame, desired: DataFrame, dimension: Dimension
) -> DataFrame:
    desired_structs = desired.select(
        dimension.key, F.struct(*dimension.attributes).alias(_DESIRED)
    )
    return skew_aware_lookup(versions, desired_structs, [dimension.key])


def _differs_from_desired(attributes: Sequence[str]) -> Column:
    desired = F.col(_DESIRED)
    return desired.isNotNull() & NullComparison.STRICT.differ(
        F.struct(*attributes), desired, attributes
    )


def _build_missing_versions(
    desired: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    compare_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Build open versions for desired rows with no current match on the key and ``compare_columns``."""
    join_keys = [dimension.key, *compare_columns]
    missing = anti_join(
        desired, history.where("is_current"), join_keys, nulls_match=True
    )
    return missing.select(*dimension.columns, *validity_columns(timestamp(run_time)))
