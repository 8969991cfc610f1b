"""Build dimensions and histories from a log of row-level edits.

An edit has an ``edit_id``, the key, the new attribute values, a ``dml_type`` (``D`` is a delete,
anything else a write) and the ``update_timestamp`` at which it takes effect. The highest
``edit_id`` wins timestamp ties. Edits with a null key are ignored, and duplicates are applied once.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import fields
from dimtide.model import Dimension
from dimtide.operators.dml import Delete, Insert, Update, apply_statements, update_where
from dimtide.operators.merge import SOURCE, InsertUnmatched, Keep, merge
from dimtide.operators.outcome import ACTION, DELETED, Outcome
from dimtide.operators.revision import Revision, close_where, validity_columns
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.ordered import (
    order_distinct_by_key,
    next_value,
    order_groups_by_key,
    min_after,
    previous,
)
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import skew_aware_lookup


def merge_edits(
    table: DataFrame,
    edits: DataFrame,
    dimension: Dimension,
    run_time: datetime,
    *,
    skip_stale: bool,
) -> Outcome:
    """Merge the latest edit for each key into the table as an upsert or delete.

    With ``skip_stale``, rows with a newer ``update_timestamp`` than that edit are left unchanged.
    """
    edit = F.col(SOURCE)
    is_delete = edit["dml_type"] == "D"
    values = {name: edit[name] for name in dimension.table_schema.names}
    has_changed = F.struct(*values) != F.struct(*fields(edit, values))
    stale_clauses = (
        [Keep(edit["update_timestamp"] < F.col("update_timestamp"))]
        if skip_stale
        else []
    )
    clauses = [
        *stale_clauses,
        Delete(is_delete),
        Update(has_changed, values),
        InsertUnmatched(values, ~is_delete),
    ]
    sort_key = F.struct("update_timestamp", "edit_id")
    return merge(table, edits, [dimension.key], clauses, run_time, last_by=sort_key)


def apply_edits(
    table: DataFrame, edits: DataFrame, dimension: Dimension, run_time: datetime
) -> Outcome:
    """Apply edits as sequential DML statements to a table without key constraints.

    ``I`` inserts a row, even with a null key. ``D`` deletes the key's rows, and any other type
    updates them. Apart from inserts, only each key's latest delete and latest update matter.
    """
    key = dimension.key
    columns = dimension.table_schema.names
    dml_type = F.col("dml_type")
    sort_key = F.struct("update_timestamp", "edit_id")
    row = F.struct(*columns)
    update = F.when(
        ~dml_type.isin("I", "D"), F.struct(sort_key.alias("turn"), row.alias("row"))
    )
    latest_edits = (
        edits.dropna(subset=[key])
        .groupBy(key)
        .agg(
            F.max(F.when(dml_type == "D", sort_key)).alias("_delete"),
            F.max(update).alias("_overwrite"),
        )
    )
    latest_edits = materialize(latest_edits)
    last_delete = F.col("_delete")
    last_update = F.col("_overwrite")
    inserts = skew_aware_lookup(
        edits.where(dml_type == "I").distinct(), latest_edits, [key]
    )
    inserts = inserts.where(last_delete.isNull() | (sort_key > last_delete))
    final_row = F.when(last_update["turn"] > sort_key, last_update["row"]).otherwise(
        row
    )
    statements = [
        Delete(last_delete.isNotNull()),
        Update(
            last_update["row"] != row,
            {name: last_update["row"][name] for name in columns},
        ),
        Insert(inserts.select(fields(final_row, columns))),
    ]
    joined = skew_aware_lookup(table, latest_edits, [key])
    return apply_statements(
        joined, statements, run_time, helpers=["_delete", "_overwrite"]
    )


def build_history_per_edit(edits: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a history with one version per write, each valid until the key's next edit."""
    valid_edits = edits.where(F.col(dimension.key).isNotNull())
    sequenced = order_distinct_by_key(
        valid_edits, [dimension.key], ["update_timestamp", "edit_id"]
    ).add(_end=next_value("update_timestamp"))
    return sequenced.rows.where(F.col("dml_type") != "D").select(
        "edit_id",
        *dimension.columns,
        *validity_columns(F.col("update_timestamp"), F.col("_end")),
    )


def build_history_per_change(edits: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a history in which only edits that change a key's state open or close a version."""
    state = F.col("edit.state")
    changes = (
        order_groups_by_key(
            _to_timed_edits(edits, dimension),
            [dimension.key],
            ["moment"],
            edit=F.max("edit"),
        )
        .add(state_before=previous(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .add(_end=next_value("moment"))
    )
    return _versions(changes.rows, dimension)


def replay_edits(
    new_edits: DataFrame, edit_log: DataFrame, history: DataFrame, dimension: Dimension
) -> Revision:
    """Incrementally update a :func:`build_history_per_change` history to match ``edit_log``.

    ``edit_log`` must include ``new_edits``. Each affected key is rebuilt from its earliest new edit
    onward, starting from the version effective just before it. Late-arriving edits therefore
    correct the existing history, no matter how old they are.
    """
    key, since = dimension.key, F.col("_since")
    affected_keys = materialize(
        new_edits.groupBy(key).agg(F.min("update_timestamp").alias("_since"))
    )
    # Unlike the per-key bound, this literal is pushed down to the scans, dropping old rows before
    # any join.
    lower_bound = F.lit(affected_keys.agg(F.min(since).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    is_recent = F.col("end_time") >= lower_bound
    is_superseded = F.col("end_time") >= since
    edit_log = edit_log.where(F.col("update_timestamp") >= lower_bound)
    base_versions = (
        lookup(history.where(is_recent), affected_keys, [key], "inner")
        .where(is_superseded & (F.col("start_time") < since))
        .withColumns({"update_timestamp": F.col("start_time"), "dml_type": F.lit("U")})
    )
    edits_to_replay = lookup(edit_log, affected_keys, [key], "inner").where(
        F.col("update_timestamp") >= since
    )
    rebuilt = build_history_per_change(
        edits_to_replay.unionByName(base_versions, allowMissingColumns=True), dimension
    )

    def delete_superseded(existing: DataFrame) -> DataFrame:
        return update_where(
            lookup(existing, affected_keys, [key]),
            is_superseded,
            {ACTION: F.lit(DELETED)},
        )

    return Revision(
        rebuilt, delete_superseded, reaches_closed=True, may_change=is_recent
    )


def splice_edits(
    edits: DataFrame, history: DataFrame, dimension: Dimension
) -> Revision:
    """Insert edits into an existing history at their effective times.

    An existing version is closed at the first edit within its validity interval. A new version is
    valid until the key's next edit or next existing version starts, whichever comes first.
    """
    key, close_time = dimension.key, F.col("_cut")
    version_starts = semi_join(history, edits, [key]).select(
        key, F.col("start_time").alias("moment")
    )
    change_points = _to_timed_edits(edits, dimension).unionByName(
        version_starts, allowMissingColumns=True
    )
    edit_time = F.when(F.col("edit").isNotNull(), F.col("moment"))
    timeline = materialize(
        order_groups_by_key(change_points, [key], ["moment"], edit=F.max("edit"))
        .add(_end=next_value("moment"), next_edit=min_after(edit_time))
        .rows.withColumn("_cut", F.coalesce(edit_time, "next_edit"))
    )
    close_times = timeline.where(close_time.isNotNull()).select(
        key, F.col("moment").alias("start_time"), close_time
    )

    def close_versions(existing: DataFrame) -> DataFrame:
        joined = skew_aware_lookup(existing, close_times, [key, "start_time"])
        return close_where(joined, close_time < F.col("end_time"), close_time)

    return Revision(_versions(timeline, dimension), close_versions, reaches_closed=True)


def _to_timed_edits(edits: DataFrame, dimension: Dimension) -> DataFrame:
    """Select key, ``moment`` and an ``edit`` struct of ID and new ``state`` (null for deletes)."""
    state = F.when(F.col("dml_type") != "D", F.struct(*dimension.attributes))
    return edits.where(F.col(dimension.key).isNotNull()).select(
        dimension.key,
        F.col("update_timestamp").alias("moment"),
        F.struct("edit_id", state.alias("state")).alias("edit"),
    )


def _versions(timeline: DataFrame, dimension: Dimension) -> DataFrame:
    state = F.col("edit.state")
    return timeline.where(state.isNotNull()).select(
        dimension.key,
        *fields(state, dimension.attributes),
        *validity_columns(F.col("moment"), F.col("_end")),
    )
