"""Maintain SCD Type 2 and Type 4 history by deriving a change set from a net feed and merging it.

A change set has the history columns plus ``dml_type``. ``I`` rows are versions to insert. ``U`` and
``D`` rows identify, by key and start time, an existing version to close after an update or delete.

Both SCD types rely on the source rows' ``update_timestamp``. An update whose timestamp is unchanged
or earlier leaves its key without a current version. ``reports.feed.find_merge_hazards`` detects
such rows in advance, and ``operators.versioning.restamp_changes`` applies a feed without that risk.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import explode_where
from dimtide.functions.times import timestamp
from dimtide.model import Dimension
from dimtide.operators.feed import is_delete, is_insert
from dimtide.operators.revision import (
    CLOSED_AT,
    Revision,
    make_close_rule,
    validity_columns,
)
from dimtide.plans.joins import lookup, filter_new_keys
from dimtide.plans.ordered import next_value, order_groups_by_key
from dimtide.plans.scratch import materialize


def _entries(feed: DataFrame, history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the feed's new rows and the current versions it closes, tagged with their DML type."""
    key = dimension.key
    is_update = F.col("change_is_update")
    keys_to_close = (
        feed.where(is_delete())
        .groupBy(key)
        .agg(
            F.bool_or(is_update).alias("_updated"),
            F.bool_or(~is_update).alias("_deleted"),
        )
    )
    current = lookup(history.where("is_current"), keys_to_close, [key], "inner")
    replaced = explode_where(
        current, "_cause", {"U": F.col("_updated"), "D": F.col("_deleted")}
    )
    replaced = replaced.select(
        key, "start_time", F.lit(False).alias("_is_new"), "_cause"
    )
    new_versions = feed.where(is_insert()).select(
        *dimension.columns,
        F.col("update_timestamp").alias("start_time"),
        F.lit(True).alias("_is_new"),
        F.when(is_update, "U").otherwise("I").alias("_cause"),
    )
    return new_versions.unionByName(replaced, allowMissingColumns=True)


def _as_change_set(entries: DataFrame, dimension: Dimension) -> DataFrame:
    return entries.select(
        *dimension.columns,
        *validity_columns(F.col("start_time"), F.col("_end")),
        F.when(F.col("_is_new"), "I").otherwise(F.col("_cause")).alias("dml_type"),
    ).distinct()


def type2_change_set(
    feed: DataFrame, history: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Build an SCD Type 2 change set in which each version ends when the next one starts.

    Deleted rows end at ``run_time``. A key's inserts are sequenced on their own, while its updates
    are sequenced together with the versions they replace.
    """
    change_type = F.col("_cause")
    start = F.col("start_time")
    successor = F.col("_successor")
    sequenced = order_groups_by_key(
        _entries(feed, history, dimension),
        [dimension.key],
        ["_cause", "start_time", "_is_new", *dimension.attributes],
        _copies=F.count("*"),
    ).add(_successor=next_value(F.struct(change_type, start)))
    end = F.when(change_type == "D", timestamp(run_time))
    end = end.when(successor["_cause"] == change_type, successor["start_time"])
    # A duplicate insert is its own successor, so it also produces a zero-length version.
    is_duplicate_insert = (change_type == "I") & (F.col("_copies") > 1)
    end_times = F.when(is_duplicate_insert, F.array(start, end)).otherwise(F.array(end))
    return _as_change_set(
        sequenced.rows.withColumn("_end", F.explode(end_times)), dimension
    )


def type4_change_set(
    feed: DataFrame, history: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Build an SCD Type 4 change set: new rows open versions, replaced ones end at ``run_time``."""
    end = F.when(~F.col("_is_new"), timestamp(run_time))
    return _as_change_set(
        _entries(feed, history, dimension).withColumn("_end", end), dimension
    )


def merge_change_set(
    history: DataFrame, change_set: DataFrame, dimension: Dimension
) -> Revision:
    """Merge a change set into the history, joining on key and start time.

    Matched ``U`` and ``D`` rows close the existing versions using the earliest end time. Unmatched
    ``I`` rows are inserted.
    """
    join_keys = [dimension.key, "start_time"]
    changes = materialize(change_set)
    is_new = F.col("dml_type") == "I"
    close_times = (
        changes.where(~is_new)
        .groupBy(*join_keys)
        .agg(F.min("end_time").alias(CLOSED_AT))
    )
    inserts = changes.where(is_new).drop("dml_type")
    new_versions = filter_new_keys(history, inserts, join_keys)
    return Revision(
        new_versions,
        make_close_rule(close_times, join_keys),
        reaches_closed=True,
        twins_on=join_keys,
    )
