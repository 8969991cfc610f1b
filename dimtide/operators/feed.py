"""Derive change feeds, compute their net changes and replay them.

A change feed has its table's columns plus ``change_action`` and ``change_is_update``. An update is
a ``DELETE`` of the old values and an ``INSERT`` of the new ones, both flagged as an update.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.model import DELETE, INSERT, REVOKED, ROW_ID, Dimension
from dimtide.plans.joins import semi_join, anti_join
from dimtide.plans.ordered import order_groups_by_key, sum_before, total
from dimtide.plans.ranges import explode_range, repeat_rows


def is_insert() -> Column:
    return F.col("change_action") == INSERT


def is_delete() -> Column:
    return F.col("change_action") == DELETE


def is_revoked() -> Column:
    return F.col("change_action").startswith(REVOKED)


def _action_weight(action: str) -> Column:
    """Return 1 for rows with the given action, -1 for its revocation and 0 otherwise."""
    change_action = F.col("change_action")
    return (
        F.when(change_action == action, 1)
        .when(change_action == REVOKED + action, -1)
        .otherwise(0)
    )


def change_count_aggregates() -> list[Column]:
    """Return the ``rows_updated``, ``rows_inserted`` and ``rows_deleted`` aggregates for a feed."""
    is_update = F.col("change_is_update")
    return [
        F.zeroifnull(F.sum(F.when(is_update, _action_weight(INSERT)))).alias(
            "rows_updated"
        ),
        F.zeroifnull(F.sum(F.when(~is_update, _action_weight(INSERT)))).alias(
            "rows_inserted"
        ),
        F.zeroifnull(F.sum(F.when(~is_update, _action_weight(DELETE)))).alias(
            "rows_deleted"
        ),
    ]


def _union_with_sign(
    removed: DataFrame, added: DataFrame, columns: list[str]
) -> DataFrame:
    return removed.select(*columns, F.lit(-1).alias("_sign")).unionByName(
        added.select(*columns, F.lit(1).alias("_sign"))
    )


def diff_snapshots(old: DataFrame, new: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the change feed from ``old`` to ``new``, comparing them as multisets of full rows.

    Identical rows cancel out one-to-one. For each non-null key, the remaining old and new rows are
    paired in timestamp order, and each pair is flagged as an update.
    """
    columns = dimension.table_schema.names
    net_count = F.col("_surplus")
    num_added = F.greatest(net_count, F.lit(0))
    num_removed = F.greatest(-net_count, F.lit(0))
    differences = (
        order_groups_by_key(
            _union_with_sign(old, new, columns),
            [dimension.key],
            ["update_timestamp", *dimension.attributes],
            _surplus=F.sum("_sign"),
        )
        .where(net_count != 0)
        .add(
            added_before=sum_before(num_added),
            removed_before=sum_before(num_removed),
            all_added=total(num_added),
            all_removed=total(num_removed),
        )
    )
    remaining_matches = F.when(
        net_count > 0, F.col("all_removed") - F.col("added_before")
    ).otherwise(F.col("all_added") - F.col("removed_before"))
    is_update = F.col(dimension.key).isNotNull() & (F.col("_copy") <= remaining_matches)
    has_hot_key = differences.sliced is not None
    exploded = explode_range(
        differences.rows, F.lit(1), F.abs(net_count), "_copy", spread=has_hot_key
    )
    return exploded.select(
        *columns,
        F.when(net_count > 0, INSERT).otherwise(DELETE).alias("change_action"),
        is_update.alias("change_is_update"),
    )


def compute_net_changes(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Collapse the change feeds of multiple writes into one net change per row.

    Rows are tracked by row ID, so a delete followed by a reinsert is not treated as an update. Each
    intermediate state is inserted once and deleted once, so it cancels out.
    """
    columns = dimension.table_schema.names
    net_count = F.sum(_action_weight(INSERT) - _action_weight(DELETE))
    states = (
        feed.repartition(ROW_ID)
        .groupBy(ROW_ID, *columns)
        .agg(net_count.alias("_surplus"))
    )
    return states.where("_surplus != 0").select(
        *columns,
        F.when(F.col("_surplus") > 0, INSERT).otherwise(DELETE).alias("change_action"),
        (F.count("*").over(Window.partitionBy(ROW_ID)) > 1).alias("change_is_update"),
        ROW_ID,
    )


def compute_net_changes_by_key(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Like :func:`compute_net_changes`, but pair old and new rows by key when they lack row IDs."""
    sign = _action_weight(INSERT) - _action_weight(DELETE)
    return diff_snapshots(feed.where(sign < 0), feed.where(sign > 0), dimension)


def replay_feed(replica: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to ``replica``.

    Each ``DELETE`` removes one identical row and each ``INSERT`` adds one. Only rows matching a
    ``DELETE`` are grouped and counted; all others pass through unchanged.
    """
    columns = replica.columns
    deletes = feed.where(is_delete())
    matched = semi_join(replica, deletes, columns, nulls_match=True)
    net_counts = (
        _union_with_sign(deletes, matched, columns)
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("_copies"))
    )
    return (
        anti_join(replica, deletes, columns, nulls_match=True)
        .unionByName(repeat_rows(net_counts, "_copies"))
        .unionByName(feed.where(is_insert()).select(*columns))
    )
