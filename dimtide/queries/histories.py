"""Queries that build and maintain SCD type 2 and type 4 history tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import (
    DIMENSION_TABLE,
    HISTORY_TABLE,
    STAGING_TABLE,
    TYPE4_HISTORY_TABLE,
    TYPE4_TABLE,
)
from dimtide.functions.times import timestamp
from dimtide.jobs.flows import Flow
from dimtide.jobs.histories import StoredHistory
from dimtide.jobs.tables import apply_table_change
from dimtide.jobs.tasks import FeedTask, MergeChangeSet
from dimtide.model import CUSTOMER
from dimtide.operators.edits import apply_edits
from dimtide.operators.events import state_intervals
from dimtide.queries.inputs import (
    EDITS,
    EVENTS,
    FEED,
    PURCHASES,
    RUN_TIME,
    SNAPSHOT,
    read_table,
    stream_table,
    with_end_time_as_string,
    create_working_copy,
)
from dimtide.streaming.edits import start_history_stream
from dimtide.streaming.loads import merge_load_stream


def _consume_feed(spark: SparkSession, data_dir: str, task: FeedTask) -> DataFrame:
    warehouse = create_working_copy(
        spark, data_dir, **{task.target: HISTORY_TABLE, task.source: FEED}
    )
    task.run(warehouse, RUN_TIME)
    return with_end_time_as_string(warehouse.read(task.target))


def _preview_change_set(
    spark: SparkSession, data_dir: str, task: MergeChangeSet, view_name: str
) -> DataFrame:
    warehouse = create_working_copy(
        spark, data_dir, **{task.target: HISTORY_TABLE, task.source: FEED}
    )
    Flow([task]).install(warehouse)
    task.offer_view(warehouse, view_name, lambda: RUN_TIME)
    return with_end_time_as_string(spark.table(view_name))


def _stored_history(spark: SparkSession, data_dir: str) -> StoredHistory:
    return StoredHistory(
        create_working_copy(spark, data_dir, HISTORY_TABLE), HISTORY_TABLE, CUSTOMER
    )


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions a type 2 run would insert and close; register a view of this name."""
    return _preview_change_set(
        spark, data_dir, customer.SCD2_HISTORY, "scd2_change_set"
    )


def scd4_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions a type 4 run would insert and close; register a view of this name."""
    return _preview_change_set(
        spark, data_dir, customer.SCD4_HISTORY, "scd4_change_set"
    )


def scd2_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed as SCD type 2, closing each superseded version at its successor's start time.

    Applying a feed twice would close the versions it has just opened, so it is marked as consumed
    in the commit that writes the history. To schedule it, ``run`` the flow ``scd2-history``.
    """
    return _consume_feed(spark, data_dir, customer.SCD2_HISTORY)


def scd2_history_several_writes(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 1, 21), datetime(2024, 2, 10)),
) -> DataFrame:
    """Apply the edits to the dimension in several batches, then version each row's net change.

    Deleting and reinserting a customer does not count as an update. The batch boundaries,
    ``cutoffs``, do not affect the result.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, HISTORY_TABLE)
    flow = customer.FLOWS["scd2-history"]
    edits = read_table(spark, data_dir, EDITS)
    flow.install(warehouse)
    cutoff_flags = (
        (F.col("update_timestamp") >= timestamp(ts)).cast("int") for ts in cutoffs
    )
    batch_id_col = sum(cutoff_flags, F.lit(0))
    for batch_id in range(len(cutoffs) + 1):
        batch = edits.where(batch_id_col == batch_id)
        apply_batch = partial(
            apply_edits, edits=batch, dimension=CUSTOMER, run_time=RUN_TIME
        )
        apply_table_change(warehouse, DIMENSION_TABLE, RUN_TIME, apply_batch)
    flow.run(warehouse, RUN_TIME)
    return with_end_time_as_string(warehouse.read(HISTORY_TABLE))


def scd4_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed as SCD type 4, closing each superseded version at the run time.

    The feed is consumed in the same commit. To schedule it, ``run`` the flow ``scd4-history``.
    """
    return _consume_feed(spark, data_dir, customer.SCD4_HISTORY)


def scd2_history_restamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed, keeping one current version despite stale timestamps and late or repeat rows."""
    return _consume_feed(spark, data_dir, customer.SCD2_RESTAMPED)


def staging_to_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle: merge staging into the dimension and record its changes as versions.

    The merge writes its feed along with the dimension, so a failure between the two steps loses no
    changes. Rows with a null id are quarantined. To schedule it, ``run`` the flow ``scd2-cycle``.
    """
    warehouse = create_working_copy(
        spark, data_dir, STAGING_TABLE, DIMENSION_TABLE, HISTORY_TABLE
    )
    customer.FLOWS["scd2-cycle"].run(warehouse, RUN_TIME)
    return with_end_time_as_string(warehouse.read(HISTORY_TABLE))


def staging_to_scd4_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain type 4 current and history tables from a stream of loads, and return the history."""
    warehouse = create_working_copy(
        spark,
        data_dir,
        **{TYPE4_TABLE: DIMENSION_TABLE, TYPE4_HISTORY_TABLE: HISTORY_TABLE}
    )
    loads = stream_table(spark, data_dir, STAGING_TABLE)
    merge_load_stream(
        loads, warehouse, *customer.FLOWS["scd4-loads"].tasks
    ).awaitTermination()
    return with_end_time_as_string(warehouse.read(TYPE4_HISTORY_TABLE))


def stream_scd2_from_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a type 2 history from streamed edits that may be late, duplicated or out of order."""
    warehouse = create_working_copy(spark, data_dir)
    edits = stream_table(spark, data_dir, EDITS)
    start_history_stream(edits, warehouse, HISTORY_TABLE, CUSTOMER).awaitTermination()
    return with_end_time_as_string(warehouse.read(HISTORY_TABLE))


def scd2_late_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and backdated edits into the history, splitting the affected versions."""
    history = _stored_history(spark, data_dir)
    history.splice(read_table(spark, data_dir, EDITS), RUN_TIME)
    return with_end_time_as_string(history.read())


def snapshot_to_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history from a full snapshot, detecting new, changed and deleted customers."""
    history = _stored_history(spark, data_dir)
    history.apply_snapshot(read_table(spark, data_dir, SNAPSHOT), RUN_TIME)
    return with_end_time_as_string(history.read())


def mixed_type1_type2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite names and email on all versions (type 1) and version address changes (type 2)."""
    history = _stored_history(spark, data_dir)
    staged = read_table(spark, data_dir, STAGING_TABLE)
    history.apply_mixed_types(staged, ["first_name", "last_name", "email"], RUN_TIME)
    return with_end_time_as_string(history.read())


def history_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an initial version for customers who predate change data capture."""
    history = _stored_history(spark, data_dir)
    history.seed(read_table(spark, data_dir, DIMENSION_TABLE), RUN_TIME)
    return with_end_time_as_string(history.read())


def history_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a placeholder version for each customer with a purchase before their first version."""
    history = _stored_history(spark, data_dir)
    history.infer_members(
        read_table(spark, data_dir, PURCHASES), "purchased_at", RUN_TIME
    )
    return with_end_time_as_string(history.read())


def history_from_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the edit log, creating a version for every insert and update."""
    history = StoredHistory(
        create_working_copy(spark, data_dir), HISTORY_TABLE, CUSTOMER
    )
    history.rebuild(read_table(spark, data_dir, EDITS), RUN_TIME)
    return with_end_time_as_string(history.read())


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by merging consecutive versions with identical attributes."""
    history = _stored_history(spark, data_dir)
    history.compact(RUN_TIME)
    return with_end_time_as_string(history.read())


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove overlaps and duplicate current versions, quarantining the dropped rows."""
    history = _stored_history(spark, data_dir)
    history.repair(RUN_TIME)
    return with_end_time_as_string(history.read())


def event_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a type 2 history per user, with one interval for each run of the same event type."""
    events = read_table(spark, data_dir, EVENTS)
    return with_end_time_as_string(
        state_intervals(
            events, key="user_id", time="ts", tie_break="event_id", state="event_type"
        )
    )
