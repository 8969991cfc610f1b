"""Queries that derive, inspect and consume change feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import (
    DIMENSION_TABLE,
    CHANGE_FEED_TABLE,
    HISTORY_TABLE,
    REPLICA_TABLE,
    STAGING_TABLE,
)
from dimtide.jobs.log_reader import LogReader
from dimtide.jobs.saving import enable_change_feed
from dimtide.model import CUSTOMER
from dimtide.operators.edits import merge_edits
from dimtide.operators.feed import diff_snapshots
from dimtide.queries.inputs import (
    EDITS,
    FEED,
    RUN_TIME,
    SNAPSHOT,
    rename_key_counts,
    read_table,
    read_tables,
    stream_table,
    create_working_copy,
)
from dimtide.reports.feed import (
    get_attribute_changes,
    find_merge_hazards,
    count_by_change_type,
)
from dimtide.reports.tables import union_tables
from dimtide.streaming.totals import start_edit_rates_stream

_READER_STEPS = (
    ("peek", datetime(2024, 1, 15)),
    ("consume", datetime(2024, 1, 15)),
    ("consume", datetime(2024, 1, 15)),
    ("reset", datetime(2024, 2, 1)),
    ("peek", datetime(2024, 2, 15)),
    ("consume", datetime(2024, 3, 1)),
)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two dimension snapshots into a row-level change feed, allowing duplicate keys."""
    old_df, new_df = read_tables(spark, data_dir, DIMENSION_TABLE, SNAPSHOT)
    return diff_snapshots(old_df, new_df, CUSTOMER)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed that an SCD type 1 merge writes along with the dimension."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    with warehouse.transaction() as transaction:
        enable_change_feed(transaction, DIMENSION_TABLE)
    customer.SCD1.run(warehouse, RUN_TIME)
    return warehouse.read(CHANGE_FEED_TABLE).drop("changed_at", "change_row_id")


def net_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each customer's edits into the net change seen by the feed's next consumer."""
    target, edits = read_tables(spark, data_dir, DIMENSION_TABLE, EDITS)
    result = merge_edits(target, edits, CUSTOMER, RUN_TIME, skip_stale=False)
    return result.feed.drop("changed_at", "change_row_id")


def feed_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending feed rows by change type."""
    return rename_key_counts(
        count_by_change_type(read_table(spark, data_dir, FEED), CUSTOMER.key)
    )


def feed_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the feed's updates, with one row per changed attribute."""
    return get_attribute_changes(read_table(spark, data_dir, FEED), CUSTOMER)


def feed_hazard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that would lose a change, have no version to close or cause overlaps."""
    feed, history = read_tables(spark, data_dir, FEED, HISTORY_TABLE)
    return find_merge_hazards(feed, history, CUSTOMER.key)


def feed_apply_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica of the dimension by consuming the change feed."""
    warehouse = create_working_copy(
        spark, data_dir, **{REPLICA_TABLE: DIMENSION_TABLE, CHANGE_FEED_TABLE: FEED}
    )
    customer.REPLICATE.run(warehouse, RUN_TIME)
    return warehouse.read(REPLICA_TABLE)


def feed_consume_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending and delivered counts for each peek, consume and reset on a growing log.

    Every step creates a new reader, which restores its offset from the warehouse.
    """
    warehouse = create_working_copy(spark, data_dir)
    log = read_table(spark, data_dir, EDITS)
    step_metrics, delivered_total = {}, 0
    for step_no, (action, now) in enumerate(_READER_STEPS, start=1):
        reader = LogReader(
            warehouse, log, arrival="received_at", target="delivered_edits"
        )
        pending = reader.peek(now, ["edit_id", CUSTOMER.key])
        if action == "consume":
            delivered_total += reader.consume(now).counts.rows_inserted
        elif action == "reset":
            reader.reset(now)
        step_metrics[step_no] = pending.agg(
            F.lit(action).alias("step_kind"),
            F.count("*").alias("pending_edits"),
            F.count_distinct(CUSTOMER.key).alias("pending_customers"),
            F.lit(delivered_total).cast("long").alias("delivered_total"),
        )
    return union_tables(step_metrics, "step_no")


def stream_edit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed edits by hour and type, including how many arrived over a minute late."""
    warehouse = create_working_copy(spark, data_dir)
    table_name = "edit_rates"
    start_edit_rates_stream(
        stream_table(spark, data_dir, EDITS), warehouse, table_name
    ).awaitTermination()
    return warehouse.read(table_name)
