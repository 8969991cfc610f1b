"""Queries that merge staged rows and edits into the current-state tables (SCD Types 1, 3 and 4)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import (
    DIMENSION_TABLE,
    HISTORY_TABLE,
    STAGING_TABLE,
    TYPE3_TABLE,
    TYPE4_HISTORY_TABLE,
    TYPE4_TABLE,
)
from dimtide.functions.rows import NullComparison
from dimtide.jobs.tables import apply_table_change
from dimtide.model import CUSTOMER, Dimension
from dimtide.operators.edits import merge_edits
from dimtide.operators.policies import MergePolicy, type1_policy
from dimtide.operators.upsert import merge_all_rows
from dimtide.queries.inputs import (
    EDITS,
    RUN_TIME,
    read_table,
    stream_table,
    create_working_copy,
)
from dimtide.reports.tables import union_tables
from dimtide.streaming.loads import merge_load_stream


def scd1_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed customers (SCD Type 1), log the row counts and clear staging.

    Nulls compare equal to empty strings. The merge and the staging truncation commit atomically, so a
    failed run logs its error and keeps the staged rows. To schedule it, ``run`` the ``scd1`` flow.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    customer.SCD1.run(warehouse, RUN_TIME)
    return warehouse.read(DIMENSION_TABLE)


def scd1_merge_null_unsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a standalone SCD Type 1 merge without clearing staging.

    Comparisons are not null-safe, so a change to or from null does not trigger an update on its own.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    staged = warehouse.read(STAGING_TABLE)
    policy = type1_policy(CUSTOMER, NullComparison.PLAIN)
    apply_table_change(
        warehouse,
        DIMENSION_TABLE,
        RUN_TIME,
        lambda target: merge_all_rows(target, staged, policy, RUN_TIME),
    )
    return warehouse.read(DIMENSION_TABLE)


def scd1_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an idempotent, null-safe SCD Type 1 upsert, deduplicating staging to the latest row per key."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    customer.SCD1_NULL_SAFE.run(warehouse, RUN_TIME)
    return warehouse.read(DIMENSION_TABLE)


def scd3_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an SCD Type 3 merge that keeps each updated customer's previous email, and clear staging.

    ``previous_email`` is overwritten on every update, even if only another attribute changed, but
    at most once per batch. To schedule it, ``run`` the ``scd3`` flow.
    """
    warehouse = create_working_copy(spark, data_dir, TYPE3_TABLE, STAGING_TABLE)
    customer.SCD3.run(warehouse, RUN_TIME)
    return warehouse.read(TYPE3_TABLE)


def scd3_previous_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an SCD Type 3 merge per load, updating ``old_street`` only when the street changes."""
    policy = MergePolicy(
        Dimension(CUSTOMER.key, ("first_name", "street", "city")),
        null_rule=None,
        previous={"street": "old_street"},
        shift_only_on_change=True,
    )
    task = replace(customer.SCD3_LOADS, target="customer_streets", policy=policy)
    warehouse = create_working_copy(spark, data_dir, STAGING_TABLE)
    with warehouse.transaction() as transaction:
        transaction.adopt(
            task.target, policy.table_schema, f"{data_dir}/{DIMENSION_TABLE}.parquet"
        )
    task.run(warehouse, RUN_TIME)
    return warehouse.read(task.target).select(
        CUSTOMER.key,
        "first_name",
        F.col("street").alias("current_street"),
        "old_street",
        "city",
    )


def scd4_current_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every staged customer into the SCD Type 4 current table with a new update timestamp.

    Staging is cleared in the same commit. To schedule it, ``run`` the ``scd4-current`` flow.
    """
    warehouse = create_working_copy(
        spark, data_dir, STAGING_TABLE, **{TYPE4_TABLE: DIMENSION_TABLE}
    )
    customer.SCD4.run(warehouse, RUN_TIME)
    return warehouse.read(TYPE4_TABLE)


def merge_edits_ordered_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each customer's latest logged insert, update or delete, unless the target row is newer."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    edits = read_table(spark, data_dir, EDITS)
    apply_table_change(
        warehouse,
        DIMENSION_TABLE,
        RUN_TIME,
        lambda target: merge_edits(target, edits, CUSTOMER, RUN_TIME, skip_stale=True),
    )
    return warehouse.read(DIMENSION_TABLE)


def stream_scd1_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of staging loads into the SCD Type 1 dimension.

    Each micro-batch is applied exactly once, with row counts logged and rows without an ID
    quarantined. Available as the ``stream-loads`` command.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    loads = stream_table(spark, data_dir, STAGING_TABLE)
    merge_load_stream(loads, warehouse, customer.SCD1_LOADS).awaitTermination()
    return warehouse.read(DIMENSION_TABLE)


def stream_scd3_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of loads into the SCD Type 3 dimension, setting ``previous_email`` on every update."""
    warehouse = create_working_copy(spark, data_dir, TYPE3_TABLE)
    loads = stream_table(spark, data_dir, STAGING_TABLE)
    merge_load_stream(loads, warehouse, customer.SCD3_LOADS).awaitTermination()
    return warehouse.read(TYPE3_TABLE)


def merge_counts_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog into the SCD Type 1 dimension and return update and insert counts per load."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    customer.FLOWS["scd1-loads"].run(warehouse, RUN_TIME)
    counts = warehouse.read(customer.CHANGE_COUNTS_TABLE)
    return counts.select(
        F.col("changed_at").alias("load_time"), "rows_updated", "rows_inserted"
    )


def all_types_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one staging batch to SCD Types 1 to 4 and return row counts per target.

    Staging is cleared once the last merge has consumed it, and a restart processes only the
    remaining targets. To schedule it, ``run`` the ``all`` flow.
    """
    type4_sources = {TYPE4_TABLE: DIMENSION_TABLE, TYPE4_HISTORY_TABLE: HISTORY_TABLE}
    warehouse = create_working_copy(
        spark,
        data_dir,
        STAGING_TABLE,
        DIMENSION_TABLE,
        HISTORY_TABLE,
        TYPE3_TABLE,
        **type4_sources,
    )
    flow = customer.FLOWS["all"]
    initial_snapshot = warehouse.snapshot()
    reports = {}
    for task, run in zip(flow.tasks, flow.run(warehouse, RUN_TIME), strict=True):
        rows_inserted = F.lit(run.counts.rows_inserted).cast("long")
        reports[task.name.removesuffix("_merge")] = initial_snapshot.read(
            task.target
        ).agg(
            F.count("*").alias("rows_before"),
            rows_inserted.alias("rows_inserted"),
            F.lit(run.counts.rows_updated).cast("long").alias("rows_updated"),
            (F.count("*") + rows_inserted).alias("rows_after"),
        )
    return union_tables(reports, "target_name")
