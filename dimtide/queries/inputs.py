"""Helpers for reading input tables from a data directory and formatting query results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.customer import DIMENSION_TABLE, HISTORY_TABLE, STAGING_TABLE, TYPE3_TABLE
from dimtide.functions.times import format_timestamp
from dimtide.model import CUSTOMER
from dimtide.plans.scratch import scratch_path
from dimtide.sources.warehouse import Warehouse

RUN_TIME = datetime(2024, 3, 1)
"""Run timestamp shared by all queries, fixed to make results reproducible."""

LINES = "landing_lines"
FEED = "customer_changes"
SNAPSHOT = "customer_snapshot"
EDITS = "customer_edits"
PURCHASES = "purchases"
RUNS = "task_runs"
EVENTS = "events"

_RECORD_SCHEMA = ", ".join(
    [f"{CUSTOMER.key} bigint", *(f"{name} string" for name in CUSTOMER.attributes)]
)
_ROW_SCHEMA = f"{_RECORD_SCHEMA}, update_timestamp timestamp_ntz"

SCHEMAS = {
    LINES: "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz",
    STAGING_TABLE: f"row_seq bigint, {_RECORD_SCHEMA}, load_time timestamp_ntz",
    DIMENSION_TABLE: _ROW_SCHEMA,
    SNAPSHOT: _ROW_SCHEMA,
    TYPE3_TABLE: _ROW_SCHEMA.replace(
        "email string", "email string, previous_email string"
    ),
    HISTORY_TABLE: f"{_RECORD_SCHEMA}, start_time timestamp_ntz, end_time timestamp_ntz, is_current boolean",
    FEED: f"{_ROW_SCHEMA}, change_action string, change_is_update boolean, change_row_id bigint",
    EDITS: f"""edit_id bigint, {_RECORD_SCHEMA}, dml_type string,
        update_timestamp timestamp_ntz, received_at timestamp_ntz""",
    PURCHASES: """purchase_id bigint, customer_id bigint,
        purchased_at timestamp_ntz, amount decimal(12,2)""",
    RUNS: """run_id bigint, deployment string, task_name string, run_state string,
        scheduled_time timestamp_ntz, started_time timestamp_ntz, completed_time timestamp_ntz,
        message string""",
    EVENTS: "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The streaming file source only accepts a single file if its path is a glob pattern.
    glob = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).parquet(glob)


def create_working_copy(
    spark: SparkSession, data_dir: str, *names: str, **aliases: str
) -> Warehouse:
    """Create a scratch warehouse initialised from the given input tables, without copying data.

    ``aliases`` maps additional table names to their source tables.
    """
    warehouse = Warehouse(spark, scratch_path(spark))
    with warehouse.transaction() as transaction:
        for table, source in ({name: name for name in names} | aliases).items():
            schema = read_table(spark, data_dir, source).schema
            transaction.adopt(table, schema, f"{data_dir}/{source}.parquet")
    return warehouse


def with_end_time_as_string(versions: DataFrame) -> DataFrame:
    """Format ``end_time`` as a string, since its open-ended sentinel overflows pandas and Arrow timestamps."""
    return versions.withColumn("end_time", format_timestamp(F.col("end_time")))


def rename_key_counts(report: DataFrame) -> DataFrame:
    """Rename a report's generic key count columns to their customer-specific names."""
    return report.withColumnsRenamed(
        {"keys": "customers", "keys_so_far": "customers_so_far"}
    )
