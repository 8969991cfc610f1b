"""Queries that ingest landed CSV files into staging and run the downstream flows.

``landing_lines`` is the archive of the landing folder. Reports read it directly, while ingestion
jobs restore it to files on disk and load those.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide import customer
from dimtide.customer import (
    DIMENSION_TABLE,
    FILE_PATTERN,
    HISTORY_TABLE,
    LOADER,
    STAGING_TABLE,
    TYPE3_TABLE,
)
from dimtide.functions.csv import CsvFormat, regexp_full_match
from dimtide.functions.times import to_microseconds
from dimtide.jobs.loading import REJECT_SCHEMA
from dimtide.jobs.runs import read_run_log
from dimtide.jobs.saving import reject_table_name
from dimtide.model import CUSTOMER
from dimtide.plans.scratch import scratch_path
from dimtide.queries.inputs import (
    LINES,
    RUN_TIME,
    read_table,
    with_end_time_as_string,
    create_working_copy,
)
from dimtide.reports.files import (
    rank_files_by_time,
    list_file_sizes,
    summarize_load_status,
)
from dimtide.sources.archive import restore_files, choose_line_separator
from dimtide.sources.landing import LandingFolder
from dimtide.streaming.ingest import ingest_files
from dimtide.streaming.service import TaskService


def _read_selected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES).where(
        regexp_full_match(F.col("file_path"), FILE_PATTERN)
    )


def _restore_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    lines = read_table(spark, data_dir, LINES)
    landing = LandingFolder(
        scratch_path(spark), FILE_PATTERN, choose_line_separator(lines)
    )
    restore_files(lines, landing)
    return landing


def landed_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its size, modification time and whether it matches the file pattern."""
    return list_file_sizes(read_table(spark, data_dir, LINES), FILE_PATTERN)


def landed_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the files in each folder by filename timestamp and flag late-arriving files."""
    return rank_files_by_time(
        _read_selected_lines(spark, data_dir), customer.FILE_TIME_PATTERN
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's loaded and rejected line counts and whether its header matches the schema."""
    return summarize_load_status(
        _read_selected_lines(spark, data_dir), CUSTOMER, LOADER.csv_format
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that do not match the staging schema, with their rejection reason."""
    parsed = LOADER.parse(_read_selected_lines(spark, data_dir))
    rejected_lines = parsed.where(F.col("reason").isNotNull()).select(
        *REJECT_SCHEMA.names
    )
    with create_working_copy(spark, data_dir).transaction() as transaction:
        return transaction.append(
            reject_table_name(STAGING_TABLE), rejected_lines.distinct()
        )


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landed file into staging once, quarantine malformed lines and return the staging table.

    The stream tracks processed files, so subsequent runs load only new ones.
    Use the ``ingest`` command to run this job on your own folders.
    """
    warehouse = create_working_copy(spark, data_dir)
    ingest_files(
        warehouse, _restore_landing_folder(spark, data_dir), LOADER
    ).awaitTermination()
    return warehouse.read(STAGING_TABLE).select("file_path", *CUSTOMER.columns)


def ingest_quoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with CSV quoting enabled to preserve commas and quotes in addresses."""
    warehouse = create_working_copy(spark, data_dir)
    loader = replace(LOADER, csv_format=CsvFormat(quoting=True))
    ingest_files(
        warehouse, _restore_landing_folder(spark, data_dir), loader
    ).awaitTermination()
    return warehouse.read(STAGING_TABLE).select("file_path", *CUSTOMER.columns)


def bulk_copy_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append whole files to a populated staging table, rejecting any file with a malformed line.

    Rejected and loaded files are tracked in separate tables, so a rerun retries rejected files
    and skips loaded ones. Available as the ``backfill`` command.
    """
    warehouse = create_working_copy(spark, data_dir)
    with warehouse.transaction() as transaction:
        transaction.adopt(
            STAGING_TABLE,
            CUSTOMER.staging_schema,
            f"{data_dir}/{STAGING_TABLE}.parquet",
        )
    LOADER.copy_clean_files(
        warehouse, _restore_landing_folder(spark, data_dir), RUN_TIME
    )
    return warehouse.read(STAGING_TABLE).select("file_path", *CUSTOMER.columns)


def files_to_scd1_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files through staging into the SCD Type 1 dimension in arrival order.

    Malformed lines and lines without an ID are quarantined, and update and insert counts are
    recorded per load. Available as the ``ingest --then scd1-loads`` command.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE)
    landing = _restore_landing_folder(spark, data_dir)
    flow = customer.FLOWS["scd1-loads"]
    ingest_files(
        warehouse, landing, customer.KEYED_LOADER, then=flow
    ).awaitTermination()
    return warehouse.read(DIMENSION_TABLE)


def files_to_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new SCD Type 2 history from files via staging, a Type 1 dimension and its change feed.

    Each step commits atomically with its offset and log entry, so the tables return to a consistent
    state after any interruption. Available as the ``ingest --then scd2-loads`` command.
    """
    warehouse = create_working_copy(spark, data_dir)
    landing = _restore_landing_folder(spark, data_dir)
    flow = customer.FLOWS["scd2-loads"]
    ingest_files(
        warehouse, landing, customer.KEYED_LOADER, then=flow
    ).awaitTermination()
    return with_end_time_as_string(warehouse.read(HISTORY_TABLE))


def scheduled_task_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two minutes of the service that loads files and runs all five tasks; return its run log.

    Files that landed by the mean arrival time are loaded in the first minute and the rest in the
    second. The ``ingest`` rows report each load's loaded and rejected counts. The Type 3 task starts
    suspended and catches up once resumed. The ``serve`` command runs the same service in real time.
    """
    type4_sources = {
        customer.TYPE4_TABLE: DIMENSION_TABLE,
        customer.TYPE4_HISTORY_TABLE: HISTORY_TABLE,
    }
    warehouse = create_working_copy(
        spark, data_dir, DIMENSION_TABLE, HISTORY_TABLE, TYPE3_TABLE, **type4_sources
    )
    lines = read_table(spark, data_dir, LINES)
    landed_at = to_microseconds(F.col("landed_at"))
    is_early = landed_at <= F.lit(
        lines.agg(F.avg(landed_at.cast("decimal(20)"))).first()[0]
    )
    landing = LandingFolder(
        scratch_path(spark), FILE_PATTERN, choose_line_separator(lines)
    )
    service = TaskService(
        warehouse, landing, customer.KEYED_LOADER, customer.FLOWS["all"]
    )

    restore_files(lines.where(is_early), landing)
    service.suspend(customer.SCD3.name)
    service.run_once(RUN_TIME)
    restore_files(lines.where(~is_early), landing)
    service.resume(customer.SCD3.name, RUN_TIME)
    service.run_once(RUN_TIME + customer.INTERVAL)
    count_columns = "rows_updated", "rows_inserted", "rows_rejected"
    return read_run_log(warehouse).select(
        "task_name", "scheduled_time", "run_state", *count_columns, "message"
    )
