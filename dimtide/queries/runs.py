"""Run log queries for monitoring scheduled tasks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.customer import (
    DIMENSION_TABLE,
    FLOWS,
    HISTORY_TABLE,
    INTERVAL,
    SCD1,
    SCD3,
    SCD4,
    STAGING_TABLE,
)
from dimtide.functions.times import seconds_between, timestamp
from dimtide.jobs.flows import Schedule
from dimtide.jobs.runs import read_run_log
from dimtide.queries.inputs import RUN_TIME, RUNS, read_table, create_working_copy
from dimtide.reports import runs


def next_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled runs with the seconds remaining until each is due."""
    return runs.get_upcoming_runs(read_table(spark, data_dir, RUNS), RUN_TIME)


def live_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three minutes of a schedule with a late load, a pause and a suspension.

    Returns the run log, with each run's outcome and the next run of each task that is not suspended.
    """
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLE, HISTORY_TABLE)
    schedule = Schedule(warehouse, FLOWS["scd2-cycle"], INTERVAL)
    merge_task, history_task = (task.name for task in schedule.flow.tasks)
    staged = read_table(spark, data_dir, STAGING_TABLE)
    is_early = F.col("load_time") < timestamp(datetime(2024, 2, 1))

    def append_to_staging(df: DataFrame) -> None:
        if not df.isEmpty():
            with warehouse.transaction() as transaction:
                transaction.append(STAGING_TABLE, df)

    def offset_run_time(seconds: int) -> datetime:
        return RUN_TIME + timedelta(seconds=seconds)

    warehouse.create_if_missing(STAGING_TABLE, staged.schema)
    append_to_staging(staged.where(is_early))
    schedule.tick(offset_run_time(0))
    append_to_staging(staged.where(~is_early))
    schedule.suspend(history_task)
    schedule.tick(offset_run_time(60))
    schedule.resume(history_task, offset_run_time(90))
    schedule.tick(offset_run_time(120))
    schedule.suspend(merge_task)

    seconds_remaining = seconds_between(
        timestamp(offset_run_time(140)), F.col("scheduled_time")
    )
    return read_run_log(warehouse).select(
        "task_name",
        "scheduled_time",
        "run_state",
        "rows_updated",
        "rows_inserted",
        F.when(F.col("run_state") == "SCHEDULED", seconds_remaining).alias(
            "next_run_seconds"
        ),
    )


def task_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes per task, including errors reported as success and runs over a minute."""
    return runs.summarize_task_health(read_table(spark, data_dir, RUNS), INTERVAL)


def task_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a task scheduled every minute missed runs."""
    return runs.find_schedule_gaps(read_table(spark, data_dir, RUNS), INTERVAL)


def task_staging_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping runs of tasks that truncate the same staging table and can race for input."""
    shared_staging_tasks = [SCD1.name, SCD3.name, SCD4.name]
    return runs.find_overlapping_runs(
        read_table(spark, data_dir, RUNS), shared_staging_tasks, RUN_TIME
    )
