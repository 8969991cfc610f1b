"""Health reports for scheduled tasks, based on a log with one row per run.

The log has ``run_id``, ``deployment``, ``task_name``, ``run_state``, ``scheduled_time``,
``started_time``, ``completed_time`` and ``message``, as returned by ``jobs.runs.read_run_log``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import to_microseconds, seconds_between, timestamp
from dimtide.plans.joins import lookup
from dimtide.plans.ordered import (
    order_distinct_by_key,
    next_value,
    order_by_key,
    position,
    sum_before,
)
from dimtide.plans.ranges import explode_range
from dimtide.plans.scratch import materialize

_TASK_KEY = ["deployment", "task_name"]
_COUNTS_MESSAGE_PATTERN = r"\Aupdated=([0-9]{1,9}) inserted=([0-9]{1,9})\z"


def get_upcoming_runs(runs: DataFrame, now: datetime) -> DataFrame:
    """Return scheduled runs with the seconds until each is due, numbered per deployment."""
    scheduled = runs.where(F.col("run_state") == "SCHEDULED").withColumn(
        "newest_first", -to_microseconds(F.col("completed_time"))
    )
    ordered = order_by_key(
        scheduled, ["deployment"], ["newest_first", "scheduled_time", "run_id"]
    )
    return ordered.add(list_position=position()).rows.select(
        "run_id",
        *_TASK_KEY,
        "run_state",
        "scheduled_time",
        timestamp(now).alias("checked_at"),
        seconds_between(timestamp(now), F.col("scheduled_time")).alias(
            "next_run_seconds"
        ),
        "list_position",
    )


def summarize_task_health(runs: DataFrame, interval: timedelta) -> DataFrame:
    """Summarize outcomes per task. A successful run with an error message is a hidden failure."""
    state = F.col("run_state")
    message = F.coalesce("message", F.lit(""))
    succeeded = state == "SUCCEEDED"
    is_error = message.startswith("error:")
    duration = F.col("completed_time") - F.col("started_time")

    def sum_reported_rows(group: int) -> Column:
        count = F.regexp_extract(message, _COUNTS_MESSAGE_PATTERN, group).cast("long")
        return F.sum(
            F.when(succeeded & message.rlike(_COUNTS_MESSAGE_PATTERN), count).otherwise(
                0
            )
        )

    return runs.groupBy(*_TASK_KEY).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded & ~is_error).alias("succeeded"),
        F.count_if(state == "FAILED").alias("failed"),
        F.count_if(state == "SKIPPED").alias("skipped"),
        F.count_if(succeeded & is_error).alias("hidden_failures"),
        F.count_if(duration > F.lit(interval)).alias("overruns"),
        sum_reported_rows(1).alias("rows_updated"),
        sum_reported_rows(2).alias("rows_inserted"),
        F.max(F.when(succeeded & ~is_error, F.col("completed_time"))).alias(
            "last_success"
        ),
    )


def find_schedule_gaps(runs: DataFrame, interval: timedelta) -> DataFrame:
    """Find gaps between consecutive scheduled times in which a task missed at least one run."""
    times = runs.select(*_TASK_KEY, F.col("scheduled_time").alias("gap_start"))
    gaps = order_distinct_by_key(times, _TASK_KEY, ["gap_start"]).add(
        gap_end=next_value("gap_start")
    )
    intervals = F.call_function(
        "div", F.col("gap_end") - F.col("gap_start"), F.lit(interval)
    )
    return gaps.rows.withColumn("missed_runs", intervals - 1).where(
        F.col("missed_runs") > 0
    )


def find_overlapping_runs(
    runs: DataFrame, tasks: Sequence[str], now: datetime
) -> DataFrame:
    """Find pairs of overlapping runs of different ``tasks`` within a deployment.

    An incomplete run is treated as ending at ``now``. Each task's runs are numbered by start time,
    so those that start during a given run form a contiguous range. The join produces only actual
    overlaps, regardless of the number or duration of runs in a deployment.
    """
    indexed_runs = materialize(_count_runs_started_before(runs, tasks, now))
    task_pairs = indexed_runs.select(
        "*", F.posexplode("before_start").alias("rival", "passed")
    ).where(F.col("rival") != F.col("task"))
    earlier = explode_range(
        task_pairs, F.col("passed") + 1, F.get("before_end", "rival"), "number"
    )
    later = indexed_runs.select(
        "deployment",
        F.col("task").alias("rival"),
        (F.get("before_start", "task") + 1).alias("number"),
        F.col("run").alias("later_run"),
    )
    run_a = F.least("run", "later_run")
    run_b = F.greatest("run", "later_run")
    return lookup(earlier, later, ["deployment", "rival", "number"], "inner").select(
        run_a["run_id"].alias("run_id_a"),
        run_b["run_id"].alias("run_id_b"),
        "deployment",
        run_a["task_name"].alias("task_a"),
        run_b["task_name"].alias("task_b"),
        F.col("later_run.start").alias("overlap_start"),
        F.least("run.end", "later_run.end").alias("overlap_end"),
    )


def _count_runs_started_before(
    runs: DataFrame, tasks: Sequence[str], now: datetime
) -> DataFrame:
    """For each ``run``, count the runs per task that started ``before_start`` and ``before_end``."""
    end = F.coalesce("completed_time", timestamp(now))
    task_name = F.col("task_name")
    # Ends sort before starts with the same timestamp, so back-to-back runs do not overlap.
    bounds = F.posexplode(F.array(end, "started_time")).alias("is_start", "moment")
    events = runs.where(task_name.isin(*tasks) & (F.col("started_time") < end)).select(
        *_TASK_KEY, "run_id", bounds
    )
    start_counts = {
        f"begun_{index}": sum_before(F.when(task_name == task, F.col("is_start")))
        for index, task in enumerate(tasks)
    }
    timeline = order_by_key(
        events, ["deployment"], ["moment", "is_start", "run_id"]
    ).add(**start_counts)
    run = F.struct(
        "run_id",
        task_name,
        F.min("moment").alias("start"),
        F.max("moment").alias("end"),
    )
    return (
        timeline.rows.groupBy(*_TASK_KEY, "run_id")
        .agg(
            run.alias("run"),
            (F.array_position(F.lit(list(tasks)), task_name) - 1)
            .cast("int")
            .alias("task"),
            F.array(*map(F.min, start_counts)).alias("before_start"),
            F.array(*map(F.max, start_counts)).alias("before_end"),
        )
        .drop("task_name", "run_id")
    )
