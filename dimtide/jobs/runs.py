"""Run a job in a single transaction and record the result in the run log."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime
from operator import add
from time import time_ns

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.sources.warehouse import Transaction, Warehouse

_RUN_LOG_SCHEMA = """
    run_id bigint, task_name string, run_state string,
    scheduled_time timestamp_ntz, started_time timestamp_ntz, completed_time timestamp_ntz,
    message string,
    rows_updated bigint, rows_inserted bigint, rows_deleted bigint, rows_rejected bigint
"""


@dataclass(frozen=True)
class Counts:
    rows_updated: int = 0
    rows_inserted: int = 0
    rows_deleted: int = 0
    rows_rejected: int = 0

    def __add__(self, other: "Counts") -> "Counts":
        return Counts(*map(add, astuple(self), astuple(other)))


@dataclass(frozen=True)
class Run:
    """The result of a run: ``SUCCEEDED``, ``SKIPPED`` (no input) or ``FAILED``."""

    task_name: str
    run_state: str
    counts: Counts = Counts()
    error: str | None = None

    @property
    def message(self) -> str:
        if self.error is not None:
            return f"error: {self.error}"
        return (
            f"updated={self.counts.rows_updated} inserted={self.counts.rows_inserted}"
        )


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def logged_run(
    warehouse: Warehouse,
    name: str,
    run_time: datetime,
    job: Callable[[Transaction], Counts | None],
) -> Run:
    """Run ``job`` and commit its changes and log entry atomically.

    ``job`` returns None if it had no input. On failure, only the log entry is committed and the
    exception is re-raised.
    """
    started_at = utc_now()

    def build_log_entry(result: Run) -> dict[str, object]:
        return {
            "run_id": time_ns(),
            "task_name": result.task_name,
            "run_state": result.run_state,
            "scheduled_time": run_time.isoformat(),
            "started_time": started_at.isoformat(),
            "completed_time": utc_now().isoformat(),
            "message": result.message,
            **asdict(result.counts),
        }

    try:
        with warehouse.transaction() as transaction:
            counts = job(transaction)
            result = (
                Run(name, "SKIPPED")
                if counts is None
                else Run(name, "SUCCEEDED", counts)
            )
            transaction.note = build_log_entry(result)
    except Exception as error:
        summary = f"{type(error).__name__}: {error}".partition("\n")[0]
        with warehouse.transaction() as transaction:
            transaction.note = build_log_entry(Run(name, "FAILED", error=summary))
        raise
    return result


def log_next_runs(
    warehouse: Warehouse, task_names: Sequence[str], due_at: datetime | None
) -> None:
    """Log each task's next run as ``SCHEDULED``, or clear it if ``due_at`` is None."""
    entry = {"run_state": "SCHEDULED", "scheduled_time": due_at and due_at.isoformat()}
    runs = enumerate(task_names, time_ns())
    warehouse.leave_notes(
        [entry | {"run_id": run_id, "task_name": name} for run_id, name in runs]
    )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return past runs with their row counts and each task's next run, for ``reports.runs``."""
    log_df = warehouse.read_notes(_RUN_LOG_SCHEMA)
    is_scheduled = F.col("run_state") == "SCHEDULED"
    latest_entry = F.max_by(F.struct(*log_df.columns), "run_id").alias("plan")
    scheduled_df = (
        log_df.where(is_scheduled)
        .groupBy("task_name")
        .agg(latest_entry)
        .select("plan.*")
    )
    runs_df = log_df.where(~is_scheduled).union(
        scheduled_df.dropna(subset="scheduled_time")
    )
    return runs_df.withColumn("deployment", F.lit(warehouse.root))
