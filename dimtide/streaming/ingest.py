"""Streaming ingestion from a landing folder."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtide.jobs.flows import Flow
from dimtide.jobs.loading import Loader
from dimtide.jobs.runs import read_run_log, utc_now
from dimtide.sources.landing import LandingFolder, with_serial_numbers
from dimtide.sources.warehouse import Warehouse
from dimtide.streaming.triggers import start_stream


def _stream_name(loader: Loader) -> str:
    return f"ingest_{loader.staging}"


def ingest_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    loader: Loader,
    *,
    then: Flow | None = None,
    interval: str | None = None,
    now: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Load each new file into staging exactly once, running the ``then`` flow after each load."""
    with warehouse.transaction() as transaction:
        loader.create_tables(transaction)
    return start_stream(
        landing.stream(warehouse.spark),
        warehouse,
        _stream_name(loader),
        lambda transaction, df: loader.load(
            transaction, landing, with_serial_numbers(df)
        ),
        then=then,
        interval=interval,
        now=now,
    )


def get_ingest_totals(warehouse: Warehouse, loader: Loader) -> dict[str, object]:
    """Return the stream's load count, total loaded and rejected rows, and last load time."""
    ingest_runs = read_run_log(warehouse).where(
        F.col("task_name") == _stream_name(loader)
    )
    totals = ingest_runs.where(F.col("run_state") == "SUCCEEDED").agg(
        F.count("*").alias("loads"),
        F.sum("rows_inserted").alias("rows_loaded"),
        F.sum("rows_rejected").alias("rows_rejected"),
        F.max("completed_time").cast("string").alias("last_load"),
    )
    return totals.fillna(0).first().asDict()
