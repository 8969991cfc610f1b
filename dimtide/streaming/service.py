"""Long-running service that ingests files as they land and runs a flow at a fixed interval."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtide.jobs.flows import Flow, Schedule, get_task_status
from dimtide.jobs.loading import Loader
from dimtide.jobs.runs import Run, utc_now
from dimtide.plans.scratch import scratch_path
from dimtide.sources.landing import LandingFolder
from dimtide.sources.warehouse import Warehouse
from dimtide.streaming.ingest import ingest_files, get_ingest_totals

logger = logging.getLogger(__name__)


class TaskService:
    """Runs two streaming queries: one ingests the landing folder, the other schedules the flow.

    The scheduler fires whether or not files arrive, so resumed tasks catch up, failed tasks are
    retried, and direct changes to a dimension propagate to its history.
    """

    def __init__(
        self, warehouse: Warehouse, landing: LandingFolder, loader: Loader, flow: Flow
    ):
        self.warehouse = warehouse
        self.landing = landing
        self.loader = loader
        self.schedule = Schedule(warehouse, flow, timedelta(minutes=1))
        self._ingest: StreamingQuery | None = None
        self._clock: StreamingQuery | None = None
        flow.install(warehouse)

    def start(
        self, interval: str = "1 minute", now: Callable[[], datetime] = utc_now
    ) -> None:
        """Start both queries in the background."""
        epoch_plus_interval = F.lit(interval).cast("interval") + F.timestamp_micros(
            F.lit(0)
        )
        (micros,) = (
            self.warehouse.spark.range(1)
            .select(F.unix_micros(epoch_plus_interval))
            .first()
        )
        self.schedule = replace(self.schedule, interval=timedelta(microseconds=micros))

        def on_tick(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self.schedule.tick(now())
            except Exception:
                logger.exception(
                    "a task failed at tick %d; its input is kept for the next", batch_id
                )

        self._ingest = ingest_files(
            self.warehouse, self.landing, self.loader, interval=interval
        )
        ticks = self.warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        self._clock = (
            ticks.writeStream.foreachBatch(on_tick)
            .option("checkpointLocation", scratch_path(self.warehouse.spark))
            .trigger(processingTime=interval)
            .start()
        )

    def wait(self) -> None:
        """Block until either query terminates, and raise its exception if it failed."""
        while self._queries() and all(query.isActive for query in self._queries()):
            time.sleep(1)
        for query in self._queries():
            if error := query.exception():
                raise error

    def stop(self) -> None:
        for query in self._queries():
            query.stop()

    def run_once(self, run_time: datetime) -> list[Run]:
        """Run one tick synchronously: ingest the available files, then run the flow."""
        self._ingest = ingest_files(
            self.warehouse, self.landing, self.loader, now=lambda: run_time
        )
        self._ingest.awaitTermination()
        return self.schedule.tick(run_time)

    def suspend(self, task_name: str) -> None:
        self.schedule.suspend(task_name)

    def resume(self, task_name: str, now: datetime | None = None) -> None:
        self.schedule.resume(task_name, now or utc_now())

    def status(self) -> dict[str, object]:
        """Return the ingestion status and totals, and each task's backlog of unprocessed writes."""
        activity = self._ingest.status["message"] if self._ingest else "Not started"
        return {
            "ingest": {
                "activity": activity,
                **get_ingest_totals(self.warehouse, self.loader),
            },
            "tasks": get_task_status(self.warehouse.snapshot()),
        }

    def _queries(self) -> list[StreamingQuery]:
        return [query for query in (self._ingest, self._clock) if query]
