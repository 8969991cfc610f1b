"""Incrementally read an external, append-only change log using a persisted watermark."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import timestamp
from dimtide.jobs.runs import Counts, Run, logged_run
from dimtide.sources.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True)
class LogReader:
    """Delivers each distinct row of ``log`` to the ``target`` table exactly once.

    A row becomes available at the timestamp in its ``arrival`` column. The arrival-time watermark
    is stored in the warehouse, so a new reader for the same target resumes where the last stopped.
    """

    warehouse: Warehouse
    log: DataFrame
    arrival: str
    target: str

    def peek(self, now: datetime, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return pending rows that arrived before ``now`` without advancing the watermark."""
        return self._pending(self.warehouse.snapshot(), now).select(*columns).distinct()

    def consume(self, now: datetime) -> Run:
        """Append pending rows to the target and advance the watermark in a single commit."""

        def deliver_pending(transaction: Transaction) -> Counts | None:
            if now <= self._position(transaction):
                return None
            delivered_df = transaction.append(
                self.target, self._pending(transaction, now).distinct()
            )
            self._advance(transaction, now)
            return Counts(rows_inserted=delivered_df.count())

        return logged_run(
            self.warehouse, f"deliver to {self.target}", now, deliver_pending
        )

    def reset(self, now: datetime) -> None:
        """Advance the watermark to ``now``, permanently skipping the pending rows."""
        with self.warehouse.transaction() as transaction:
            self._advance(transaction, now)

    @property
    def _mark(self) -> str:
        return f"position of {self.target}"

    def _position(self, snapshot: Snapshot) -> datetime:
        return datetime.fromisoformat(
            snapshot.mark(self._mark, datetime.min.isoformat())
        )

    def _advance(self, transaction: Transaction, now: datetime) -> None:
        transaction.set_mark(
            self._mark, max(now, self._position(transaction)).isoformat()
        )

    def _pending(self, snapshot: Snapshot, now: datetime) -> DataFrame:
        arrived_at = F.col(self.arrival)
        is_pending = (arrived_at >= timestamp(self._position(snapshot))) & (
            arrived_at < timestamp(now)
        )
        return self.log.where(is_pending)
