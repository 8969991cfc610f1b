"""Exactly-once handling of micro-batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtide.jobs.flows import Flow
from dimtide.jobs.runs import Counts, logged_run, utc_now
from dimtide.plans.joins import semi_join, anti_join
from dimtide.sources.warehouse import Transaction, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], Counts],
    *,
    then: Flow | None = None,
    interval: str | None = None,
    now: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Process each micro-batch exactly once as a logged run, followed by the ``then`` flow.

    The stream triggers every ``interval``, such as ``"1 minute"``; without one it processes the
    available data and stops. Its checkpoint is stored in the warehouse under ``name``. Spark can
    replay the last batch after a restart, so the batch ID is committed with the data and an already
    committed batch is skipped. The flow still runs, so interrupted tasks catch up.
    """
    last_batch_key = f"last batch of {name}"
    if then:
        then.install(warehouse)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        def process_if_new(transaction: Transaction) -> Counts | None:
            last_batch_id = transaction.mark(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(f"the checkpoint of {name} is behind its tables")
            if batch_id == last_batch_id:
                return None
            transaction.set_mark(last_batch_key, batch_id)
            return process_batch(transaction, batch_df)

        logged_run(warehouse, name, now(), process_if_new)
        if then:
            then.run(warehouse, now())

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def append_new_events(
    transaction: Transaction, log_table: str, events: DataFrame, id_column: str
) -> DataFrame:
    """Append the distinct events whose IDs are not yet in ``log_table``, and return them.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound a state store here. Only the
    log's ID column is read, within the batch's ID range, so Parquet statistics prune the rest.
    """
    new_df = events.distinct()
    if transaction.has(log_table):
        min_id, max_id = events.agg(F.min(id_column), F.max(id_column)).first()
        existing_df = transaction.read(log_table).where(
            F.col(id_column).between(min_id, max_id)
        )
        new_df = anti_join(
            new_df, semi_join(existing_df, events, [id_column]), [id_column]
        )
    return transaction.append(log_table, new_df)
