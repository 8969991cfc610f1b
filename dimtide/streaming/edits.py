"""Build SCD Type 2 history from a stream of edits that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtide.jobs.runs import Counts
from dimtide.jobs.saving import plan_revision, save_revision, quarantine_rows
from dimtide.model import Dimension
from dimtide.operators.edits import replay_edits, build_history_per_change
from dimtide.operators.revision import Revision
from dimtide.sources.warehouse import Transaction, Warehouse
from dimtide.streaming.triggers import append_new_events, start_stream


def start_history_stream(
    edits: DataFrame,
    warehouse: Warehouse,
    table: str,
    dimension: Dimension,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``table`` as the history of all edits received, regardless of arrival order.

    Raw edits are retained in ``<table>_edits``, because an edit that was a no-op on arrival can
    become a version once a late edit is ordered before it.
    """
    log_table = f"{table}_edits"
    has_key = F.col(dimension.key).isNotNull()

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> Counts:
        is_initial_load = not transaction.has(log_table) and not transaction.folders(
            table
        )
        new_df = append_new_events(transaction, log_table, batch_df, "edit_id")
        if is_initial_load:
            revision = Revision(build_history_per_change(new_df, dimension))
        else:
            revision = replay_edits(
                new_df, transaction.read(log_table), transaction.read(table), dimension
            )
        rejected_counts = quarantine_rows(
            transaction, table, new_df.where(~has_key), "null_id"
        )
        rewrite_plan = plan_revision(
            transaction, table, new_df.where(has_key), dimension.key
        )
        return (
            save_revision(transaction, table, revision, rewrite_plan) + rejected_counts
        )

    warehouse.create_if_missing(table, dimension.history_schema)
    return start_stream(
        edits, warehouse, f"keep_{table}", process_batch, interval=interval
    )
