"""Streaming aggregations that count each event exactly once, even if it is late or duplicated."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimtide.functions.times import seconds_between, start_of_hour
from dimtide.jobs.runs import Counts
from dimtide.jobs.saving import quarantine_rows
from dimtide.model import Dimension
from dimtide.operators.as_of import join_as_of
from dimtide.reports.revenue import exact_sum
from dimtide.session import get_slice_rows
from dimtide.sources.warehouse import Transaction, Warehouse
from dimtide.streaming.triggers import append_new_events, start_stream

_EDIT_RATES = """hour_start timestamp_ntz, dml_type string,
    edit_count long, late_count long, max_lag_seconds long"""


def _merge_totals(
    transaction: Transaction,
    table: str,
    increments: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> None:
    """Aggregate ``increments`` (one row per new event) into a totals table with the same columns."""
    combined_df = transaction.read(table).unionByName(increments)
    agg_exprs = (aggregate(name).alias(name) for name, aggregate in measures.items())
    transaction.overwrite(table, combined_df.groupBy(*group_keys).agg(*agg_exprs))


def start_edit_rates_stream(
    edits: DataFrame,
    warehouse: Warehouse,
    table: str,
    *,
    freshness_seconds: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Count total and late edits (lag above ``freshness_seconds``) per hour and DML type."""
    lag = seconds_between(F.col("update_timestamp"), F.col("received_at"))

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> Counts:
        events = batch_df.select(
            "edit_id", "dml_type", "update_timestamp", "received_at"
        )
        new_df = append_new_events(transaction, f"{table}_events", events, "edit_id")
        increments = new_df.select(
            start_of_hour(F.col("update_timestamp")).alias("hour_start"),
            "dml_type",
            F.lit(1).alias("edit_count"),
            (lag > freshness_seconds).cast("int").alias("late_count"),
            lag.alias("max_lag_seconds"),
        )
        measures = {"edit_count": F.sum, "late_count": F.sum, "max_lag_seconds": F.max}
        _merge_totals(
            transaction, table, increments, ["hour_start", "dml_type"], measures
        )
        return Counts(rows_inserted=new_df.count())

    warehouse.create_if_missing(table, StructType.fromDDL(_EDIT_RATES))
    return start_stream(
        edits, warehouse, f"keep_{table}", process_batch, interval=interval
    )


def start_daily_revenue_stream(
    purchases: DataFrame,
    history: DataFrame | str,
    warehouse: Warehouse,
    table: str,
    dimension: Dimension,
    group_by: Sequence[str],
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate purchases by day and by the ``group_by`` attributes as of the purchase time.

    ``history`` is either a static DataFrame or the name of a table that is reread on each trigger.
    Purchases with a null timestamp are quarantined.
    """
    has_time = F.col("purchased_at").isNotNull()

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> Counts:
        new_df = append_new_events(
            transaction, f"{table}_events", batch_df, "purchase_id"
        )
        valid_df = new_df.where(has_time)
        versions = transaction.read(history) if isinstance(history, str) else history
        if (valid_count := valid_df.count()) <= get_slice_rows(transaction.spark):
            # For a small batch, broadcast its customer keys to filter the history during the scan.
            customer_keys = F.broadcast(valid_df.select(dimension.key))
            versions = versions.join(customer_keys, dimension.key, "semi")
        increments = join_as_of(
            valid_df, "purchased_at", versions, dimension, group_by
        ).select(
            F.to_date("purchased_at").alias("purchase_date"),
            *group_by,
            F.lit(1).alias("purchase_count"),
            F.col("amount").alias("revenue"),
        )
        measures = {"purchase_count": F.sum, "revenue": exact_sum}
        _merge_totals(
            transaction, table, increments, ["purchase_date", *group_by], measures
        )
        rejected_counts = quarantine_rows(
            transaction, table, new_df.where(~has_time), "null_time"
        )
        return Counts(rows_inserted=valid_count) + rejected_counts

    group_ddl = "".join(f"{name} string, " for name in group_by)
    schema_ddl = (
        f"purchase_date date, {group_ddl}purchase_count long, revenue decimal(22,2)"
    )
    warehouse.create_if_missing(table, StructType.fromDDL(schema_ddl))
    return start_stream(
        purchases, warehouse, f"keep_{table}", process_batch, interval=interval
    )
