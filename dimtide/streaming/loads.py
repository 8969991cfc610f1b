"""Merge a stream of staging loads into a target table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimtide.jobs.flows import Flow
from dimtide.jobs.runs import utc_now
from dimtide.jobs.tasks import MergeLoads, Task
from dimtide.sources.warehouse import Warehouse
from dimtide.streaming.triggers import start_stream


def merge_load_stream(
    loads: DataFrame,
    warehouse: Warehouse,
    task: MergeLoads,
    *downstream_tasks: Task,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``task`` on a stream instead of staging, with ``downstream_tasks`` after each trigger.

    The result does not depend on how loads are grouped, split or ordered across micro-batches.
    """
    warehouse.create_if_missing(task.target, task.policy.table_schema)
    return start_stream(
        loads,
        warehouse,
        task.name,
        lambda transaction, batch_df: task.apply(transaction, batch_df, utc_now()),
        then=Flow(downstream_tasks),
        interval=interval,
    )
