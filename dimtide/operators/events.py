"""SCD Type 2 versioning for arbitrary event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.operators.revision import validity_columns
from dimtide.plans.ordered import (
    next_value,
    order_groups_by_key,
    position,
    previous,
    sum_before,
    total,
)


def state_intervals(
    events: DataFrame, *, key: str, time: str, tie_break: str, state: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same ``state`` into one numbered version.

    Events with a null key or time are ignored. A null state is treated as a regular value.
    """
    state_struct = F.struct(state)
    state_changes = (
        order_groups_by_key(
            events.dropna(subset=[key, time]),
            [key],
            [time, tie_break, state],
            copies=F.count("*"),
        )
        .add(
            state_before=previous(state_struct),
            earlier=sum_before("copies"),
            events=total("copies"),
        )
        .where(~state_struct.eqNullSafe(F.col("state_before")))
        .add(
            version_no=position(),
            end=next_value(time),
            earlier_than_next=next_value("earlier"),
        )
    )
    event_count = F.coalesce("earlier_than_next", "events") - F.col("earlier")
    return state_changes.rows.select(
        key,
        "version_no",
        state,
        *validity_columns(F.col(time), F.col("end")),
        event_count.alias("event_count"),
    )
