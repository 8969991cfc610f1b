"""The result of a table write: the updated table and its change feed, from one computation."""

from collections.abc import Sequence
from dataclasses import dataclass
from secrets import randbits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import explode_where
from dimtide.model import DELETE, INSERT, ROW_ID

ACTION = "_action"
BEFORE = "_before"
KEPT = "_kept"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

TABLE_ROW = "ROW"


def with_row_ids(rows: DataFrame, needs_id: Column) -> DataFrame:
    """Assign a ``ROW_ID`` to rows where ``needs_id`` is true, preserving existing IDs."""
    # The generated IDs are unique within this write; the random bits avoid collisions across writes.
    new_id = F.when(needs_id, F.monotonically_increasing_id().bitwiseXOR(randbits(63)))
    return rows.withColumn(
        ROW_ID, F.coalesce(ROW_ID, new_id) if ROW_ID in rows.columns else new_id
    )


@dataclass(frozen=True)
class Outcome:
    """All rows present in a table at any point during a write, with their change metadata.

    Besides the table's ``columns``, ``rows`` has ``ACTION`` (null for unchanged rows), ``BEFORE``
    (the old values as a struct), ``changed_at`` and ``KEPT`` (whether the row is in the resulting
    table). Existing ``ROW_ID`` values are preserved in the change feed.
    """

    rows: DataFrame
    columns: Sequence[str]

    @property
    def table(self) -> DataFrame:
        """The table after the write."""
        return self.rows.where(KEPT).select(*self.columns)

    @property
    def feed(self) -> DataFrame:
        """The change feed. An update's before and after images share a ``change_row_id``."""
        return self._entries({})

    @property
    def table_and_feed(self) -> DataFrame:
        """The change feed plus the resulting table rows, whose ``change_action`` is ``TABLE_ROW``."""
        return self._entries({TABLE_ROW: F.col(KEPT)})

    def _entries(self, extra_conditions: dict[str, Column]) -> DataFrame:
        action = F.col(ACTION)
        change_action = F.col("change_action")
        conditions = {
            DELETE: action.isin(UPDATED, DELETED),
            INSERT: action.isin(UPDATED, INSERTED),
        }
        values = (
            F.when(change_action == DELETE, F.col(BEFORE)[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in self.columns
            if name != ROW_ID
        )
        rows_with_ids = with_row_ids(self.rows, action.isNotNull())
        return explode_where(
            rows_with_ids, "change_action", conditions | extra_conditions
        ).select(
            *values,
            change_action,
            (action == UPDATED).alias("change_is_update"),
            "changed_at",
            ROW_ID,
        )
