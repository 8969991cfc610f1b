"""Changes to a history table that can be applied to only the affected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import open_end
from dimtide.operators.dml import update_where
from dimtide.operators.outcome import ACTION, DELETED, INSERTED, UPDATED
from dimtide.plans.skew import skew_aware_lookup

CLOSED_AT = "_closed_at"


@dataclass(frozen=True)
class Revision:
    """New versions to insert and a transformation to apply to the stored ones.

    ``revise`` takes any subset of the stored rows and returns each exactly once, with ``ACTION``
    set on those it updated or deleted. Unless ``reaches_closed`` is set, it receives only current
    versions, so closed versions (most of the table) are neither joined nor rewritten.

    A revision that affects closed versions can still prune most of them: either every affected row
    passes the ``may_change`` filter, or each matches a current version on the ``twins_on`` columns.
    """

    added: DataFrame
    revise: Callable[[DataFrame], DataFrame] = lambda stored: stored
    reaches_closed: bool = False
    may_change: Column | None = None
    twins_on: Sequence[str] = ()

    def revised(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows after the revision, with an ``ACTION`` column."""
        rows = stored.withColumn(ACTION, F.lit(None).cast("string"))
        if self.reaches_closed:
            return self.revise(rows).select(*rows.columns)
        current = self.revise(rows.where("is_current")).select(*rows.columns)
        return current.unionByName(rows.where(~F.col("is_current")))

    def changed(self, stored: DataFrame) -> DataFrame:
        """Return only the stored rows that are updated or deleted."""
        if self.may_change is not None:
            stored = stored.where(self.may_change)
        return self.revised(stored).where(F.col(ACTION).isNotNull())

    def marked(self, stored: DataFrame) -> DataFrame:
        """Return the revised stored rows and the inserted rows, with an ``ACTION`` column."""
        inserted = self.added.withColumn(ACTION, F.lit(INSERTED))
        return self.revised(stored).unionByName(inserted, allowMissingColumns=True)

    def apply(self, history: DataFrame) -> DataFrame:
        """Return the history table with the revision applied."""
        return drop_deleted_rows(self.marked(history))


def drop_deleted_rows(rows: DataFrame) -> DataFrame:
    """Filter out rows marked as deleted and drop the ``ACTION`` column."""
    return rows.where(~F.col(ACTION).eqNullSafe(DELETED)).drop(ACTION)


def validity_columns(start: Column, end: Column | None = None) -> list[Column]:
    """Build ``start_time``, ``end_time`` and ``is_current``. Without an end, the version is current."""
    end = F.lit(None) if end is None else end
    return [
        start.alias("start_time"),
        F.coalesce(end, open_end()).alias("end_time"),
        end.isNull().alias("is_current"),
    ]


def close_where(versions: DataFrame, condition: Column, end: Column) -> DataFrame:
    """Close the versions that satisfy ``condition``."""
    assignments = {"end_time": end, "is_current": F.lit(False), ACTION: F.lit(UPDATED)}
    return update_where(versions, condition, assignments)


def make_close_rule(
    close_times: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that closes each version at its ``CLOSED_AT`` in ``close_times``, if any."""
    end = F.col(CLOSED_AT)
    return lambda versions: close_where(
        skew_aware_lookup(versions, close_times, join_keys), end.isNotNull(), end
    )
