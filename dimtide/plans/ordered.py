"""Skew-aware window functions that distribute hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and non-skewed keys use that plan.
Rows of hot keys are instead range-partitioned into slices by their sort order. The window runs per
slice, and a second window over one summary row per slice carries values across slice boundaries.

    order_by_key(edits, ["customer_id"], ["time", "edit_id"]).add(end=next_value("time")).rows

The sort order is always ascending with nulls first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimtide.functions.rows import alias_columns
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import partition_by_key, sample_keys
from dimtide.session import get_task_rows

_SLICES_PER_TASK = 2
_SLICE = "_slice"


class Frames(NamedTuple):
    """Window specs available to steps: ordered, preceding rows, following rows and all rows."""

    forward: WindowSpec
    before: WindowSpec
    after: WindowSpec
    whole: WindowSpec

    @classmethod
    def over(cls, keys: Sequence[str], order_by: Sequence[str]) -> "Frames":
        whole = Window.partitionBy(*keys)
        forward = whole.orderBy(*order_by)
        # Spark recomputes an unbounded following frame for every row, so reverse the sort instead.
        backward = whole.orderBy(*(F.desc_nulls_last(name) for name in order_by))
        bounds = (Window.unboundedPreceding, -1)
        return cls(
            forward, forward.rowsBetween(*bounds), backward.rowsBetween(*bounds), whole
        )


@dataclass(frozen=True)
class WindowStep:
    """A window function that can be computed from per-slice partial results.

    ``scan`` runs over the values within a slice and again over the slice summaries.
    ``summarize`` aggregates a slice from its values and their sort order. ``combine`` merges the
    within-slice result (``near``) with the cross-slice result (``far``); either may be null.
    """

    value: Column
    scan: Callable[[Column, Frames], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def result(self, frames: Frames, cross_slice: Column) -> Column:
        return self.combine(self.scan(self.value, frames), cross_slice)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _neighbour_step(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> WindowStep:
    # Wrap the value in a struct to distinguish a null value from a missing neighbouring row.
    return WindowStep(
        F.struct(_to_column(value).alias("value")),
        lambda wrapped, frames: offset_fn(wrapped).over(frames.forward),
        boundary_agg,
        lambda near, far: F.coalesce(near, far)["value"],
    )


def running_aggregate(
    value: Column | str, frame: str, aggregate: Callable, combine: Callable
) -> WindowStep:
    """Build an associative aggregate over the ``before``, ``after`` or ``whole`` window frame."""
    return WindowStep(
        _to_column(value),
        lambda values, frames: aggregate(values).over(getattr(frames, frame)),
        lambda values, _: aggregate(values),
        combine,
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


def previous(value: Column | str) -> WindowStep:
    return _neighbour_step(value, F.lag, F.max_by)


def next_value(value: Column | str) -> WindowStep:
    return _neighbour_step(value, F.lead, F.min_by)


def max_before(value: Column | str) -> WindowStep:
    return running_aggregate(value, "before", F.max, F.greatest)


def min_after(value: Column | str) -> WindowStep:
    return running_aggregate(value, "after", F.min, F.least)


def sum_before(value: Column | str) -> WindowStep:
    """Sum over the key's preceding rows, returning zero for the first row."""
    return running_aggregate(value, "before", F.sum, _null_safe_add)


def total(value: Column | str) -> WindowStep:
    """Sum over all rows of the key."""
    return running_aggregate(
        value, "whole", F.sum, lambda near, far: F.coalesce(far, near)
    )


def position() -> WindowStep:
    """Compute the 1-based row number within each key."""
    return running_aggregate(
        F.lit(1), "before", F.sum, lambda near, far: _null_safe_add(near, far) + 1
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned for window steps. Chained steps share one shuffle."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows, so that later steps see only those matching ``condition``."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def add(self, **steps: WindowStep) -> "OrderedRows":
        """Add one column per step."""
        frames = Frames.over(self.keys, self.order)
        cols = {name: step.result(frames, F.lit(None)) for name, step in steps.items()}
        sliced = (
            None if self.sliced is None else self._add_to_slices(self.sliced, steps)
        )
        return replace(self, ordinary=self.ordinary.withColumns(cols), sliced=sliced)

    def _add_to_slices(
        self, sliced: DataFrame, steps: Mapping[str, WindowStep]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        sort_key = F.struct(*self.order)
        within = Frames.over(slice_keys, self.order)
        across = Frames.over(self.keys, [_SLICE])
        summaries = {
            name: step.summarize(step.value, sort_key) for name, step in steps.items()
        }
        cross_slice = {
            name: step.scan(F.col(name), across) for name, step in steps.items()
        }
        cross_slice_df = (
            sliced.groupBy(*slice_keys)
            .agg(*alias_columns(summaries))
            .select(*slice_keys, F.struct(*alias_columns(cross_slice)).alias("_beyond"))
        )
        cols = {
            name: step.result(within, F.col("_beyond")[name])
            for name, step in steps.items()
        }
        # Safe to broadcast: slices are ranges, so the row count is at most slices plus hot keys.
        joined_df = lookup(
            sliced, F.broadcast(cross_slice_df), slice_keys, nulls_match=True
        )
        return joined_df.withColumns(cols).drop("_beyond")


def order_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_cost: int = 1
) -> OrderedRows:
    """Order the rows of each key by ``order_by``, which must be unique within the key.

    Null keys are grouped together. A higher ``row_cost`` lowers the hot key threshold.
    """
    return _build_ordered_rows(df, keys, order_by, lambda subset: subset, row_cost)


def order_distinct_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Like :func:`order_by_key`, but deduplicate rows. Only exact duplicates may tie."""
    return _build_ordered_rows(df, keys, order_by, lambda subset: subset.distinct())


def order_groups_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> OrderedRows:
    """Like :func:`order_by_key`, but group tied rows into one row of ``aggregates``."""
    agg_cols = alias_columns(aggregates)
    return _build_ordered_rows(
        df,
        keys,
        order_by,
        lambda subset: subset.groupBy(*keys, *order_by).agg(*agg_cols),
    )


def _build_ordered_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    row_cost: int = 1,
) -> OrderedRows:
    hot_keys, hot_rows, ordinary_rows = sample_keys(df, keys, row_cost)
    if hot_keys is None:
        return OrderedRows(
            keys, order_by, deduplicate(partition_by_key(df, keys, ordinary_rows))
        )
    # Deduplicate first, as range partitioning cannot split ties. Materialize to fix the boundaries.
    num_slices = max(
        hot_keys.shares * _SLICES_PER_TASK,
        ceil(hot_rows / get_task_rows(df.sparkSession)),
    )
    hot_df = deduplicate(df.where(hot_keys.is_hot)).repartitionByRange(
        num_slices, *keys, *order_by
    )
    sliced = materialize(hot_df.withColumn(_SLICE, F.spark_partition_id()))
    ordinary = deduplicate(
        partition_by_key(df.where(~hot_keys.is_hot), keys, ordinary_rows)
    )
    return OrderedRows(
        keys, order_by, ordinary, sliced.repartitionById(num_slices, _SLICE)
    )
