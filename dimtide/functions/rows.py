"""Helpers for struct columns and row comparison."""

from collections.abc import Iterable, Mapping, Sequence
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fields(struct: Column | str, names: Iterable[str]) -> list[Column]:
    """Extract the named struct fields as columns with the same names."""
    struct_col = F.col(struct) if isinstance(struct, str) else struct
    return [struct_col[name].alias(name) for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def explode_where(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in ``label_col``."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return df.withColumn(label_col, F.explode(labels)).where(
        F.col(label_col).isNotNull()
    )


class NullComparison(Enum):
    """Null-handling modes for row comparison. Strings are always compared exactly."""

    PLAIN = "plain"
    """SQL ``<>`` semantics: an attribute is ignored if it is null on either side."""

    EMPTY = "empty"
    """Null is treated as an empty string."""

    STRICT = "strict"
    """Null-safe comparison: null is treated as a distinct value."""

    def facets(self, row: Column, attributes: Sequence[str]) -> list[Column]:
        """Return comparison values: two rows differ iff a value is non-null in both and unequal.

        These values can be aggregated, so a row can be compared with a whole group of rows using
        a few aggregates per group instead of pairwise comparisons.
        """
        if self is NullComparison.PLAIN:
            return [row[name] for name in attributes]
        if self is NullComparison.EMPTY:
            filled = (
                F.coalesce(row[name], F.lit("")).alias(name) for name in attributes
            )
            return [F.struct(*filled)]
        return [F.struct(*fields(row, attributes))]

    def unequal(self, left: Column, right: Column) -> Column:
        """Return true if two values differ, and false or null otherwise."""
        if self is NullComparison.PLAIN:
            return left != right
        if self is NullComparison.EMPTY:
            return F.coalesce(left, F.lit("")) != F.coalesce(right, F.lit(""))
        return ~left.eqNullSafe(right)

    def differ(self, left: Column, right: Column, attributes: Sequence[str]) -> Column:
        """Return whether two structs differ in any of ``attributes``. The result is never null."""
        return any_true(self.unequal(left[name], right[name]) for name in attributes)
