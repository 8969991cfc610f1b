"""Merge policies for SCD Types 1, 3 and 4."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimtide.functions.rows import NullComparison
from dimtide.model import Dimension


@dataclass(frozen=True)
class MergePolicy:
    """Rules for when to overwrite a stored row and which previous values to retain.

    A row is overwritten if it differs from the staged row under ``null_rule``, or always if there
    is no rule. ``previous`` maps an attribute to the column holding its previous value. That column
    is set on every update, or with ``shift_only_on_change`` only when the attribute itself changes.
    """

    dimension: Dimension
    null_rule: NullComparison | None
    previous: Mapping[str, str] = field(default_factory=dict)
    shift_only_on_change: bool = False

    @property
    def table_schema(self) -> StructType:
        """The dimension table's schema, with each previous-value column after its attribute."""
        schema = StructType()
        for column in self.dimension.table_schema:
            schema.add(column)
            if column.name in self.previous:
                schema.add(self.previous[column.name], column.dataType)
        return schema

    def fires(self, stored: Column, staged: Column) -> Column:
        if self.null_rule is None:
            return F.lit(True)
        return self.null_rule.differ(stored, staged, self.dimension.attributes)

    def inserted_values(self, staged: Column, update_time: Column) -> dict[str, Column]:
        """Return the column values for an inserted row, in schema order."""
        values = {name: staged[name] for name in self.dimension.attributes}
        values |= {
            self.dimension.key: F.col(self.dimension.key),
            "update_timestamp": update_time,
        }
        null_value = F.lit(None).cast("string")
        return {name: values.get(name, null_value) for name in self.table_schema.names}

    def updated_values(
        self, stored: Column, staged: Column, update_time: Column
    ) -> dict[str, Column]:
        """Return the column values for an updated row, in schema order."""
        values = self.inserted_values(staged, update_time)
        for attribute, prev_column in self.previous.items():
            values[prev_column] = stored[attribute]
            if self.shift_only_on_change:
                unchanged = stored[attribute].eqNullSafe(staged[attribute])
                values[prev_column] = F.when(unchanged, stored[prev_column]).otherwise(
                    stored[attribute]
                )
        return values


def type1_policy(
    dimension: Dimension, null_rule: NullComparison = NullComparison.EMPTY
) -> MergePolicy:
    """Return an SCD Type 1 policy that overwrites changed rows without retaining old values."""
    return MergePolicy(dimension, null_rule)


def type3_policy(dimension: Dimension, prev_columns: Mapping[str, str]) -> MergePolicy:
    """Return an SCD Type 3 policy that overwrites changed rows, saving old values in ``prev_columns``."""
    return MergePolicy(dimension, NullComparison.PLAIN, prev_columns)


def type4_policy(dimension: Dimension) -> MergePolicy:
    """Return an SCD Type 4 policy that updates and timestamps every staged key, versioning each load."""
    return MergePolicy(dimension, None)
