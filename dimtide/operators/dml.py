"""INSERT, UPDATE and DELETE for tables that Spark can only rewrite."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from dimtide.functions.rows import alias_columns
from dimtide.functions.times import timestamp
from dimtide.operators.outcome import (
    ACTION,
    BEFORE,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    Outcome,
)


@dataclass(frozen=True)
class Insert:
    """Append rows without checking keys.

    Omitted timestamp columns default to the run time, and other omitted columns to null.
    """

    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """Update rows matching ``where``. All values are evaluated against the pre-update row."""

    where: Column
    values: Mapping[str, Column]


@dataclass(frozen=True)
class Delete:
    """Delete rows matching ``where``."""

    where: Column


Statement = Insert | Update | Delete


def apply_statements(
    table: DataFrame,
    statements: Sequence[Statement],
    run_time: datetime,
    helpers: Sequence[str] = (),
) -> Outcome:
    """Apply DML statements in order, in a single pass over the table and without a shuffle.

    The change feed contains each row's net change. ``helpers`` lists temporary columns of ``table``
    that the statements may reference but that are dropped from the result.
    """
    schema = table.drop(*helpers).schema
    is_retained = F.col(KEPT)
    df = table.withColumns(
        {
            BEFORE: F.struct(*schema.names),
            ACTION: F.lit(None).cast("string"),
            KEPT: F.lit(True),
        }
    )
    for statement in statements:
        match statement:
            case Insert(new_rows):
                insert_values = {name: F.col(name) for name in new_rows.columns}
                metadata = {ACTION: F.lit(INSERTED), KEPT: F.lit(True)}
                inserts = new_rows.select(
                    *alias_columns(
                        build_insert_row(insert_values, schema, run_time) | metadata
                    )
                )
                df = df.unionByName(inserts, allowMissingColumns=True)
            case Update(condition, values):
                metadata = {ACTION: F.coalesce(ACTION, F.lit(UPDATED))}
                df = update_where(
                    df,
                    is_retained & condition,
                    cast_to_schema(values, schema) | metadata,
                )
            case Delete(condition):
                metadata = {
                    ACTION: F.when(F.col(BEFORE).isNotNull(), DELETED),
                    KEPT: F.lit(False),
                }
                df = update_where(df, condition, metadata)
    return Outcome(
        df.drop(*helpers).withColumn("changed_at", timestamp(run_time)), schema.names
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the given columns simultaneously on rows matching ``condition``."""
    is_match = F.col("_hit")
    assignments = {
        name: F.when(is_match, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return df.withColumn("_hit", condition).withColumns(assignments).drop("_hit")


def cast_to_schema(
    values: Mapping[str, Column], schema: StructType
) -> dict[str, Column]:
    """Cast each value to its column's type in ``schema``, rejecting unknown columns."""
    if unknown_columns := sorted(set(values) - set(schema.names)):
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")
    return {name: value.cast(schema[name].dataType) for name, value in values.items()}


def build_insert_row(
    values: Mapping[str, Column], schema: StructType, run_time: datetime
) -> dict[str, Column]:
    """Build a full row to insert. Omitted timestamps default to ``run_time``, the rest to null."""
    defaults = {
        field.name: (
            timestamp(run_time) if field.dataType == TimestampNTZType() else F.lit(None)
        )
        for field in schema
    }
    return cast_to_schema(defaults | dict(values), schema)
