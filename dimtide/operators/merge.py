"""MERGE with ordered, conditional clauses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import timestamp
from dimtide.operators.dml import Delete, Update, build_insert_row, cast_to_schema
from dimtide.operators.outcome import (
    ACTION,
    BEFORE,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    Outcome,
)
from dimtide.plans.joins import IS_NEW, with_new_keys
from dimtide.plans.skew import skew_aware_lookup

SOURCE = "_source"
"""Struct column that exposes the source row to clauses. Target columns are referenced directly."""


@dataclass(frozen=True)
class Keep:
    """Leave matched rows unchanged and skip later clauses when ``where`` is true."""

    where: Column


@dataclass(frozen=True)
class InsertUnmatched:
    """Insert ``values`` for each source row that matches no target row and satisfies ``where``."""

    values: Mapping[str, Column]
    where: Column | bool = True


Clause = Update | Delete | Keep | InsertUnmatched

_ACTIONS = {Update: UPDATED, Delete: DELETED, Keep: None, InsertUnmatched: INSERTED}


def merge(
    target: DataFrame,
    source: DataFrame,
    join_keys: Sequence[str],
    clauses: Sequence[Clause],
    run_time: datetime,
    *,
    last_by: Column | None = None,
) -> Outcome:
    """Merge one source row per key into ``target``. Source rows with a null key are ignored.

    The first matching clause applies to each target row. Duplicate source keys resolve to the row
    with the greatest ``last_by``, or raise an error if ``last_by`` is not given.
    A source under Spark's broadcast threshold is broadcast, which avoids shuffling the target.
    """
    keyed_rows = source.dropna(subset=list(join_keys))
    deduped = keyed_rows.groupBy(*join_keys).agg(
        _pick_source_row(F.struct(*source.columns), last_by).alias(SOURCE)
    )
    is_new = F.col(IS_NEW)
    matched_clause = F.when(F.col(SOURCE).isNull(), None)
    for index, clause in enumerate(clauses):
        applies = is_new if isinstance(clause, InsertUnmatched) else ~is_new
        matched_clause = matched_clause.when(applies & clause.where, index)
    joined = skew_aware_lookup(
        with_new_keys(target, keyed_rows, join_keys),
        deduped,
        join_keys,
        sample_from=target,
    )
    joined = joined.withColumn("_clause", matched_clause)

    result = {name: F.col(name) for name in target.columns} | {
        ACTION: F.lit(None).cast("string")
    }
    for index, clause in enumerate(clauses):
        values = {ACTION: F.lit(_ACTIONS[type(clause)])}
        if isinstance(clause, Update):
            values |= cast_to_schema(clause.values, target.schema)
        elif isinstance(clause, InsertUnmatched):
            values |= build_insert_row(clause.values, target.schema, run_time)
        for name, value in values.items():
            result[name] = F.when(F.col("_clause") == index, value).otherwise(
                result[name]
            )
    result[BEFORE] = F.struct(*target.columns)
    result[KEPT] = F.coalesce(result[ACTION] != DELETED, ~is_new)
    result["changed_at"] = timestamp(run_time)
    return Outcome(joined.withColumns(result).select(*result), target.columns)


def _pick_source_row(row: Column, last_by: Column | None) -> Column:
    if last_by is not None:
        return F.max_by(row, last_by)
    duplicate_error = F.raise_error(
        "several source rows share a key; give last_by to choose among them"
    )
    return F.when(F.count("*") == 1, F.any_value(row)).otherwise(duplicate_error)
