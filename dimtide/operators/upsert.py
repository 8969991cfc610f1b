"""Upsert staged rows into a dimension table as a single batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.functions.rows import alias_columns
from dimtide.functions.times import timestamp
from dimtide.model import Dimension
from dimtide.operators.dml import Insert, Update, apply_statements
from dimtide.operators.merge import SOURCE, InsertUnmatched, merge
from dimtide.operators.outcome import Outcome
from dimtide.operators.policies import MergePolicy
from dimtide.plans.joins import filter_new_keys
from dimtide.plans.skew import ARRAY_SCAN_COST, find_oversized_keys, skew_aware_lookup

_FILE_ORDER_COLUMNS = ("load_time", "file_path", "line_no")


def arrival(staged: DataFrame, dimension: Dimension) -> Column:
    """Return a sort key that orders staged rows by arrival.

    Uses ``row_seq`` if present, otherwise whichever of ``load_time``, ``file_path`` and ``line_no``
    are available, with a hash as an arbitrary but deterministic tie-breaker.
    """
    if "row_seq" in staged.columns:
        return F.col("row_seq")
    sort_columns = [name for name in _FILE_ORDER_COLUMNS if name in staged.columns]
    return F.struct(*sort_columns, F.xxhash64(*dimension.attributes).alias("tie_break"))


def merge_latest_rows(
    target: DataFrame, staged: DataFrame, policy: MergePolicy, run_time: datetime
) -> Outcome:
    """Upsert the latest staged row for each non-null key. Never inserts duplicate keys."""
    stored = F.struct(*target.columns)
    source = F.col(SOURCE)
    update_time = timestamp(run_time)
    clauses = [
        Update(
            policy.fires(stored, source),
            policy.updated_values(stored, source, update_time),
        ),
        InsertUnmatched(policy.inserted_values(source, update_time)),
    ]
    arrival_order = arrival(staged, policy.dimension)
    return merge(
        target, staged, [policy.dimension.key], clauses, run_time, last_by=arrival_order
    )


def merge_all_rows(
    target: DataFrame, staged: DataFrame, policy: MergePolicy, run_time: datetime
) -> Outcome:
    """Upsert all staged rows, like a SQL MERGE that allows duplicate source keys.

    Each target row is updated from the latest staged row for its key that meets the policy's update
    condition. All staged rows with an unmatched or null key are inserted, including duplicates.
    """
    key = policy.dimension.key
    stored = F.struct(*target.columns)
    source = F.col(SOURCE)
    update_time = timestamp(run_time)
    latest_update = F.get(
        F.filter("_contenders", lambda row: policy.fires(stored, row)), 0
    )
    joined = skew_aware_lookup(
        target, _contenders(staged, policy), [key], row_cost=ARRAY_SCAN_COST
    )
    joined = joined.select(*target.columns, latest_update.alias(SOURCE))

    insert_values = policy.inserted_values(
        F.struct(*policy.dimension.attributes), update_time
    )
    statements = [
        Update(source.isNotNull(), policy.updated_values(stored, source, update_time)),
        Insert(
            filter_new_keys(target, staged, [key]).select(*alias_columns(insert_values))
        ),
    ]
    return apply_statements(joined, statements, run_time, helpers=[SOURCE])


def _contenders(staged: DataFrame, policy: MergePolicy) -> DataFrame:
    """Collect a small array of candidate rows for each key's final update, newest first."""
    key = policy.dimension.key
    attributes = policy.dimension.attributes
    rows = staged.where(F.col(key).isNotNull()).select(
        key,
        F.struct(
            arrival(staged, policy.dimension).alias("_arrival"), *attributes
        ).alias("row"),
    )
    if policy.null_rule is None:
        return rows.groupBy(key).agg(F.array(F.max("row")).alias("_contenders"))
    hot_keys = find_oversized_keys(staged, key)
    facets = policy.null_rule.facets(F.col("row"), attributes)
    return (
        hot_keys.others(rows)
        .unionByName(_prune_staged_rows(hot_keys.only(rows), key, facets))
        .repartition(key)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("row"), asc=False).alias("_contenders"))
    )


def _prune_staged_rows(rows: DataFrame, key: str, facets: list[Column]) -> DataFrame:
    """Keep the latest row for each of the two newest distinct values per key and facet.

    A facet is an expression compared to detect changes. A stored row either differs from its newest
    value, or equals it and so differs from the previous one. No other row can be the latest to
    differ. Spark applies the rank limit on both sides of the shuffle, so no single task receives
    all the rows of a hot key.
    """
    newest_first = Window.partitionBy(key, "facet").orderBy(F.desc("row._arrival"))
    return (
        rows.select(key, "row", F.posexplode(F.array(*facets)).alias("facet", "value"))
        .where(F.col("value").isNotNull())
        .groupBy(key, "facet", "value")
        .agg(F.max("row").alias("row"))
        .withColumn("rank", F.row_number().over(newest_first))
        .where(F.col("rank") <= 2)
        .select(key, "row")
    )
