"""Staging reports. Rows that share ``load_time`` form a load; ``row_seq`` is the arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.model import Dimension
from dimtide.plans.ordered import (
    order_groups_by_key,
    order_by_key,
    previous,
    running_aggregate,
)
from dimtide.plans.scratch import materialize

# A sketch retains 2**14 hashes: exact up to that size, with a 0.8 percent standard error beyond it.
_SKETCH_BITS = 14
# A union of two sketches takes about as long as sorting this many rows.
_UNION_COST = 500


def get_latest_rows(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row for each non-null key, with the key's row and load counts."""
    key = dimension.key
    row = F.struct(*dimension.attributes, "row_seq", "load_time")
    keyed = staged.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(
        F.max_by(row, "row_seq").alias("row"), F.count("*").alias("staged_rows")
    )
    # Count loads separately so that attributes are shuffled per key rather than per key and load.
    load_counts = keyed.groupBy(key).agg(F.count_distinct("load_time").alias("loads"))
    return latest.join(load_counts, key).select(key, "row.*", "staged_rows", "loads")


def find_conflicting_keys(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys with conflicting rows within a load, and list the attributes that differ."""
    group_cols = ["load_time", dimension.key]
    attributes = dimension.attributes
    keyed = staged.where(F.col(dimension.key).isNotNull())
    prev_row = F.col("before")
    variants = order_groups_by_key(keyed, group_cols, attributes, copies=F.count("*"))

    def has_conflict(name: str) -> Column:
        return F.bool_or(prev_row.isNotNull() & ~prev_row[name].eqNullSafe(F.col(name)))

    conflicting_cols = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in attributes)
    )
    return (
        variants.add(before=previous(F.struct(*attributes)))
        .rows.groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("staged_rows"),
            F.count("*").alias("variants"),
            conflicting_cols.alias("conflicting_columns"),
        )
        .where(F.col("variants") > 1)
    )


def profile_attributes(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Profile each attribute per load: null, empty, padded and distinct counts, and max length."""
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        staged.unpivot("load_time", list(dimension.attributes), "attribute", "value")
        .groupBy("load_time", "attribute", "value")
        .count()
        .groupBy("load_time", "attribute")
        .agg(
            F.sum("count").alias("staged_rows"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(value == "").alias("empty_values"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def estimate_keys_per_load(staged: DataFrame, key: str) -> DataFrame:
    """Count rows per load, and estimate its distinct ``keys`` and the cumulative ``keys_so_far``.

    Only sketches are shuffled. A theta sketch depends only on the set of keys, so duplicates and
    row order do not affect the estimates.
    """

    def union_sketches(left: Column, right: Column) -> Column:
        return F.coalesce(F.theta_union(left, right, _SKETCH_BITS), left, right)

    loads = materialize(
        staged.groupBy("load_time").agg(
            F.count("*").alias("staged_rows"),
            F.theta_sketch_agg(key, _SKETCH_BITS).alias("sketch"),
        )
    )
    prior_sketch = running_aggregate(
        "sketch",
        "before",
        lambda col: F.theta_union_agg(col, _SKETCH_BITS),
        union_sketches,
    )
    return (
        order_by_key(
            loads.withColumn("series", F.lit(0)), ["series"], ["load_time"], _UNION_COST
        )
        .add(earlier=prior_sketch)
        .rows.select(
            "load_time",
            "staged_rows",
            F.theta_sketch_estimate("sketch").alias("keys"),
            F.theta_sketch_estimate(
                union_sketches(F.col("sketch"), F.col("earlier"))
            ).alias("keys_so_far"),
        )
    )


def find_heavy_hitters(staged: DataFrame, key: str, one_in: int = 1000) -> DataFrame:
    """Find keys that account for at least ``1 / one_in`` of the rows with a non-null key.

    A frequent-items summary with ``2 * one_in`` counters finds candidates with no false negatives.
    A second pass counts only those, so the many infrequent keys are never shuffled.
    """
    keys = staged.select(key).dropna()
    summary = keys.freqItems([key], support=1 / (2 * one_in))
    candidates = summary.select(F.explode(summary.columns[0]).alias("candidate"))
    # The number of counters bounds the size of both the broadcast and the unpartitioned window.
    counts = (
        keys.join(F.broadcast(candidates), F.col(key) == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias(key))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
    )
    return counts.dropna().where(
        F.col("estimated_rows") * one_in >= F.col("total_rows")
    )
