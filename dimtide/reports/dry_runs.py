"""Dry-run reports that preview a merge without writing.

Both sides may contain any number of duplicate keys, so these reports avoid a many-to-many join. A
row differs from at least one row in a group if and only if some attribute differs from the group's
minimum, its maximum or a null in the group. Comparing against per-key statistics is therefore enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import NullComparison, any_true, alias_columns
from dimtide.model import Dimension
from dimtide.plans.skew import skew_aware_lookup


def _compute_attribute_stats(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute ``matched_rows`` and each attribute's minimum, maximum and null count per key."""
    aggregates = [F.count("*").alias("matched_rows")]
    for name in dimension.attributes:
        aggregates += [
            F.min(name).alias(f"least_{name}"),
            F.max(name).alias(f"greatest_{name}"),
            F.count_if(F.col(name).isNull()).alias(f"nulls_{name}"),
        ]
    return df.groupBy(dimension.key).agg(*aggregates)


def _differs_from_group(
    null_comparison: NullComparison, dimension: Dimension
) -> Column:
    """Check whether a row joined to :func:`_compute_attribute_stats` differs from any group row."""
    null = F.lit(None).cast("string")
    return any_true(
        null_comparison.unequal(F.col(name), F.col(f"least_{name}"))
        | null_comparison.unequal(F.col(name), F.col(f"greatest_{name}"))
        | ((F.col(f"nulls_{name}") > 0) & null_comparison.unequal(F.col(name), null))
        for name in dimension.attributes
    )


def compute_change_flags(
    target: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Flag which null comparison modes detect a change for each staged row matching a target key."""
    flags = {
        f"differs_{mode.value}": _differs_from_group(mode, dimension)
        for mode in NullComparison
    }
    matched = skew_aware_lookup(
        staged, _compute_attribute_stats(target, dimension), [dimension.key], "inner"
    )
    return matched.select(
        "row_seq", dimension.key, "matched_rows", *alias_columns(flags)
    )


def compute_merge_counts(
    target: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    null_comparison: NullComparison,
) -> DataFrame:
    """Return one row with the updated, unchanged and inserted counts for merging all staged rows."""
    key = dimension.key
    would_update = F.col("matched_rows").isNotNull() & _differs_from_group(
        null_comparison, dimension
    )
    update_flags = skew_aware_lookup(
        target, _compute_attribute_stats(staged, dimension), [key]
    ).select(would_update.alias("fires"))
    staged_counts = (
        staged.select(key, F.lit(True).alias("is_staged"))
        .unionByName(target.select(key, F.lit(False).alias("is_staged")).dropna())
        .groupBy(key)
        .agg(
            F.count_if("is_staged").alias("staged"),
            F.bool_and("is_staged").alias("is_new"),
        )
    )
    updated = F.count_if("fires")
    unchanged = F.count_if(~F.col("fires"))
    inserted = F.coalesce(F.sum(F.when(F.col("is_new"), F.col("staged"))), F.lit(0))
    return update_flags.unionByName(staged_counts, allowMissingColumns=True).agg(
        F.coalesce(F.sum("staged"), F.lit(0)).alias("rows_staged"),
        updated.alias("rows_updated"),
        unchanged.alias("rows_unchanged"),
        inserted.alias("rows_inserted"),
        (updated + unchanged + inserted).alias("rows_after"),
    )
