"""Identity resolution: find keys that probably belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.plans.components import connected_components
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize


def _normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.trim(F.when(text.rlike("[A-Z]"), lowercased).otherwise(text))


def find_linked_keys(
    df: DataFrame, key: str, attribute: str, max_holders: int
) -> DataFrame:
    """Group keys that ever shared a value of ``attribute``, directly or transitively.

    Blank values and placeholders (values shared by more than ``max_holders`` keys) are ignored.
    Each non-null key gets ``group_id``, the smallest key in its group, and ``group_size``.
    """
    keyed = df.where(F.col(key).isNotNull())
    key_values = keyed.select(key, _normalize_text(F.col(attribute)).alias("value"))
    shared_values = materialize(
        key_values.distinct()
        .groupBy("value")
        .agg(F.min(key).alias("first_holder"), F.count("*").alias("holders"))
        .where((F.col("value") != "") & F.col("holders").between(2, max_holders))
    )
    edges = lookup(key_values, shared_values, ["value"], "inner").select(
        key, "first_holder"
    )
    non_root_keys = connected_components(edges).toDF(key, "group_id")

    group_sizes = non_root_keys.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = lookup(non_root_keys, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn(key, F.col("group_id"))
    )
    return (
        keyed.select(key)
        .distinct()
        .join(members, key, "left")
        .select(
            key,
            F.coalesce("group_id", key).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
