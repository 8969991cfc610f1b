"""Many-to-one joins that support skew join optimization in adaptive query execution (AQE).

The right side has one row per key, so these joins never fan out. Spark broadcasts that side if it
is under the broadcast threshold. Otherwise it splits skewed partitions of the left side, but only
when both sides come directly from a shuffle, and a right side that was just grouped by the join key
does not. Joining with ``<=>`` hashes on a different expression than that grouping, which gives the
right side its own shuffle and keeps the join splittable, including for null keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_NEW = "_is_new"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join in the non-key columns of ``lookup_df``, which must have at most one row per key."""
    if not nulls_match:
        for key in keys:
            lookup_df = lookup_df.where(F.col(key).isNotNull())
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup(
        df, other.select(*keys).distinct(), keys, "semi", nulls_match=nulls_match
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup(
        df, other.select(*keys).distinct(), keys, "anti", nulls_match=nulls_match
    )


def filter_new_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key does not exist in ``target``.

    The target is first filtered to the batch's keys, so a small batch avoids shuffling the rest.
    """
    return anti_join(batch, semi_join(target.select(*keys), batch, keys), keys)


def with_new_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a null-padded row, flagged by ``IS_NEW``, for each key found only in ``other``.

    A lookup from the result replaces a full outer join, for which Spark can neither broadcast a
    side nor split skewed partitions.
    """
    new_df = filter_new_keys(df, other.select(*keys).distinct(), keys).withColumn(
        IS_NEW, F.lit(True)
    )
    return df.withColumn(IS_NEW, F.lit(False)).unionByName(
        new_df, allowMissingColumns=True
    )
