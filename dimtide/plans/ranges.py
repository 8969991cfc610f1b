"""Explode rows while distributing the output across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.session import get_shuffle_partitions, get_slice_rows


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, *, spread: bool = True
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, or none for an empty range.

    Ranges are split into chunks, which are repartitioned before being exploded if ``spread`` is
    set. The partition count is explicit because AQE would otherwise coalesce the partitions based
    on their size before the explode.
    """
    spark = df.sparkSession
    chunk_size = get_slice_rows(spark)
    chunk_starts = F.explode(F.sequence(start, end, F.lit(chunk_size)))
    chunks = df.where(start <= end).withColumn("_from", chunk_starts)
    if spread:
        chunks = chunks.repartition(get_shuffle_partitions(spark), *chunks.columns)
    values = F.explode(
        F.sequence("_from", F.least(F.col("_from") + chunk_size - 1, end))
    )
    return chunks.withColumn(output_col, values).drop("_from")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return explode_range(df, F.lit(1), F.col(count_col), "_copy").drop(
        count_col, "_copy"
    )
