"""Count and trace keys in tables that do not enforce key constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.model import Dimension
from dimtide.plans.joins import semi_join


def union_tables(tables: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, recording each row's source table name in ``label_col``."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def count_rows_per_table(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows, distinct ``keys`` and null keys per table, including empty tables."""
    counts = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("keys"),
            F.count_if(F.col(key).isNull()).alias("null_ids"),
        )
        for name, df in tables.items()
    }
    return union_tables(counts, "table_name")


def count_rows_per_key(table: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` for each key. Null keys form one group."""
    return table.groupBy(key).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys with multiple rows. ``variants`` above 1 means that their attributes conflict."""
    key = dimension.key
    duplicate_keys = count_rows_per_key(table, key).where(F.col("row_count") > 1)
    return (
        semi_join(table, duplicate_keys, [key], nulls_match=True)
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*dimension.attributes)).alias("variants"),
            F.min("update_timestamp").alias("first_stamp"),
            F.max("update_timestamp").alias("last_stamp"),
        )
    )


def trace_keys(
    tables: Mapping[str, DataFrame], key: str, key_values: Sequence[int]
) -> DataFrame:
    """Return the rows for a few keys across tables, with ``source_table`` and all table columns.

    ``update_timestamp`` is renamed to ``start_time`` to match the history schema.
    """
    aligned = {
        name: df.withColumnRenamed("update_timestamp", "start_time")
        for name, df in tables.items()
    }
    return union_tables(aligned, "source_table").where(F.col(key).isin(*key_values))
