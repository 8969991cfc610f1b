"""Queries that profile the staging table before a merge."""

from pyspark.sql import DataFrame, SparkSession

from dimtide.customer import DIMENSION_TABLE, STAGING_TABLE
from dimtide.functions.rows import NullComparison
from dimtide.model import CUSTOMER
from dimtide.queries.inputs import rename_key_counts, read_table, read_tables
from dimtide.reports import dry_runs, staging


def staging_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row per customer, for use as a deterministic merge source."""
    return staging.get_latest_rows(read_table(spark, data_dir, STAGING_TABLE), CUSTOMER)


def staging_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting rows within a single load."""
    return staging.find_conflicting_keys(
        read_table(spark, data_dir, STAGING_TABLE), CUSTOMER
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and padded values that would overwrite valid data, per load and attribute."""
    return staging.profile_attributes(
        read_table(spark, data_dir, STAGING_TABLE), CUSTOMER
    )


def approx_customers_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct customer counts for sizing merges."""
    return rename_key_counts(
        staging.estimate_keys_per_load(
            read_table(spark, data_dir, STAGING_TABLE), CUSTOMER.key
        )
    )


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.1% of staged rows."""
    return staging.find_heavy_hitters(
        read_table(spark, data_dir, STAGING_TABLE), CUSTOMER.key, one_in=1000
    )


def scd1_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the SCD Type 1 merge would update and insert, without writing anything."""
    target, staged = read_tables(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    return dry_runs.compute_merge_counts(target, staged, CUSTOMER, NullComparison.EMPTY)


def change_predicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which null comparison modes detect a change in each staged row of an existing customer."""
    target, staged = read_tables(spark, data_dir, DIMENSION_TABLE, STAGING_TABLE)
    return dry_runs.compute_change_flags(target, staged, CUSTOMER)
