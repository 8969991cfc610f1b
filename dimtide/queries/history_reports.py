"""Queries that read, audit and analyse the history table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimtide.customer import DIMENSION_TABLE, HISTORY_TABLE
from dimtide.model import CUSTOMER
from dimtide.operators.as_of import changes_between, snapshot_as_of
from dimtide.operators.maintenance import to_date_ranges, build_type3_view
from dimtide.queries.inputs import (
    rename_key_counts,
    read_table,
    read_tables,
    with_end_time_as_string,
)
from dimtide.reports import audits, trends
from dimtide.reports.identity import find_linked_keys
from dimtide.reports.propensity import predict_change_probabilities

_MID_2023 = datetime(2023, 7, 1)


def history_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions flagged as current."""
    return with_end_time_as_string(
        read_table(spark, data_dir, HISTORY_TABLE).where("is_current")
    )


def history_closed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed versions and how long each was valid."""
    return with_end_time_as_string(
        trends.get_closed_versions(read_table(spark, data_dir, HISTORY_TABLE))
    )


def dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the dimension as of 1 July 2023."""
    return snapshot_as_of(
        read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER, _MID_2023
    )


def history_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change feed for the first half of 2023, so that a consumer can catch up."""
    history = read_table(spark, data_dir, HISTORY_TABLE)
    return changes_between(history, CUSTOMER, datetime(2023, 1, 1), _MID_2023)


def history_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history at daily grain, with each range ending the day before the next starts."""
    return to_date_ranges(read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER)


def scd3_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 3 view with each customer's current email and previous distinct email."""
    return build_type3_view(
        read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER, "email"
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with overlaps, gaps, empty intervals, duplicate start times or invalid current flags."""
    return audits.find_integrity_violations(
        read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER.key
    )


def history_dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify mismatches between the dimension and the current history versions, per customer."""
    dimension, history = read_tables(spark, data_dir, DIMENSION_TABLE, HISTORY_TABLE)
    return audits.reconcile(dimension, history, CUSTOMER)


def monthly_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country at the start of each month from January 2021 to March 2024."""
    history = read_table(spark, data_dir, HISTORY_TABLE)
    month_range = (date(2021, 1, 1), date(2024, 3, 1))
    return rename_key_counts(
        trends.count_keys_per_month(history, CUSTOMER, "country", *month_range)
    )


def customer_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between countries per year."""
    return rename_key_counts(
        trends.moves(
            read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER.key, "country"
        )
    )


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per attribute and month, to help decide which attributes need history tracking."""
    return rename_key_counts(
        trends.count_changes_per_month(
            read_table(spark, data_dir, HISTORY_TABLE), CUSTOMER
        )
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lifetime quantiles of closed versions per country."""
    return trends.compute_lifetime_quantiles(
        read_table(spark, data_dir, HISTORY_TABLE), "country"
    )


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that have ever shared an email and so probably belong to the same person."""
    return find_linked_keys(
        read_table(spark, data_dir, HISTORY_TABLE),
        CUSTOMER.key,
        "email",
        max_holders=10,
    )


def change_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of getting a new version within six months of 1 July 2023."""
    history = read_table(spark, data_dir, HISTORY_TABLE)
    return predict_change_probabilities(
        history, CUSTOMER.key, _MID_2023, horizon_months=6
    )
