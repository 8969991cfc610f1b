"""Revenue queries built on point-in-time joins of purchases to customer history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.customer import (
    DIMENSION_TABLE,
    CHANGE_FEED_TABLE,
    HISTORY_TABLE,
    MAINTAIN_STAR_SCHEMA,
    LIVE_STAR_SCHEMA,
    STAR_SCHEMA,
)
from dimtide.functions.times import timestamp
from dimtide.model import CUSTOMER
from dimtide.queries.inputs import (
    EDITS,
    FEED,
    PURCHASES,
    RUN_TIME,
    rename_key_counts,
    read_table,
    read_tables,
    stream_table,
    create_working_copy,
)
from dimtide.reports import revenue
from dimtide.streaming.totals import start_daily_revenue_stream

_LOCATION = ("country", "state", "city")


def pit_join_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its customer's attributes as of the purchase time."""
    purchases, history = read_tables(spark, data_dir, PURCHASES, HISTORY_TABLE)
    return revenue.with_state_at_purchase(
        purchases, history, CUSTOMER, CUSTOMER.attributes
    )


def pit_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly revenue by customer location as of the purchase time."""
    purchases, history = read_tables(spark, data_dir, PURCHASES, HISTORY_TABLE)
    return rename_key_counts(
        revenue.compute_yearly_revenue(purchases, history, CUSTOMER, _LOCATION)
    )


def revenue_as_was_vs_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by country at purchase time (as-was) and by current country (as-is)."""
    purchases, history, dimension_df = read_tables(
        spark, data_dir, PURCHASES, HISTORY_TABLE, DIMENSION_TABLE
    )
    return revenue.compare_as_was_as_is_revenue(
        purchases, history, dimension_df, CUSTOMER, "country"
    )


def pit_unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that match no customer version, with the reason."""
    purchases, history = read_tables(spark, data_dir, PURCHASES, HISTORY_TABLE)
    return revenue.find_unmatched_purchases(purchases, history, CUSTOMER.key)


def pit_restated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose location must be restated because of a late-arriving edit."""
    purchases, edits = read_tables(spark, data_dir, PURCHASES, EDITS)
    return revenue.find_restated_purchases(purchases, edits, CUSTOMER.key, _LOCATION)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each version a surrogate key and load purchases with the key valid at purchase time."""
    purchases, history = read_tables(spark, data_dir, PURCHASES, HISTORY_TABLE)
    warehouse = create_working_copy(spark, data_dir)
    STAR_SCHEMA.load(warehouse, purchases, history, RUN_TIME)
    return warehouse.read(STAR_SCHEMA.fact_table)


def fact_rekey_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and February's purchases to a star schema, preserving existing keys.

    Returns each purchase's dimension member before and after the run, and whether it was added,
    rekeyed or kept. Use the ``keep-star`` command to run this job on your own warehouse.
    """
    purchases, history = read_tables(spark, data_dir, PURCHASES, HISTORY_TABLE)
    warehouse = create_working_copy(spark, data_dir, **{CHANGE_FEED_TABLE: FEED})

    def read_fact_keys(prefix: str) -> DataFrame:
        facts = warehouse.read(LIVE_STAR_SCHEMA.fact_table)
        fact_keys = facts.select(
            "purchase_id", "version_start", LIVE_STAR_SCHEMA.surrogate
        )
        return fact_keys.toDF("purchase_id", f"{prefix}_start", f"{prefix}_key")

    MAINTAIN_STAR_SCHEMA.start_from(warehouse, history)
    initial_purchases = purchases.where(
        F.col("purchased_at") < timestamp(datetime(2024, 2, 1))
    )
    MAINTAIN_STAR_SCHEMA.add_facts(warehouse, initial_purchases, RUN_TIME)
    old_fact_keys = read_fact_keys("old")
    MAINTAIN_STAR_SCHEMA.run(warehouse, RUN_TIME)
    MAINTAIN_STAR_SCHEMA.add_facts(warehouse, purchases, RUN_TIME)
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    status = (
        F.when(old_key.isNull(), "added")
        .when(old_key != new_key, "rekeyed")
        .otherwise("kept")
    )
    return old_fact_keys.join(read_fact_keys("new"), "purchase_id", "right").withColumn(
        "status", status
    )


def stream_pit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming purchases into daily revenue by country as of the purchase time."""
    purchases = stream_table(spark, data_dir, PURCHASES)
    warehouse = create_working_copy(spark, data_dir)
    history = read_table(spark, data_dir, HISTORY_TABLE)
    query = start_daily_revenue_stream(
        purchases, history, warehouse, "revenue", CUSTOMER, ["country"]
    )
    query.awaitTermination()
    return warehouse.read("revenue")
