"""Test that larger inputs increase task count rather than task size, without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimtide import CUSTOMER
from dimtide.operators.loads import merge_loads
from dimtide.operators.policies import type4_policy
from dimtide.plans import ordered
from dimtide.queries import histories, histories_sql
from dimtide.session import setting
from tests.helpers import to_multiset, day, query_expected_rows, create_df

TASK_ROWS = "spark.dimtide.taskRows"
TASK_ROW_LIMIT = 500
# Allow headroom: hash partitioning and sampled range boundaries only roughly balance the rows.
MAX_ROWS_PER_TASK = 1.5 * TASK_ROW_LIMIT


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with (
        setting(spark, TASK_ROWS, TASK_ROW_LIMIT),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def create_two_loads(spark, customer_count, time_column):
    return spark.range(customer_count).select(
        F.col("id").alias(CUSTOMER.key),
        *(F.col("id").cast("string").alias(name) for name in CUSTOMER.attributes),
        F.explode(F.lit([str(day(1)), str(day(2))]).cast("array<timestamp_ntz>")).alias(
            time_column
        ),
    )


def get_max_task_rows_and_values(df, *columns):
    rows_with_partition_id = list(
        to_multiset(df.select(F.spark_partition_id(), *columns)).elements()
    )
    return max(Counter(row[0] for row in rows_with_partition_id).values()), Counter(
        row[1:] for row in rows_with_partition_id
    )


@pytest.mark.parametrize("load_count", [2, 10_000], ids=["few loads", "many loads"])
def test_backlog_merge_limits_rows_per_task(spark, load_count):
    empty_df = create_df(spark, CUSTOMER.table_schema, [])
    deduplicated_df = create_two_loads(spark, 6000, "load_time")
    feed_df = merge_loads(
        empty_df, deduplicated_df, type4_policy(CUSTOMER), load_count
    ).feed
    inserts_df = feed_df.where("change_action = 'INSERT'")
    max_task_rows, values = get_max_task_rows_and_values(
        inserts_df, "changed_at", "change_is_update"
    )
    assert values == {(day(1), False): 6000, (day(2), True): 6000}
    assert max_task_rows < MAX_ROWS_PER_TASK


@pytest.mark.usefixtures("tiny_limits")
def test_ordering_limits_rows_per_task_for_hot_and_regular_keys(spark):
    df = spark.range(16_000).withColumn("key", F.col("id") % 2 * F.col("id"))
    numbered_df = (
        ordered.order_by_key(df, ["key"], ["id"]).add(n=ordered.position()).rows
    )
    max_task_rows, values = get_max_task_rows_and_values(numbered_df, "id", "n")
    assert values == Counter((n, 1 if n % 2 else n // 2 + 1) for n in range(16_000))
    assert max_task_rows < MAX_ROWS_PER_TASK


@pytest.mark.usefixtures("either_plan")
def test_task_size_does_not_affect_history(spark, odd_dir):
    with setting(spark, TASK_ROWS, 10):
        history = to_multiset(histories.staging_to_scd4_history(spark, odd_dir))
    assert history == query_expected_rows(
        odd_dir, histories_sql.STAGING_TO_SCD4_HISTORY
    )
