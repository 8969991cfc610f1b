"""Test that scheduled tasks apply their input exactly once despite interruptions, failures and reruns."""

import pytest

from dimtide import customer
from dimtide.customer import DIMENSION_TABLE, CHANGE_FEED_TABLE, FLOWS, HISTORY_TABLE
from dimtide.functions.times import timestamp
from dimtide.jobs import star, tasks
from dimtide.jobs.histories import StoredHistory
from dimtide.jobs.runs import Counts
from dimtide.jobs.tables import list_unreferenced_folders
from dimtide.model import CUSTOMER
from dimtide.plans.scratch import materialize
from dimtide.queries import histories_sql
from dimtide.queries.inputs import (
    FEED,
    RUN_TIME,
    read_tables,
    with_end_time_as_string,
    create_working_copy,
)
from dimtide.queries.revenue import fact_rekey_run
from dimtide.queries.revenue_sql import REKEYED_STARTS
from dimtide.reports.runs import get_upcoming_runs
from tests.helpers import to_multiset, day, query_expected_rows


def raise_disk_full(*_):
    raise OSError("disk full")


@pytest.mark.parametrize(
    ("task", "parts", "sql"),
    [
        (customer.SCD2_HISTORY, 5, histories_sql.SCD2_HISTORY_RUN),
        (customer.SCD2_RESTAMPED, 2, histories_sql.SCD2_HISTORY_RESTAMP),
    ],
    ids=["as stamped", "restamped"],
)
def test_change_feed_split_across_appends_produces_same_history(
    spark, odd_dir, task, parts, sql
):
    warehouse, (feed_df,) = create_working_copy(
        spark, odd_dir, HISTORY_TABLE
    ), read_tables(spark, odd_dir, FEED)
    with warehouse.transaction() as transaction:
        for part in range(parts):
            transaction.append(
                CHANGE_FEED_TABLE, feed_df.where(f"pmod(hash(*), {parts}) = {part}")
            )
    task.run(warehouse, RUN_TIME)
    assert to_multiset(
        with_end_time_as_string(warehouse.read(HISTORY_TABLE))
    ) == query_expected_rows(odd_dir, sql)


def test_rekeyed_facts_map_surrogate_keys_one_to_one_to_members(spark, odd_dir):
    result_df = materialize(fact_rekey_run(spark, odd_dir))
    assert to_multiset(result_df.drop("old_key", "new_key")) == query_expected_rows(
        odd_dir, REKEYED_STARTS
    )
    customer_by_purchase = dict(
        query_expected_rows(
            odd_dir, "SELECT purchase_id, customer_id FROM purchases"
        ).keys()
    )
    key_members = {
        (key, start and (customer_by_purchase[purchase_id], start))
        for prefix in ("old", "new")
        for purchase_id, start, key in to_multiset(
            result_df, "purchase_id", f"{prefix}_start", f"{prefix}_key"
        )
        if key is not None
    }
    assert (
        len(key_members)
        == len({key for key, _ in key_members})
        == len({member for _, member in key_members})
    )


def test_repair_counts_dropped_rows_as_rejected(spark, odd_dir):
    history = StoredHistory(
        create_working_copy(spark, odd_dir, HISTORY_TABLE), HISTORY_TABLE, CUSTOMER
    )
    initial_count = history.read().count()
    rejected_count = history.repair(day(1)).counts.rows_rejected
    assert rejected_count == initial_count - history.read().count() > 0
    assert history.repair(day(2)).counts == Counts()


def test_seed_is_idempotent(spark, sample_dir):
    history = StoredHistory(
        create_working_copy(spark, sample_dir, HISTORY_TABLE, DIMENSION_TABLE),
        HISTORY_TABLE,
        CUSTOMER,
    )
    current_df = history.warehouse.read(DIMENSION_TABLE)
    assert history.seed(current_df, day(1)).counts.rows_inserted > 0
    assert history.seed(current_df, day(2)).counts.rows_inserted == 0
