"""Test queries that have no single exact result against exact counts and held-out outcomes."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dimtide.customer import HISTORY_TABLE, STAGING_TABLE
from dimtide.functions.times import open_end, timestamp
from dimtide.queries import history_reports, revenue, staging
from dimtide.queries.inputs import read_table
from dimtide.queries.revenue_sql import PURCHASE_VERSION_NUMBERS
from dimtide.reports.propensity import predict_change_probabilities
from dimtide.reports.staging import estimate_keys_per_load
from tests.helpers import to_multiset, query_expected_rows

CUTOFF = datetime(2023, 7, 1)


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param)


def test_customers_per_load_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT load_time, count(*), count(DISTINCT customer_id),
            (SELECT count(DISTINCT customer_id) FROM customer_raw WHERE load_time <= r.load_time)
        FROM customer_raw r GROUP BY load_time
    """
    estimates = sorted(to_multiset(staging.approx_customers_per_load(spark, data_dir)))
    for estimate, exact in zip(
        estimates, sorted(query_expected_rows(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_key_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    staged_df = read_table(spark, large_dir, STAGING_TABLE)
    duplicated_df = staged_df.union(staged_df).repartition(5)
    assert to_multiset(
        estimate_keys_per_load(duplicated_df, "row_seq"), "keys", "keys_so_far"
    ) == to_multiset(
        estimate_keys_per_load(staged_df, "row_seq"), "keys", "keys_so_far"
    )


def test_key_estimates_are_zero_when_all_keys_are_null(spark, odd_dir):
    null_keys_df = read_table(spark, odd_dir, STAGING_TABLE).where(
        "customer_id IS NULL"
    )
    assert set(
        to_multiset(
            estimate_keys_per_load(null_keys_df, "customer_id"), "keys", "keys_so_far"
        )
    ) == {(0, 0)}


def test_hot_customers_are_exactly_those_meeting_frequency_threshold(spark, data_dir):
    sql = """
        SELECT customer_id, count(*) AS own, sum(count(*)) OVER () AS total
        FROM customer_raw WHERE customer_id IS NOT NULL GROUP BY 1 QUALIFY own * 1000 >= total
    """
    assert to_multiset(
        staging.approx_hot_customers(spark, data_dir)
    ) == query_expected_rows(data_dir, sql)


def test_lifetime_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    sql = """
        SELECT country, date_diff('second', start_time, end_time) FROM customer_history
        WHERE NOT is_current AND start_time < end_time AND end_time < '9999-12-31'
    """
    lifetimes = list(query_expected_rows(data_dir, sql).elements())
    report = to_multiset(history_reports.approx_version_lifetimes(spark, data_dir))
    assert {row[0]: row[1] for row in report} == Counter(
        country for country, _ in lifetimes
    )
    for country, count, *quantiles in report:
        sorted_lifetimes = sorted(
            seconds for row_country, seconds in lifetimes if row_country == country
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, seconds in enumerate(sorted_lifetimes, 1)
                if seconds == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_surrogate_keys_map_one_to_one_to_versions(spark, data_dir):
    facts_df = revenue.star_schema_load(spark, data_dir)
    assert to_multiset(facts_df.drop("customer_key")) == query_expected_rows(
        data_dir, PURCHASE_VERSION_NUMBERS
    )
    member_keys = {
        ((customer_id, version_no) if version_no else "unknown", key)
        for customer_id, version_no, key in to_multiset(
            facts_df, "customer_id", "version_no", "customer_key"
        )
    }
    assert (
        len(member_keys)
        == len({member for member, _ in member_keys})
        == len({key for _, key in member_keys})
    )
    assert all(key is not None for _, key in member_keys)


def test_surrogate_keys_are_deterministic_across_loads(spark, odd_dir):
    first, second = (
        to_multiset(revenue.star_schema_load(spark, odd_dir)) for _ in range(2)
    )
    assert first == second


def test_propensity_returns_observed_values_and_valid_probability(spark, data_dir):
    sql = f"""
        SELECT customer_id, count(DISTINCT start_time) FILTER (start_time < '{CUTOFF}') AS past,
            bool_or(start_time >= '{CUTOFF}' AND start_time < '2024-01-01')
        FROM customer_history WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past > 0
    """
    scored_df = history_reports.change_propensity(spark, data_dir)
    assert to_multiset(scored_df.drop("probability")) == query_expected_rows(
        data_dir, sql
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in to_multiset(scored_df, "probability")
    )


def test_propensity_outperforms_version_count_baseline_on_holdout(spark, large_dir):
    scored_pdf = (
        history_reports.change_propensity(spark, large_dir).toArrow().to_pandas()
    )

    def compute_roc_auc(scores):
        positive_count = scored_pdf.changed.sum()
        u_statistic = (
            scores.rank()[scored_pdf.changed].sum()
            - positive_count * (positive_count + 1) / 2
        )
        return u_statistic / positive_count / (len(scored_pdf) - positive_count)

    assert compute_roc_auc(scored_pdf.probability) > compute_roc_auc(
        scored_pdf.past_versions
    )
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.changed.mean(), abs=0.05
    )


def test_post_cutoff_data_does_not_leak_into_model(spark, sample_dir):
    history_df = read_table(spark, sample_dir, HISTORY_TABLE)
    pre_cutoff_df = (
        history_df.where(F.col("start_time") < timestamp(CUTOFF))
        .withColumns({"end_time": open_end(), "is_current": F.lit(True)})
        .repartition(3)
    )
    full_predictions, pre_cutoff_predictions = (
        to_multiset(
            predict_change_probabilities(df, "customer_id", CUTOFF, 6),
            "customer_id",
            "probability",
        )
        for df in (history_df, pre_cutoff_df)
    )
    assert full_predictions == pre_cutoff_predictions
