"""Test DML statements, merges and change feeds on a dimension with two attributes."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimtide import OPEN_END, Dimension
from dimtide.functions.rows import NullComparison
from dimtide.operators.change_sets import merge_change_set, type2_change_set
from dimtide.operators.dml import Delete, Insert, Update, apply_statements
from dimtide.operators.feed import diff_snapshots, replay_feed
from dimtide.operators.maintenance import repair
from dimtide.operators.merge import SOURCE, InsertUnmatched, Keep, merge
from dimtide.operators.policies import type1_policy
from dimtide.operators.upsert import merge_all_rows, merge_latest_rows
from dimtide.operators.versioning import (
    apply_mixed_types,
    apply_snapshot,
    restamp_changes,
)
from dimtide.reports.audits import find_integrity_violations
from dimtide.reports.feed import get_attribute_changes
from tests.helpers import to_multiset, day, create_df

SHOP = Dimension("shop_id", ("name", "town"))
STAGED_SCHEMA = "shop_id long, name string, town string, row_seq long"


def generate_random_rows(seed, row_count=40):
    rng, values = Random(seed), [None, "", "a", "b"]
    return [
        (
            rng.choice([None, 1, 1, 2, n]),
            *rng.choices(values, k=2),
            day(rng.randint(1, 3)),
        )
        for n in range(row_count)
    ]


def generate_random_history(spark, seed):
    end_times = Random(seed).choices([day(2), day(4), OPEN_END], k=40)
    rows = [
        (*row, end, end == OPEN_END)
        for row, end in zip(generate_random_rows(seed), end_times, strict=True)
    ]
    return create_df(spark, SHOP.history_schema, rows)


def test_statements_run_in_order_and_feed_contains_net_changes(spark):
    target_df = create_df(
        spark, SHOP.table_schema, [(1, "a", "x", day(1)), (2, None, "y", day(1))]
    )
    statements = [
        Update(F.col("name") == "a", {"name": F.col("town"), "town": F.col("name")}),
        Insert(
            create_df(spark, "shop_id long, name string", [(3, "new"), (4, "gone")])
        ),
        Delete(F.col("name") == "gone"),
    ]
    result = apply_statements(target_df, statements, day(5))
    assert to_multiset(result.table) == Counter(
        [(1, "x", "a", day(1)), (2, None, "y", day(1)), (3, "new", None, day(5))]
    )
    assert to_multiset(
        result.feed, "name", "change_action", "change_is_update"
    ) == Counter(
        [("a", "DELETE", True), ("x", "INSERT", True), ("new", "INSERT", False)]
    )


def test_attribute_changes_pair_update_preimages_with_postimages(spark):
    target_df = create_df(
        spark, SHOP.table_schema, [(1, "a", "x", day(1)), (1, "b", "x", day(1))]
    )
    result = apply_statements(
        target_df, [Update(F.lit(True), {"name": F.repeat("name", 2)})], day(5)
    )
    changes_df = get_attribute_changes(result.feed, SHOP)
    assert to_multiset(changes_df, "old_value", "new_value") == Counter(
        [("a", "aa"), ("b", "bb")]
    )


def test_update_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="colour"):
        update = Update(F.lit(True), {"colour": F.lit("red")})
        apply_statements(create_df(spark, SHOP.table_schema, []), [update], day(1))


def test_merge_applies_first_matching_clause(spark):
    target_df = create_df(
        spark, SHOP.table_schema, [(n, "old", None, day(1)) for n in (1, 2, 3, 4, None)]
    )
    source_df = create_df(
        spark, "shop_id long, name string", [(n, "new") for n in (1, 2, 3, 5, 6, None)]
    )
    key = F.col("shop_id")
    source_name = F.col(SOURCE)["name"]
    clauses = [
        Keep(key <= 1),
        Delete(key <= 2),
        Update(F.lit(True), {"name": source_name}),
        InsertUnmatched({"shop_id": key, "name": source_name}, where=key == 5),
    ]
    merged_df = merge(target_df, source_df, ["shop_id"], clauses, day(5)).table.drop(
        "town"
    )
    unchanged_rows = [(n, "old", day(1)) for n in (1, 4, None)]
    assert to_multiset(merged_df) == Counter(
        [*unchanged_rows, (3, "new", day(1)), (5, "new", day(5))]
    )


def test_merge_without_ordering_rejects_duplicate_source_keys(spark):
    target_df = create_df(spark, SHOP.table_schema, [(1, "old", None, day(1))])
    source_df = create_df(
        spark, "shop_id long, name string", [(1, "one"), (1, "other")]
    )
    clauses = [Update(F.lit(True), {"name": F.col(SOURCE)["name"]})]
    with pytest.raises(PySparkException, match="several source rows"):
        merge(target_df, source_df, ["shop_id"], clauses, day(5)).table.collect()


@pytest.mark.parametrize(
    ("rule", "restamped"),
    [
        (NullComparison.PLAIN, {1}),
        (NullComparison.EMPTY, {1, 2}),
        (NullComparison.STRICT, {1, 2, 3}),
    ],
)
def test_stricter_null_comparison_detects_more_changes(spark, rule, restamped):
    old_names = {1: "a", 2: None, 3: None, 4: None}
    new_names = {1: "b", 2: "b", 3: "", 4: None}
    target_df = create_df(
        spark,
        SHOP.table_schema,
        [(n, name, "x", day(1)) for n, name in old_names.items()],
    )
    staged_df = create_df(
        spark, STAGED_SCHEMA, [(n, name, "x", n) for n, name in new_names.items()]
    )
    merged_df = merge_latest_rows(
        target_df, staged_df, type1_policy(SHOP, rule), day(5)
    ).table
    assert {
        n for n, _, _, updated_at in to_multiset(merged_df) if updated_at > day(1)
    } == restamped


@pytest.mark.usefixtures("either_plan")
def test_each_target_row_is_updated_from_last_differing_staged_row(spark):
    target_df = create_df(
        spark, SHOP.table_schema, [(1, "a", "x", day(1)), (1, "b", "x", day(1))]
    )
    staged_df = create_df(
        spark, STAGED_SCHEMA, [(1, name, "x", n) for n, name in enumerate("ddcaaaaa")]
    )
    assert to_multiset(
        merge_all_rows(target_df, staged_df, type1_policy(SHOP), day(5)).table, "name"
    ) == Counter([("c",), ("a",)])


@pytest.mark.usefixtures("either_plan")
def test_replaying_snapshot_diff_reproduces_new_snapshot(spark):
    old_df, new_df = (
        create_df(spark, SHOP.table_schema, generate_random_rows(seed, 80))
        for seed in (1, 2)
    )
    assert to_multiset(
        replay_feed(old_df, diff_snapshots(old_df, new_df, SHOP))
    ) == to_multiset(new_df)


@pytest.mark.parametrize(
    ("stamp", "as_merged"),
    [
        (day(3), [("a", day(3), day(3), False)]),
        (day(2), [("a", day(3), OPEN_END, False), ("b", day(2), day(3), False)]),
    ],
    ids=["unstamped", "backdated"],
)
def test_update_with_stale_timestamp_is_current_only_when_restamped(
    spark, stamp, as_merged
):
    history_df = create_df(
        spark, SHOP.history_schema, [(1, "a", "x", day(3), OPEN_END, True)]
    )
    old_df = create_df(spark, SHOP.table_schema, [(1, "a", "x", day(3))])
    feed_df = diff_snapshots(
        old_df, create_df(spark, SHOP.table_schema, [(1, "b", "x", stamp)]), SHOP
    )

    merged = merge_change_set(
        history_df, type2_change_set(feed_df, history_df, SHOP, day(9)), SHOP
    )
    assert to_multiset(merged.apply(history_df).drop("shop_id", "town")) == Counter(
        as_merged
    )
    restamped = restamp_changes(feed_df, history_df, SHOP, day(9))
    assert to_multiset(restamped.apply(history_df).drop("shop_id", "town")) == Counter(
        [("a", day(3), day(9), False), ("b", day(9), OPEN_END, True)]
    )


def test_repair_is_idempotent_and_leaves_only_gaps(spark):
    repaired_df = repair(generate_random_history(spark, 3), SHOP)
    assert to_multiset(repair(repaired_df, SHOP)) == to_multiset(repaired_df)
    violations_df = find_integrity_violations(repaired_df, SHOP.key).drop(
        "shop_id", "versions", "gap_count"
    )
    assert set(to_multiset(violations_df)) <= {(0, 0, 0, 0, 0), (1, 0, 0, 0, 0)}


@pytest.mark.parametrize(
    "revise",
    [
        lambda source_df, history_df, run_time: apply_snapshot(
            source_df, history_df, SHOP, run_time
        ),
        lambda source_df, history_df, run_time: apply_mixed_types(
            source_df, history_df, SHOP, ["name"], run_time
        ),
    ],
    ids=["snapshot", "mixed types"],
)
def test_applying_source_rows_is_idempotent(spark, revise):
    source_df = create_df(spark, SHOP.table_schema, generate_random_rows(4))
    history_df = generate_random_history(spark, 5)
    first_result = to_multiset(revise(source_df, history_df, day(8)).apply(history_df))
    history_df = create_df(spark, SHOP.history_schema, first_result.elements())
    assert (
        to_multiset(revise(source_df, history_df, day(9)).apply(history_df))
        == first_result
    )
