"""Test that skew-aware plans match brute-force results and distribute hot keys across partitions."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from dimtide import OPEN_END, Dimension
from dimtide.operators.as_of import join_as_of
from dimtide.plans import ordered
from dimtide.plans.components import connected_components
from dimtide.plans.joins import lookup
from dimtide.plans.ranges import repeat_rows
from dimtide.plans.scratch import materialize, scratch_scope
from dimtide.plans.skew import KeySet, find_hot_keys, skew_aware_lookup
from dimtide.queries.catalog import QUERIES
from dimtide.session import SLICE_ROWS, setting, apply_plan_settings
from tests.helpers import to_multiset, create_df


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df):
    partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark, row_count):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(row_count, numPartitions=8).withColumn("key", key)


@pytest.mark.usefixtures("either_plan")
def test_ordered_window_functions_match_brute_force(spark):
    rng = Random(1)
    rows = [
        (rng.choice([0, 0, None, n % 9]), n, rng.choice([None, n % 7]))
        for n in range(120)
    ]
    df = create_df(spark, "key long, n long, value long", rows)
    result = ordered.order_by_key(df, ["key"], ["n"]).add(
        position=ordered.position(),
        previous=ordered.previous("value"),
        following=ordered.next_value("value"),
        max_before=ordered.max_before("value"),
        min_after=ordered.min_after("value"),
        sum_before=ordered.sum_before("value"),
    )
    expected = Counter()
    for key, n, value in rows:
        before = [other for k, m, other in rows if k == key and m < n]
        after = [other for k, m, other in rows if k == key and m > n]
        non_null_before, non_null_after = (
            [v for v in frame if v is not None] for frame in (before, after)
        )
        neighbours = (before[-1] if before else None, after[0] if after else None)
        extremes = (
            max(non_null_before, default=None),
            min(non_null_after, default=None),
        )
        expected[
            key, n, value, len(before) + 1, *neighbours, *extremes, sum(non_null_before)
        ] += 1
    assert to_multiset(result.rows) == expected


def test_hot_key_sort_is_distributed_across_partitions(spark):
    with (
        setting(spark, SLICE_ROWS, 1000),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        ordered_by_id = ordered.order_by_key(
            create_skewed_df(spark, 60_000), ["key"], ["id"]
        )
        assert (
            max_partition_fraction(
                ordered_by_id.add(n=ordered.position()).rows.where("n > 0")
            )
            < 0.125
        )


def test_skew_aware_lookup_distributes_hot_key_and_preserves_matches(spark):
    with (
        setting(spark, SLICE_ROWS, 1000),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        lookup_df = spark.range(60_000).select(F.col("id").cast("int").alias("key"))
        joined_df = skew_aware_lookup(
            create_skewed_df(spark, 60_000), lookup_df, ["key"], "inner"
        )
        assert joined_df.count() == 60_000
        assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("size", [0, 3, 300])
def test_key_set_of_any_size_splits_matched_and_unmatched_rows(spark, size):
    keys = KeySet(spark.range(size))
    df = create_df(spark, "id long", zip([None, *range(400)]))
    assert bool(keys) == bool(size)
    assert to_multiset(keys.only(df)) == Counter(zip(range(size)))
    assert to_multiset(keys.others(df)) == Counter(zip([None, *range(size, 400)]))


def test_uniformly_distributed_keys_are_not_hot(spark):
    with setting(spark, SLICE_ROWS, 1000):
        assert (
            find_hot_keys(
                spark.range(60_000).withColumn("key", F.col("id") % 20), ["key"]
            )
            is None
        )


def test_aqe_skew_join_applies_to_lookup_against_aggregate(spark, capsys):
    session = apply_plan_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = create_skewed_df(session, 60_000).withColumn(
        "text", F.md5(F.col("id").cast("string"))
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("text"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 20_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    with setting(spark, SLICE_ROWS, 100):
        repeated_df = repeat_rows(
            create_df(spark, "n long, copies long", [(1, 20_001), (2, 0)]), "copies"
        )
        assert to_multiset(repeated_df) == {(1,): 20_001}
        assert max_partition_fraction(repeated_df) < 0.25


@pytest.mark.usefixtures("either_plan")
def test_as_of_join_matches_brute_force_on_nested_intervals(spark):
    rng = Random(2)
    dimension = Dimension("key", ("label",))

    def generate_timestamp():
        scale = rng.choice([1, 1000, 10**7, 10**13])
        return datetime(2022, 1, 1) + timedelta(
            microseconds=rng.randrange(-9, 9) * scale
        )

    history = [
        (
            rng.choice([0, 0, 1, n, None]),
            rng.choice("abc"),
            generate_timestamp(),
            generate_timestamp(),
            False,
        )
        for n in range(150)
    ]
    history.append((1, "always", datetime(1, 1, 1), OPEN_END, True))
    facts = [
        (rng.choice([0, 1, n, None]), generate_timestamp()) for n in range(300)
    ] + [(0, None)] * 2

    def get_version_as_of(key, event_time):
        matching_versions = [
            (start, end, label)
            for version_key, label, start, end, _ in history
            if None not in (key, event_time)
            and version_key == key
            and start <= event_time < end
        ]
        start, _, label = max(matching_versions, default=(None, None, None))
        return label, start

    joined_df = join_as_of(
        create_df(spark, "key long, at timestamp_ntz", facts),
        "at",
        create_df(spark, dimension.history_schema, history),
        dimension,
        ["label"],
    )
    assert to_multiset(joined_df) == Counter(
        (*fact, *get_version_as_of(*fact)) for fact in facts
    )


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = Random(3).sample(range(-200, 200), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(999, 999)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a long, b long", edges))
    ) == Counter(expected)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not ours").write_text("stays")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch_scope(session):
        assert materialize(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "not ours").exists()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("customer_lookup", "In(customer_id"),
        ("dimension_as_of", "LessThanOrEqual(start_time"),
        ("history_current_rows", "EqualTo(is_current,true)"),
        ("next_scheduled_runs", "EqualTo(run_state,SCHEDULED)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd_dir, capsys, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, odd_dir), capsys)


@pytest.mark.parametrize(
    "name",
    [
        "customer_move_flows",
        "feed_hazard_audit",
        "history_integrity_audit",
        "pit_restated_purchases",
        "pit_unmatched_purchases",
        "scd3_from_history",
        "task_staging_races",
    ],
)
def test_reports_prune_columns_and_use_only_equi_joins(spark, odd_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    for forbidden_term in ("street", "CartesianProduct", "NestedLoopJoin", "Python"):
        assert forbidden_term not in plan
