"""Merge a backlog of staging loads in one batch, with the same result as sequential merges.

A load is the set of rows sharing a ``load_time``. Whether a load changes a row depends on earlier
loads, so each key's loads are folded over its target rows in time order. The table is then read
and written once for the whole backlog instead of once per load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import fields, alias_columns
from dimtide.model import ROW_ID, Dimension
from dimtide.operators.outcome import (
    ACTION,
    BEFORE,
    INSERTED,
    KEPT,
    UPDATED,
    Outcome,
    with_row_ids,
)
from dimtide.operators.policies import MergePolicy
from dimtide.operators.upsert import arrival
from dimtide.plans.joins import lookup, with_new_keys
from dimtide.plans.ordered import order_by_key, position
from dimtide.plans.scratch import materialize
from dimtide.plans.skew import (
    ARRAY_SCAN_COST,
    KeySet,
    partition_by_key,
    skew_aware_lookup,
)
from dimtide.session import get_loads_per_pass

_LOADS_PER_BLOCK = 16


def get_latest_per_load(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row for each non-null key in each load."""
    latest_row = F.max_by(F.struct(*staged.columns), arrival(staged, dimension)).alias(
        "row"
    )
    keyed_rows = staged.dropna(subset=[dimension.key])
    return (
        keyed_rows.groupBy(dimension.key, "load_time").agg(latest_row).select("row.*")
    )


def merge_loads(
    target: DataFrame, latest_rows: DataFrame, policy: MergePolicy, max_loads: int
) -> Outcome:
    """Merge the output of :func:`get_latest_per_load`, using ``load_time`` as update and change time.

    The outcome includes every intermediate change, not just the net change. ``max_loads`` is any
    upper bound on the number of loads per key.
    """
    dimension = policy.dimension
    row = F.struct("load_time", *dimension.attributes).alias("row")
    loads = latest_rows.select(dimension.key, "load_time", row)
    row_count = latest_rows.count()
    if max_loads > get_loads_per_pass(latest_rows.sparkSession):
        return _apply_loads_in_passes(target, loads, policy, row_count)
    partitioned = partition_by_key(loads, [dimension.key], row_count)
    return _apply_loads(
        target, partitioned.groupBy(dimension.key).agg(_collect_sorted_loads()), policy
    )


def find_out_of_order_keys(
    new_loads: DataFrame, merged_loads: DataFrame, key: str
) -> DataFrame:
    """Return keys whose earliest new load time, ``_since``, is at or before their last merged load."""
    earliest_new = new_loads.groupBy(key).agg(F.min("load_time").alias("_since"))
    latest_merged = merged_loads.groupBy(key).agg(F.max("load_time").alias("_last"))
    return earliest_new.join(latest_merged, key).where("_since <= _last").drop("_last")


def replay_loads(
    baseline: DataFrame, loads: DataFrame, late_keys: DataFrame, policy: MergePolicy
) -> Outcome:
    """Replay all ``loads`` onto ``baseline`` for the keys from :func:`find_out_of_order_keys`.

    Only changes at or after each key's ``_since`` are reported.
    """
    key = policy.dimension.key
    latest_rows = materialize(
        get_latest_per_load(lookup(loads, late_keys, [key], "semi"), policy.dimension)
    )
    max_loads = latest_rows.groupBy(key).count().agg(F.max("count")).first()[0]
    replayed = merge_loads(
        lookup(baseline, late_keys, [key], "semi"), latest_rows, policy, max_loads
    )
    action = F.when(F.col("changed_at") >= F.col("_since"), F.col(ACTION))
    rows = (
        lookup(replayed.rows, late_keys, [key])
        .withColumn(ACTION, action)
        .drop("_since")
    )
    return Outcome(rows, replayed.columns)


def _collect_sorted_loads() -> Column:
    return F.sort_array(F.collect_list("row")).alias("_loads")


def _apply_loads_in_passes(
    target: DataFrame, loads: DataFrame, policy: MergePolicy, row_count: int
) -> Outcome:
    """Apply loads in passes to bound array size. Only keys over the limit take extra passes."""
    key = policy.dimension.key
    limit = get_loads_per_pass(loads.sparkSession)
    numbered = order_by_key(loads, [key], ["load_time"]).add(number=position()).rows
    pass_column = F.floor((F.col("number") - 1) / limit).alias("pass")
    batches = materialize(
        numbered.groupBy(key, pass_column).agg(_collect_sorted_loads())
    )
    last_pass = batches.agg(F.max("pass")).first()[0]
    if not last_pass:
        return _apply_loads(target, partition_by_key(batches, [key], row_count), policy)

    hot_keys = KeySet(batches.where(F.col("pass") == 1).select(key))
    hot_rows = hot_keys.only(target)
    hot_loads = materialize(hot_keys.only(batches))
    regular_loads = partition_by_key(hot_keys.others(batches), [key], row_count)
    regular_outcome = _apply_loads(hot_keys.others(target), regular_loads, policy)
    rows = regular_outcome.rows
    for pass_index in range(last_pass + 1):
        pass_rows = materialize(
            _apply_loads(
                hot_rows, hot_loads.where(F.col("pass") == pass_index), policy
            ).rows
        )
        hot_rows = Outcome(pass_rows, regular_outcome.columns).table
        rows = rows.unionByName(
            pass_rows.withColumn(KEPT, F.col(KEPT) & (pass_index == last_pass))
        )
    return Outcome(rows, regular_outcome.columns)


def _apply_loads(target: DataFrame, batches: DataFrame, policy: MergePolicy) -> Outcome:
    """Apply each key's ``_loads`` array to each of its target rows, starting from null for new keys."""
    key = policy.dimension.key
    schema = policy.table_schema

    def apply_load(states: Column, load: Column) -> Column:
        stored = F.element_at(states, -1)
        load_time = load["load_time"]
        new_state = F.struct(
            *alias_columns(policy.updated_values(stored, load, load_time))
        )
        should_write = stored.isNull() | policy.fires(stored, load)
        return F.when(should_write, F.concat(states, F.array(new_state))).otherwise(
            states
        )

    def apply_block(blocks: Column, start: Column) -> Column:
        """Accumulate states in small blocks to keep the cost linear, as each append copies the array."""
        latest_state = F.slice(F.element_at(blocks, -1), -1, 1)
        block = F.aggregate(
            F.slice("_loads", start, _LOADS_PER_BLOCK), latest_state, apply_load
        )
        return F.concat(blocks, F.array(block))

    id_columns = {ROW_ID}.intersection(target.columns)
    stored_rows = target.select(
        key, *id_columns, F.struct(*schema.names).cast(schema).alias("_stored")
    )
    all_rows = with_new_keys(stored_rows, batches, [key])
    joined = skew_aware_lookup(
        all_rows, batches, [key], sample_from=target, row_cost=ARRAY_SCAN_COST
    )
    # The initial state is the stored row, or null for a new key. Each later state is one write.
    block_starts = F.sequence(F.lit(1), F.array_size("_loads"), F.lit(_LOADS_PER_BLOCK))
    blocks = F.aggregate(block_starts, F.array(F.array("_stored")), apply_block)
    new_states = F.flatten(
        F.transform(blocks, lambda block: F.slice(block, 2, _LOADS_PER_BLOCK))
    )
    # Sort so that a retried task assigns the same row IDs to each key.
    row_states = (
        with_row_ids(joined.sortWithinPartitions(key), F.col("_loads").isNotNull())
        .select(
            "_stored", ROW_ID, F.concat(F.array("_stored"), new_states).alias("_states")
        )
        .withColumn("_writes", F.array_size("_states") - 1)
    )
    writes = F.arrays_zip(
        F.slice("_states", 1, "_writes").alias("old"),
        F.slice("_states", 2, "_writes").alias("new"),
    )
    exploded_writes = F.posexplode_outer(writes).alias("_index", "_write")
    rows = row_states.select("_stored", ROW_ID, "_writes", exploded_writes)
    old = F.col("_write.old")
    new = F.col("_write.new")
    return Outcome(
        rows.select(
            *fields(F.coalesce(new, "_stored"), schema.names),
            ROW_ID,
            F.when(old.isNotNull(), UPDATED)
            .when(new.isNotNull(), INSERTED)
            .alias(ACTION),
            old.alias(BEFORE),
            new["update_timestamp"].alias("changed_at"),
            (
                F.col("_index").isNull() | (F.col("_index") == F.col("_writes") - 1)
            ).alias(KEPT),
        ),
        [*schema.names, ROW_ID],
    )
