"""Table, task and flow definitions for the customer dimension."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from dimtide.functions.rows import NullComparison
from dimtide.jobs.flows import Flow
from dimtide.jobs.loading import Loader
from dimtide.jobs.saving import feed_table_name
from dimtide.jobs.star import MaintainStarSchema, StarSchema
from dimtide.jobs.tasks import (
    CountChanges,
    MergeAllRows,
    MergeChangeSet,
    MergeLatestRows,
    MergeLoads,
    RecordChanges,
    ReplicateTable,
    RestampChanges,
)
from dimtide.model import CUSTOMER
from dimtide.operators.change_sets import type2_change_set, type4_change_set
from dimtide.operators.policies import type1_policy, type3_policy, type4_policy
from dimtide.sources.warehouse import Warehouse

# Patterns for source file names and the extraction timestamp they usually contain.
FILE_PATTERN = r".*customer_.*\.csv"
FILE_TIME_PATTERN = r"customer_([0-9]{14})\.csv\z"

# Expected interval between task runs.
INTERVAL = timedelta(minutes=1)

STAGING_TABLE = "customer_raw"
DIMENSION_TABLE = "customer_dim"
CHANGE_FEED_TABLE = feed_table_name(DIMENSION_TABLE)
HISTORY_TABLE = "customer_history"
TYPE3_TABLE = "customer_scd3"
TYPE4_TABLE = "customer_scd4"
TYPE4_HISTORY_TABLE = "customer_scd4_history"
REPLICA_TABLE = "customer_replica"
CHANGE_COUNTS_TABLE = "customer_change_counts"

LOADER = Loader(STAGING_TABLE, CUSTOMER)
KEYED_LOADER = replace(LOADER, require_key=True)

STAR_SCHEMA = StarSchema(
    CUSTOMER, "dim_customer", "fact_purchases", "customer_key", "purchased_at"
)

TYPE3_POLICY = type3_policy(CUSTOMER, {"email": "previous_email"})

_TYPE1_CONFIG = {
    "name": "scd1_merge",
    "staging": STAGING_TABLE,
    "target": DIMENSION_TABLE,
    "policy": type1_policy(CUSTOMER),
}
_TYPE2_CONFIG = {
    "name": "scd2_history",
    "follows": DIMENSION_TABLE,
    "target": HISTORY_TABLE,
    "dimension": CUSTOMER,
}
_TYPE3_CONFIG = {
    "name": "scd3_merge",
    "staging": STAGING_TABLE,
    "target": TYPE3_TABLE,
    "policy": TYPE3_POLICY,
}
_TYPE4_CONFIG = _TYPE1_CONFIG | {
    "name": "scd4_current",
    "target": TYPE4_TABLE,
    "policy": type4_policy(CUSTOMER),
}
_TYPE4_HISTORY_CONFIG = _TYPE2_CONFIG | {
    "name": "scd4_history",
    "follows": TYPE4_TABLE,
    "target": TYPE4_HISTORY_TABLE,
}

# Variants of a task share a name and therefore an offset, so switching between them loses no input.

# Standard SQL semantics: merge every staged row and apply the feed's net changes to histories.
SCD1 = MergeAllRows(**_TYPE1_CONFIG)
SCD2_HISTORY = MergeChangeSet(**_TYPE2_CONFIG, derive=type2_change_set)
SCD3 = MergeAllRows(**_TYPE3_CONFIG)
SCD4 = MergeAllRows(**_TYPE4_CONFIG)
SCD4_HISTORY = MergeChangeSet(**_TYPE4_HISTORY_CONFIG, derive=type4_change_set)

# Merge only the latest staged row per customer.
SCD1_LATEST = MergeLatestRows(**_TYPE1_CONFIG)
SCD1_NULL_SAFE = replace(
    SCD1_LATEST, policy=type1_policy(CUSTOMER, NullComparison.STRICT)
)
SCD3_LATEST = MergeLatestRows(**_TYPE3_CONFIG)
SCD4_LATEST = MergeLatestRows(**_TYPE4_CONFIG)

# Merge the latest row per customer from each load, effective at the load time.
SCD1_LOADS = MergeLoads(**_TYPE1_CONFIG)
SCD3_LOADS = MergeLoads(**_TYPE3_CONFIG)
SCD4_LOADS = MergeLoads(**_TYPE4_CONFIG)

SCD2_RECORDED = RecordChanges(**_TYPE2_CONFIG)
SCD2_RESTAMPED = RestampChanges(**_TYPE2_CONFIG)
SCD4_RECORDED = RecordChanges(**_TYPE4_HISTORY_CONFIG)
REPLICATE = ReplicateTable(
    name="replicate", follows=DIMENSION_TABLE, target=REPLICA_TABLE, dimension=CUSTOMER
)
COUNT_CHANGES = CountChanges(
    **_TYPE2_CONFIG | {"name": "count_changes", "target": CHANGE_COUNTS_TABLE}
)

LIVE_STAR_SCHEMA = replace(
    STAR_SCHEMA, member_table="live_dim_customer", fact_table="live_fact_purchases"
)
MAINTAIN_STAR_SCHEMA = MaintainStarSchema(
    **_TYPE2_CONFIG | {"name": "keep_star", "target": LIVE_STAR_SCHEMA.member_table},
    star=LIVE_STAR_SCHEMA,
    fact_id="purchase_id",
)

FLOWS = {
    "scd1": Flow([SCD1]),
    "scd1-null-safe": Flow([SCD1_NULL_SAFE]),
    "scd1-loads": Flow([SCD1_LOADS, COUNT_CHANGES]),
    "scd2-history": Flow([SCD2_HISTORY]),
    "scd2-restamp": Flow([SCD2_RESTAMPED]),
    "scd2-record": Flow([SCD2_RECORDED]),
    "scd2-cycle": Flow([SCD1_LATEST, SCD2_RECORDED]),
    "scd2-loads": Flow([SCD1_LOADS, SCD2_RECORDED]),
    "scd3": Flow([SCD3]),
    "scd3-loads": Flow([SCD3_LOADS]),
    "scd4-current": Flow([SCD4]),
    "scd4-history": Flow([SCD4_HISTORY]),
    "scd4-loads": Flow([SCD4_LOADS, SCD4_RECORDED]),
    "replica": Flow([REPLICATE]),
    "all": Flow(
        [SCD1_LATEST, SCD2_RECORDED], [SCD3_LATEST], [SCD4_LATEST, SCD4_RECORDED]
    ),
    "all-rows": Flow([SCD1, SCD2_HISTORY], [SCD3], [SCD4, SCD4_HISTORY]),
    "all-loads": Flow(
        [SCD1_LOADS, SCD2_RECORDED], [SCD3_LOADS], [SCD4_LOADS, SCD4_RECORDED]
    ),
}
"""Flows available from the CLI, keyed by name."""


FEED_VIEW = "customer_table_changes"
CHANGE_SET_VIEWS = {
    "v_customer_change_data": SCD2_HISTORY,
    "v_customer_change_data_scd4": replace(SCD2_HISTORY, derive=type4_change_set),
}


def register_views(warehouse: Warehouse, clock: Callable[[], datetime]) -> None:
    """Register SQL views for all tables and, if the history task is set up, its pending changes."""
    snapshot = warehouse.snapshot()
    for table in snapshot.state.tables:
        warehouse.offer_table(table)
    if SCD2_HISTORY.name in snapshot.readers(CHANGE_FEED_TABLE):
        warehouse.offer_view(FEED_VIEW, [CHANGE_FEED_TABLE], SCD2_HISTORY.pending)
        for view, task in CHANGE_SET_VIEWS.items():
            task.offer_view(warehouse, view, clock)
