"""Recurring tasks that consume new rows from a source table and apply them to a target.

A task's source offset is committed atomically with its target, so each batch is applied exactly
once, even if the task is stopped, restarted or run without new input.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimtide.functions.times import timestamp
from dimtide.jobs.key_ranges import RewritePlan, plan_rewrite, save_ranges
from dimtide.jobs.runs import Counts, Run, logged_run, utc_now
from dimtide.jobs.saving import (
    enable_change_feed,
    feed_table_name,
    plan_revision,
    read_for_update,
    read_history_for_start_times,
    save_outcome,
    save_revision,
    quarantine_rows,
)
from dimtide.model import REVOKED, ROW_ID, Dimension
from dimtide.operators.change_sets import merge_change_set
from dimtide.operators.feed import (
    change_count_aggregates,
    is_insert,
    is_revoked,
    compute_net_changes,
    compute_net_changes_by_key,
    replay_feed,
)
from dimtide.operators.loads import (
    get_latest_per_load,
    merge_loads,
    find_out_of_order_keys,
    replay_loads,
)
from dimtide.operators.outcome import Outcome
from dimtide.operators.policies import MergePolicy
from dimtide.operators.upsert import merge_all_rows, merge_latest_rows
from dimtide.operators.versioning import (
    record_changes,
    record_corrections,
    restamp_changes,
)
from dimtide.plans.joins import semi_join, anti_join
from dimtide.plans.scratch import materialize
from dimtide.sources.warehouse import Snapshot, Transaction, Warehouse, of_part

_REVOCATIONS = "feed-revoked"


@dataclass(frozen=True, kw_only=True)
class Task(ABC):
    name: str
    target: str

    @property
    @abstractmethod
    def source(self) -> str:
        """Name of the table that the task consumes."""

    @abstractmethod
    def create_tables(self, transaction: Transaction) -> None:
        """Create the source and target tables if they do not exist."""

    @abstractmethod
    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        """Apply pending rows to the target."""

    def install(self, transaction: Transaction) -> None:
        """Create the tables and subscribe to the source, which then retains rows until consumed."""
        self.create_tables(transaction)
        transaction.subscribe(self.source, self.name)

    def pending(self, snapshot: Snapshot) -> DataFrame:
        """Return the rows the next run would consume, without advancing the offset."""
        return snapshot.read(self.source, snapshot.unread(self.source, self.name))

    def skip_pending(self, warehouse: Warehouse) -> None:
        """Advance the offset past the backlog without processing it."""
        with warehouse.transaction() as transaction:
            transaction.consume(self.source, self.name)

    def run(self, warehouse: Warehouse, run_time: datetime) -> Run:
        def process_batch(transaction: Transaction) -> Counts | None:
            self.install(transaction)
            if not transaction.unread(self.source, self.name):
                return None
            counts = self.apply(transaction, self.pending(transaction), run_time)
            transaction.consume(self.source, self.name)
            return counts

        return logged_run(warehouse, self.name, run_time, process_batch)

    def set_null_keys_aside(
        self, transaction: Transaction, df: DataFrame, key: str
    ) -> Counts:
        return quarantine_rows(
            transaction, self.target, df.where(F.col(key).isNull()), "null_id"
        )


@dataclass(frozen=True, kw_only=True)
class StagingTask(Task):
    """Merges the ``staging`` table into a dimension, rewriting only the affected key ranges."""

    staging: str
    policy: MergePolicy

    @property
    def source(self) -> str:
        return self.staging

    def create_tables(self, transaction: Transaction) -> None:
        transaction.create_if_missing(
            self.staging, self.policy.dimension.staging_schema
        )
        transaction.create_if_missing(self.target, self.policy.table_schema)

    def touched_by(
        self, transaction: Transaction, batch_df: DataFrame
    ) -> tuple[DataFrame, RewritePlan]:
        """Return the target rows and rewrite plan for the key ranges affected by ``batch_df``."""
        rewrite = plan_rewrite(
            transaction, self.target, batch_df, self.policy.dimension.key
        )
        return read_for_update(transaction, self.target, rewrite.folders), rewrite


class MergeAllRows(StagingTask):
    """Runs one SQL-style merge of all staged rows, including duplicate and null keys."""

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        target_df, rewrite = self.touched_by(transaction, batch_df)
        outcome = merge_all_rows(target_df, batch_df, self.policy, run_time)
        return save_outcome(transaction, self.target, outcome, rewrite)


class MergeLatestRows(StagingTask):
    """Merges the latest staged row for each key. Rows with null keys are quarantined."""

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        key = self.policy.dimension.key
        target_df, rewrite = self.touched_by(transaction, batch_df.dropna(subset=key))
        outcome = merge_latest_rows(target_df, batch_df, self.policy, run_time)
        reject_counts = self.set_null_keys_aside(transaction, batch_df, key)
        return save_outcome(transaction, self.target, outcome, rewrite) + reject_counts


class MergeLoads(StagingTask):
    """Merges loads in order, stamping rows with their load time. Null keys are quarantined.

    Loads may arrive late or in parts, so the task keeps the target's initial snapshot in
    ``<target>_start`` and one row per key and load in ``<target>_loads``. A key with an
    out-of-order load is rebuilt from these two tables, which discards changes from other writers.
    The change feed revokes the events it had emitted for that key from that load onward.
    """

    @property
    def _log(self) -> str:
        return f"{self.target}_loads"

    @property
    def _start(self) -> str:
        return f"{self.target}_start"

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        key = self.policy.dimension.key
        counts = self.set_null_keys_aside(transaction, batch_df, key)
        if is_first_run := not transaction.has(self._log):
            initial_folders = transaction.folders(self.target)
            transaction.create(self._start, self.policy.table_schema, initial_folders)
            transaction.create(self._log, batch_df.schema)
        prior_loads_df = transaction.read(self._log)
        latest_df = transaction.append(
            self._log, get_latest_per_load(batch_df, self.policy.dimension)
        )
        summary_df = latest_df.agg(
            F.count_distinct("load_time"), F.min("load_time").cast("string")
        )
        load_count, min_load_time = summary_df.first()
        if not load_count:
            return counts

        target_df, rewrite = self.touched_by(transaction, latest_df)
        recent_df = prior_loads_df.where(
            F.col("load_time") >= timestamp(datetime.fromisoformat(min_load_time))
        )
        if (
            is_first_run
            or (
                late_keys_df := materialize(
                    find_out_of_order_keys(latest_df, recent_df, key)
                )
            ).isEmpty()
        ):
            outcome = merge_loads(target_df, latest_df, self.policy, load_count)
        else:
            target_df, latest_df = (
                anti_join(df, late_keys_df, [key]) for df in (target_df, latest_df)
            )
            in_order = merge_loads(target_df, latest_df, self.policy, load_count)
            rebuilt = self._rebuild(transaction, prior_loads_df, late_keys_df)
            outcome = Outcome(in_order.rows.unionByName(rebuilt.rows), in_order.columns)
        return counts + save_outcome(transaction, self.target, outcome, rewrite)

    def _rebuild(
        self,
        transaction: Transaction,
        prior_loads_df: DataFrame,
        late_keys_df: DataFrame,
    ) -> Outcome:
        initial_df = transaction.read(self._start)
        feed_table = feed_table_name(self.target)
        if transaction.has(feed_table):
            emitted_df = replay_loads(
                initial_df, prior_loads_df, late_keys_df, self.policy
            ).feed
            action = F.concat(F.lit(REVOKED), "change_action")
            revoked_df = emitted_df.withColumn("change_action", action)
            transaction.add_folders(
                feed_table, transaction.write(revoked_df, F.lit(_REVOCATIONS))
            )
        return replay_loads(
            initial_df, transaction.read(self._log), late_keys_df, self.policy
        )


@dataclass(frozen=True, kw_only=True)
class FeedTask(Task):
    """Consumes the change feed of the upstream table named by ``follows``."""

    follows: str
    dimension: Dimension

    @property
    def source(self) -> str:
        return feed_table_name(self.follows)

    @property
    def target_schema(self) -> StructType:
        return self.dimension.history_schema

    def create_tables(self, transaction: Transaction) -> None:
        transaction.create_if_missing(self.follows, self.dimension.table_schema)
        transaction.create_if_missing(self.target, self.target_schema)
        enable_change_feed(transaction, self.follows)


class NetFeedTask(FeedTask):
    """Consumes only the net change per row across all writes since the last run.

    Externally supplied changes are already net and are used as is, even if split across writes.
    """

    def pending(self, snapshot: Snapshot) -> DataFrame:
        unread_folders = snapshot.unread(self.source, self.name)
        captured_folders = of_part(unread_folders, "feed")
        external_df = snapshot.read(
            self.source, sorted(set(unread_folders) - set(captured_folders))
        )
        if not captured_folders:
            return external_df
        net_changes_df = self._net(snapshot, captured_folders)
        return net_changes_df.unionByName(
            external_df.drop("changed_at"), allowMissingColumns=True
        )

    def _net(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        feed_df = snapshot.read(self.source, folders)
        if ROW_ID not in feed_df.columns:
            return compute_net_changes_by_key(feed_df, self.dimension)
        if not of_part(folders, _REVOCATIONS):
            return compute_net_changes(feed_df, self.dimension)
        # Rebuilt keys have new row IDs, so compute their net changes by key.
        revoked_df = feed_df.where(is_revoked())
        join_keys = [self.dimension.key]
        net_by_key_df = compute_net_changes_by_key(
            semi_join(feed_df, revoked_df, join_keys), self.dimension
        )
        net_by_id_df = compute_net_changes(
            anti_join(feed_df, revoked_df, join_keys), self.dimension
        )
        return net_by_id_df.unionByName(net_by_key_df, allowMissingColumns=True)


@dataclass(frozen=True, kw_only=True)
class MergeChangeSet(NetFeedTask):
    """Maintains a history table by merging the change set that ``derive`` builds from the feed."""

    derive: Callable[[DataFrame, DataFrame, Dimension, datetime], DataFrame]

    def offer_view(
        self,
        warehouse: Warehouse,
        view_name: str,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        """Register the pending change set as a view that is refreshed on every write."""

        def build_change_set(snapshot: Snapshot) -> DataFrame:
            history_df = snapshot.read(self.target)
            return self.derive(
                self.pending(snapshot), history_df, self.dimension, clock()
            )

        warehouse.offer_view(view_name, [self.source, self.target], build_change_set)

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        start_times_df = batch_df.where(is_insert()).select("update_timestamp")
        rewrite = plan_revision(
            transaction, self.target, batch_df, self.dimension.key, with_twins=True
        )
        history_df = read_history_for_start_times(
            transaction, self.target, rewrite, start_times_df
        )
        change_set_df = self.derive(batch_df, history_df, self.dimension, run_time)
        revision = merge_change_set(history_df, change_set_df, self.dimension)
        return save_revision(transaction, self.target, revision, rewrite)


class RecordChanges(FeedTask):
    """Maintains a history table with one version per write, effective from the write time."""

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        counts = Counts()
        unread_folders = transaction.unread(self.source, self.name)
        # Split at each revocation: earlier changes must be recorded before they can be revoked.
        boundaries = {
            0,
            *map(unread_folders.index, of_part(unread_folders, _REVOCATIONS)),
            len(unread_folders),
        }
        for start, end in pairwise(sorted(boundaries)):
            folders = unread_folders[start:end]
            build_revision = (
                record_corrections if of_part(folders, _REVOCATIONS) else record_changes
            )
            feed_df = transaction.read(self.source, folders)
            rewrite = plan_revision(
                transaction, self.target, feed_df, self.dimension.key
            )
            counts += save_revision(
                transaction,
                self.target,
                build_revision(feed_df, self.dimension),
                rewrite,
            )
        return counts


class RestampChanges(NetFeedTask):
    """Maintains a history table from a feed with unreliable timestamps. Quarantines null keys."""

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        revision = restamp_changes(
            batch_df, transaction.read(self.target), self.dimension, run_time
        )
        reject_counts = self.set_null_keys_aside(
            transaction, batch_df, self.dimension.key
        )
        rewrite = plan_revision(transaction, self.target, batch_df, self.dimension.key)
        return (
            save_revision(transaction, self.target, revision, rewrite) + reject_counts
        )


class ReplicateTable(NetFeedTask):
    """Maintains a replica of the upstream table."""

    @property
    def target_schema(self) -> StructType:
        return self.dimension.table_schema

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        rewrite = plan_rewrite(transaction, self.target, batch_df, self.dimension.key)
        target_df = transaction.read(self.target, rewrite.folders)
        save_ranges(transaction, self.target, replay_feed(target_df, batch_df), rewrite)
        return Counts(**batch_df.agg(*change_count_aggregates()).first().asDict())


class CountChanges(FeedTask):
    """Records update, insert and delete counts for each write or load of the upstream table."""

    @property
    def target_schema(self) -> StructType:
        return StructType.fromDDL(
            "changed_at timestamp_ntz, rows_updated long, rows_inserted long, rows_deleted long"
        )

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        target_df = transaction.read(self.target)
        count_cols = self.target_schema.names[1:]
        combined_df = target_df.union(
            batch_df.groupBy("changed_at").agg(*change_count_aggregates())
        )
        totals_df = combined_df.groupBy("changed_at").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        written_df = transaction.overwrite(
            self.target, totals_df.where(F.greatest(*count_cols) > 0)
        )
        return Counts(rows_inserted=max(written_df.count() - target_df.count(), 0))
