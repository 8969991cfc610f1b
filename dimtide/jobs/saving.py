"""Write operator results to the warehouse and collect row counts during the write."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from dimtide.functions.times import format_timestamp
from dimtide.jobs.key_ranges import RewritePlan, plan_rewrite
from dimtide.jobs.runs import Counts
from dimtide.model import ROW_ID, with_fields
from dimtide.operators.outcome import (
    ACTION,
    DELETED,
    INSERTED,
    TABLE_ROW,
    UPDATED,
    Outcome,
)
from dimtide.operators.revision import Revision, drop_deleted_rows
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize
from dimtide.sources.warehouse import Snapshot, Transaction, of_part

_FILES_PER_FOLDER = 64
_FINALIZED_PARTITION = "closed-final"
_FEED_FIELDS = {
    "change_action": StringType(),
    "change_is_update": BooleanType(),
    "changed_at": TimestampNTZType(),
}


def feed_table_name(table: str) -> str:
    """Return the name of the change feed table for ``table``."""
    return f"{table}_changes"


def reject_table_name(table: str) -> str:
    """Return the name of the table that holds rows rejected from ``table``."""
    return f"{table}_rejects"


def enable_change_feed(transaction: Transaction, table: str) -> None:
    """Capture all subsequent changes to ``table`` in its change feed.

    The pre-image and post-image of an update share a ``change_row_id``.
    """
    schema = with_fields(
        transaction.read(table).schema, **_FEED_FIELDS, change_row_id=LongType()
    )
    transaction.create_if_missing(feed_table_name(table), schema)


def read_for_update(
    transaction: Transaction, table: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read a table or a subset of its folders, including row IDs if it has a change feed."""
    folders = transaction.folders(table) if folders is None else folders
    df = transaction.read(table, folders)
    if not (folders and transaction.has(feed_table_name(table))):
        return df
    schema = with_fields(df.schema, **{ROW_ID: LongType()})
    return transaction.spark.read.schema(schema).parquet(*folders)


def quarantine_rows(
    transaction: Transaction, table: str, df: DataFrame, reason: str
) -> Counts:
    """Append ``df`` to the reject table for ``table``, tagged with ``reason``."""
    observation = Observation()
    df = df.withColumn("reason", F.lit(reason)).observe(
        observation, F.count("*").alias("rows")
    )
    transaction.create_if_missing(reject_table_name(table), df.schema)
    folders = transaction.write(df)
    if observation.get["rows"]:
        transaction.add_folders(reject_table_name(table), folders)
    return Counts(rows_rejected=observation.get["rows"])


def _observe_action_counts(df: DataFrame, observation: Observation) -> DataFrame:
    count_exprs = (
        F.count_if(F.col(ACTION) == action).alias(f"rows_{action}")
        for action in (UPDATED, INSERTED, DELETED)
    )
    return df.observe(observation, *count_exprs)


def save_outcome(
    transaction: Transaction,
    table: str,
    outcome: Outcome,
    rewrite: RewritePlan | None = None,
    *,
    append: bool = False,
    spared: Sequence[str] = (),
) -> Counts:
    """Write the updated table and its change feed, if enabled, in a single Spark job.

    With ``rewrite``, the outcome replaces only the folders in that plan. Otherwise it replaces all
    folders except those in ``spared``. With ``append``, all existing folders are retained.
    """
    observation = Observation()
    table_partition = rewrite.part if rewrite else F.lit("table")
    df = rewrite.gathered(outcome.rows) if rewrite else outcome.rows
    outcome = Outcome(_observe_action_counts(df, observation), outcome.columns)
    if transaction.has(feed_table_name(table)):
        partition = F.when(
            F.col("change_action") == TABLE_ROW, table_partition
        ).otherwise("feed")
        new_folders = transaction.write(outcome.table_and_feed, partition)
        transaction.add_folders(feed_table_name(table), of_part(new_folders, "feed"))
        table_folders = of_part(new_folders, "table")
    else:
        table_folders = transaction.write(
            outcome.table, table_partition if rewrite else None
        )
    if append:
        transaction.add_folders(table, table_folders)
    else:
        retained = (
            set(transaction.folders(table)) - set(rewrite.folders)
            if rewrite
            else spared
        )
        transaction.set_folders(table, sorted(retained) + table_folders)
    return Counts(**observation.get)


def history_partition(
    closed_prefix: str = "closed", rewrite: RewritePlan | None = None
) -> Column:
    """Return a partition expression that separates current versions from closed ones.

    Closed versions rarely change. Their folders are bounded in size because correcting one version
    rewrites its whole folder.
    """
    folder = F.concat(
        F.lit(f"{closed_prefix}-"), F.floor(F.spark_partition_id() / _FILES_PER_FOLDER)
    )
    return F.when(F.col("is_current"), _current_partition(rewrite)).otherwise(folder)


def _current_partition(rewrite: RewritePlan | None) -> Column:
    return rewrite.part if rewrite else F.lit("current")


def save_history(transaction: Transaction, table: str, history_df: DataFrame) -> None:
    """Overwrite a history table and its schema. Extra columns are null in later versions."""
    if transaction.has(table):
        # Truncate first so the commit fails if a concurrent run has modified the table.
        transaction.truncate(table)
    transaction.create(
        table, history_df.schema, transaction.write(history_df, history_partition())
    )


def plan_revision(
    snapshot: Snapshot,
    table: str,
    batch_df: DataFrame,
    key: str,
    *,
    with_twins: bool = False,
) -> RewritePlan:
    """Plan which key ranges of current versions to rewrite for the keys in ``batch_df``.

    If ``with_twins`` is set, the plan also includes closed folders that are not yet finalized.
    """
    excluded = of_part(
        snapshot.folders(table), _FINALIZED_PARTITION if with_twins else "closed"
    )
    return plan_rewrite(
        snapshot, table, batch_df, key, prefix="current-from-", apart=excluded
    )


def save_revision(
    transaction: Transaction,
    table: str,
    revision: Revision,
    rewrite: RewritePlan | None = None,
) -> Counts:
    """Apply a revision to a history table, rewriting closed folders only if their rows change.

    With a ``rewrite`` from :func:`plan_revision`, current versions outside its key ranges are also
    left untouched.
    """
    if revision.twins_on:
        return _save_revision_with_duplicates(transaction, table, revision, rewrite)
    folders = transaction.folders(table)
    closed_folders = of_part(folders, "closed")
    replaced_folders = set(rewrite.folders if rewrite else folders) - set(
        closed_folders
    )
    if closed_folders and revision.reaches_closed:
        replaced_folders |= find_matching_folders(
            transaction, table, closed_folders, revision.changed
        )
    marked_df = revision.marked(transaction.read(table, sorted(replaced_folders)))
    observation = Observation()
    revised_df = drop_deleted_rows(
        _observe_action_counts(
            rewrite.gathered(marked_df) if rewrite else marked_df, observation
        )
    )
    new_folders = transaction.write(revised_df, history_partition(rewrite=rewrite))
    transaction.set_folders(
        table, sorted(set(folders) - replaced_folders) + new_folders
    )
    return Counts(**observation.get)


def _save_revision_with_duplicates(
    transaction: Transaction,
    table: str,
    revision: Revision,
    rewrite: RewritePlan | None,
) -> Counts:
    """Apply a revision in which closed and current versions may share a merge key.

    The few closed duplicates are stored with their current versions. All other closed versions go
    to finalized folders, which are not read again. Closed folders written by another job are
    repartitioned once.
    """
    folders = transaction.folders(table)
    merge_keys = revision.twins_on
    replaced_folders = set(rewrite.folders if rewrite else folders) - set(
        of_part(folders, _FINALIZED_PARTITION)
    )
    existing_df = transaction.read(table, sorted(replaced_folders))
    combined_df = existing_df.unionByName(revision.added, allowMissingColumns=True)
    has_current_and_closed = F.bool_or("is_current") & ~F.bool_and("is_current")
    duplicate_keys_df = materialize(
        combined_df.groupBy(*merge_keys)
        .agg(has_current_and_closed.alias("_twin"))
        .where("_twin")
    )
    count_observation = Observation()
    start_observation = Observation()
    marked_df = lookup(revision.marked(existing_df), duplicate_keys_df, merge_keys)
    revised_df = drop_deleted_rows(
        _observe_action_counts(
            rewrite.gathered(marked_df) if rewrite else marked_df, count_observation
        )
    )
    max_closed_start = F.max(F.when(~F.col("is_current"), F.col("start_time")))
    revised_df = revised_df.observe(
        start_observation, format_timestamp(max_closed_start).alias("last")
    )
    partition = F.when(F.col("_twin"), _current_partition(rewrite)).otherwise(
        history_partition(_FINALIZED_PARTITION, rewrite)
    )
    transaction.set_folders(
        table,
        sorted(set(folders) - replaced_folders)
        + transaction.write(revised_df, partition),
    )
    watermark_key = _last_finalized_start_key(table)
    transaction.set_mark(
        watermark_key,
        max(transaction.mark(watermark_key, ""), start_observation.get["last"] or ""),
    )
    return Counts(**count_observation.get)


def _last_finalized_start_key(table: str) -> str:
    return f"last final start of {table}"


def read_history_for_start_times(
    snapshot: Snapshot, table: str, rewrite: RewritePlan, start_times_df: DataFrame
) -> DataFrame:
    """Read the folders in ``rewrite`` and, if needed, the finalized folders.

    Finalized folders are skipped if every given start time is after the latest finalized one.
    """
    if finalized_folders := of_part(snapshot.folders(table), _FINALIZED_PARTITION):
        (min_start,) = start_times_df.agg(
            format_timestamp(F.min(*start_times_df.columns))
        ).first()
        if min_start is None or min_start > snapshot.mark(
            _last_finalized_start_key(table)
        ):
            finalized_folders = []
    return snapshot.read(table, [*rewrite.folders, *finalized_folders])


def find_matching_folders(
    snapshot: Snapshot,
    table: str,
    folders: list[str],
    row_filter: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Return the partition ``folders`` that contain a row selected by ``row_filter``.

    At most one name per folder is collected to the driver.
    """
    folder_suffix = F.regexp_extract("_file", "(/[^/]+/[^/]+)/[^/]+$", 1)
    df = snapshot.read(table, folders).withColumn("_file", F.col("_metadata.file_path"))
    suffixes = tuple(
        suffix
        for (suffix,) in row_filter(df).select(folder_suffix).distinct().collect()
    )
    return {folder for folder in folders if folder.endswith(suffixes)}
