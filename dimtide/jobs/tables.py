"""DDL, DML and maintenance operations on warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dimtide.jobs.runs import Counts, Run, logged_run
from dimtide.jobs.saving import (
    find_matching_folders,
    history_partition,
    read_for_update,
    save_outcome,
)
from dimtide.operators.dml import Insert, Statement, apply_statements
from dimtide.operators.outcome import Outcome
from dimtide.sources.files import SharedPath
from dimtide.sources.warehouse import Transaction, Warehouse, of_part


def create_tables(warehouse: Warehouse, schemas: Mapping[str, StructType]) -> None:
    """Create empty tables atomically, replacing existing tables with the same names."""
    with warehouse.transaction() as transaction:
        for table, schema in schemas.items():
            transaction.create(table, schema)


def apply_table_change(
    warehouse: Warehouse,
    table: str,
    run_time: datetime,
    transform: Callable[[DataFrame], Outcome],
) -> Run:
    """Apply ``transform``, such as a merge, to a table and save the result.

    If the table has a change feed, ``transform`` must preserve each row's ``change_row_id``.
    """

    def apply_transform(transaction: Transaction) -> Counts:
        return save_outcome(
            transaction, table, transform(read_for_update(transaction, table))
        )

    return logged_run(warehouse, f"change {table}", run_time, apply_transform)


def run_statements(
    warehouse: Warehouse,
    table: str,
    statements: Sequence[Statement],
    run_time: datetime,
) -> Run:
    """Apply inserts, updates and deletes in a single write.

    Insert-only batches rewrite no existing rows. Key ranges with no row matching a condition are
    skipped, which is safe because the first statement to change a row sees its stored values.
    """
    conditions = [
        statement.where for statement in statements if not isinstance(statement, Insert)
    ]

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.where(reduce(or_, conditions))

    def execute_statements(transaction: Transaction) -> Counts:
        folders = transaction.folders(table)
        retained = [] if conditions else folders
        if conditions and len(range_folders := of_part(folders, "table")) > 1:
            retained = sorted(
                set(range_folders)
                - find_matching_folders(
                    transaction, table, range_folders, filter_affected
                )
            )
        target_df = read_for_update(
            transaction, table, sorted(set(folders) - set(retained))
        )
        outcome = apply_statements(target_df, statements, run_time)
        return save_outcome(
            transaction, table, outcome, append=not conditions, spared=retained
        )

    return logged_run(warehouse, f"change {table}", run_time, execute_statements)


def truncate(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Truncate tables atomically, keeping their schemas. Change feeds do not record this reset."""
    with warehouse.transaction() as transaction:
        for table in tables:
            transaction.truncate(table)


def compact_table(
    warehouse: Warehouse, table: str, threshold_bytes: int = 2**30
) -> None:
    """Compact a table's folders smaller than ``threshold_bytes`` into evenly sized files."""
    with warehouse.transaction() as transaction:
        if transaction.readers(table):
            raise ValueError(
                f"{table} is consumed by tasks, which would see its rows again"
            )
        folders = transaction.folders(table)
        sizes = {
            folder: SharedPath(warehouse.spark, folder).size() for folder in folders
        }
        small_folders = [
            folder for folder, size in sizes.items() if size < threshold_bytes
        ]
        large_folders = [
            folder for folder, size in sizes.items() if size >= threshold_bytes
        ]
        df = transaction.read(table, small_folders).hint("rebalance")
        partition = history_partition() if "is_current" in df.columns else None
        transaction.set_folders(table, large_folders + transaction.write(df, partition))


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List data folders no table references: old snapshots, and failed or in-progress writes.

    A fully unreferenced write is listed as one folder; otherwise its unreferenced partitions are
    listed. Nothing is deleted. Warehouse retention only cleans up its own process's writes, so pass
    this list to a cleanup job that removes the rest and skips recently created folders.
    """
    data_dir = SharedPath(warehouse.spark, f"{warehouse.root}/data")
    referenced_folders = warehouse.snapshot().folders_in_use()
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced_folders}
    candidates = []
    for write_dir in data_dir.children() if data_dir.exists() else []:
        if write_dir in referenced_parents:
            candidates += of_part(SharedPath(warehouse.spark, write_dir).children())
        else:
            candidates.append(write_dir)
    return [folder for folder in candidates if folder not in referenced_folders]
