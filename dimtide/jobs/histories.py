"""History table jobs that run on demand rather than on a schedule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.jobs.runs import Counts, Run, logged_run
from dimtide.jobs.saving import reject_table_name, save_history, save_revision
from dimtide.model import Dimension
from dimtide.operators import maintenance
from dimtide.operators.edits import splice_edits, build_history_per_edit
from dimtide.operators.revision import Revision
from dimtide.operators.versioning import (
    apply_mixed_types,
    apply_snapshot,
    build_initial_versions,
    build_inferred_versions,
)
from dimtide.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StoredHistory:
    """The history of ``dimension``, stored in ``table``. Each job is one logged transaction."""

    warehouse: Warehouse
    table: str
    dimension: Dimension

    def read(self) -> DataFrame:
        return self.warehouse.read(self.table)

    def seed(self, current: DataFrame, run_time: datetime) -> Run:
        """Append an initial version for each key in ``current`` that predates change capture."""
        return self._extend(
            "seed",
            run_time,
            lambda history: build_initial_versions(current, history, self.dimension),
        )

    def infer_members(self, facts: DataFrame, time_col: str, run_time: datetime) -> Run:
        """Append placeholder versions for facts that predate their key's first version."""
        return self._extend(
            "infer members of",
            run_time,
            lambda history: build_inferred_versions(
                facts, time_col, history, self.dimension
            ),
        )

    def apply_snapshot(self, snapshot: DataFrame, run_time: datetime) -> Run:
        """Update the history from a full extract."""
        return self._revise(
            "apply snapshot to",
            run_time,
            lambda history: apply_snapshot(snapshot, history, self.dimension, run_time),
        )

    def apply_mixed_types(
        self, staged: DataFrame, type1_cols: Sequence[str], run_time: datetime
    ) -> Run:
        """Overwrite ``type1_cols`` in place and version the other attributes as SCD type 2."""
        return self._revise(
            "apply staging to",
            run_time,
            lambda history: apply_mixed_types(
                staged, history, self.dimension, type1_cols, run_time
            ),
        )

    def splice(self, edits: DataFrame, run_time: datetime) -> Run:
        """Merge late and backdated edits. Pass each edit only once: every write adds a version."""
        return self._revise(
            "splice edits into",
            run_time,
            lambda history: splice_edits(edits, history, self.dimension),
        )

    def rebuild(self, edits: DataFrame, run_time: datetime) -> Run:
        """Rebuild the history with one version per insert or update, each with its ``edit_id``."""

        def execute(transaction: Transaction) -> Counts:
            save_history(
                transaction, self.table, build_history_per_edit(edits, self.dimension)
            )
            return Counts(rows_inserted=transaction.read(self.table).count())

        return logged_run(self.warehouse, f"rebuild {self.table}", run_time, execute)

    def repair(self, run_time: datetime) -> Run:
        """Remove overlaps and extra current versions, quarantining the dropped rows."""

        def execute(transaction: Transaction) -> Counts:
            history = self._versions(transaction)
            rejects = maintenance.find_repair_rejects(history, self.dimension)
            rejects = transaction.append(
                reject_table_name(f"{self.table}_repair"), rejects
            )
            save_history(
                transaction, self.table, maintenance.repair(history, self.dimension)
            )
            return Counts(rows_rejected=rejects.agg(F.sum("copies")).first()[0] or 0)

        return logged_run(self.warehouse, f"repair {self.table}", run_time, execute)

    def compact(self, run_time: datetime) -> Run:
        """Merge consecutive unchanged versions, recording their count in ``versions_joined``."""

        def execute(transaction: Transaction) -> Counts:
            history = self._versions(transaction)
            save_history(
                transaction, self.table, maintenance.compact(history, self.dimension)
            )
            return Counts(
                rows_deleted=history.count() - transaction.read(self.table).count()
            )

        return logged_run(self.warehouse, f"compact {self.table}", run_time, execute)

    def _versions(self, transaction: Transaction) -> DataFrame:
        return transaction.read(self.table).select(*self.dimension.history_schema.names)

    def _extend(
        self,
        operation: str,
        run_time: datetime,
        build_versions: Callable[[DataFrame], DataFrame],
    ) -> Run:
        def execute(transaction: Transaction) -> Counts:
            new_folders = transaction.write(build_versions(self._versions(transaction)))
            # Avoid a blind append: the new versions are only valid for the history that was read.
            transaction.set_folders(
                self.table, transaction.folders(self.table) + new_folders
            )
            return Counts(
                rows_inserted=transaction.read(self.table, new_folders).count()
            )

        return logged_run(
            self.warehouse, f"{operation} {self.table}", run_time, execute
        )

    def _revise(
        self,
        operation: str,
        run_time: datetime,
        build_revision: Callable[[DataFrame], Revision],
    ) -> Run:
        def execute(transaction: Transaction) -> Counts:
            return save_revision(
                transaction, self.table, build_revision(self._versions(transaction))
            )

        return logged_run(
            self.warehouse, f"{operation} {self.table}", run_time, execute
        )
