"""Load a star schema and maintain it incrementally."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from dimtide.jobs.key_ranges import plan_rewrite, save_ranges
from dimtide.jobs.runs import Counts, Run, logged_run
from dimtide.jobs.tasks import NetFeedTask
from dimtide.model import Dimension
from dimtide.operators.star import (
    apply_feed_to_members,
    build_stable_members,
    lookup_surrogate_keys,
    build_star_dimension,
    build_star_facts,
)
from dimtide.plans.joins import filter_new_keys, semi_join, anti_join
from dimtide.plans.scratch import materialize
from dimtide.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StarSchema:
    """A fact table and the dimension member table it references by the ``surrogate`` key column."""

    dimension: Dimension
    member_table: str
    fact_table: str
    surrogate: str
    fact_time: str

    def load(
        self,
        warehouse: Warehouse,
        facts_df: DataFrame,
        history_df: DataFrame,
        run_time: datetime,
    ) -> Run:
        """Overwrite both tables atomically, provided every fact references an existing member."""

        def load_tables(transaction: Transaction) -> Counts:
            members_df = build_star_dimension(
                history_df, self.dimension, self.surrogate
            )
            members_df = transaction.overwrite(self.member_table, members_df)
            keyed_df = build_star_facts(
                facts_df, self.fact_time, members_df, self.dimension, self.surrogate
            )
            keyed_df = transaction.overwrite(self.fact_table, keyed_df)
            self.check_keys(keyed_df, members_df)
            return Counts(rows_inserted=keyed_df.count())

        return logged_run(warehouse, f"load {self.fact_table}", run_time, load_tables)

    def check_keys(self, facts_df: DataFrame, members_df: DataFrame) -> None:
        foreign_keys_df = facts_df.select(self.surrogate).distinct()
        if not anti_join(foreign_keys_df, members_df, [self.surrogate]).isEmpty():
            raise ValueError(
                f"{self.fact_table} has keys that {self.member_table} lacks"
            )


@dataclass(frozen=True, kw_only=True)
class MaintainStarSchema(NetFeedTask):
    """Maintains a star schema with stable surrogate keys. The target is its member table.

    Each run assigns surrogate keys to the feed's new versions and repeats the lookup for existing
    facts with the same business keys. Facts are range-partitioned by business key, and only the
    affected ranges are rewritten.
    """

    star: StarSchema
    fact_id: str

    def start_from(self, warehouse: Warehouse, history_df: DataFrame) -> None:
        """Bootstrap the member table from ``history_df`` if it is missing, and install the task."""
        with warehouse.transaction() as transaction:
            if not transaction.has(self.target):
                members_df = build_stable_members(
                    history_df, self.dimension.key, self.star.surrogate
                )
                transaction.append(self.target, members_df)
            self.install(transaction)

    def add_facts(
        self, warehouse: Warehouse, facts_df: DataFrame, run_time: datetime
    ) -> Run:
        """Deduplicate the facts and append the new ones with their surrogate keys."""
        table = self.star.fact_table

        def append_new_facts(transaction: Transaction) -> Counts:
            new_df = facts_df.distinct()
            members_df = transaction.read(self.target)
            if transaction.has(table):
                new_df = materialize(
                    filter_new_keys(transaction.read(table), new_df, [self.fact_id])
                )
            keyed_df = self._point(new_df, members_df)
            transaction.create_if_missing(table, keyed_df.schema)
            new_folders = transaction.write(keyed_df)
            # Avoid a blind append: the rows are only valid if neither table changed since the read.
            transaction.set_folders(self.target, transaction.folders(self.target))
            transaction.set_folders(table, transaction.folders(table) + new_folders)
            self.star.check_keys(
                inserted_df := transaction.read(table, new_folders), members_df
            )
            return Counts(rows_inserted=inserted_df.count())

        return logged_run(warehouse, f"add to {table}", run_time, append_new_facts)

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, run_time: datetime
    ) -> Counts:
        key = self.dimension.key
        surrogate = self.star.surrogate
        table = self.star.fact_table
        previous_members_df = transaction.read(self.target)
        members_df = apply_feed_to_members(
            previous_members_df, batch_df, key, surrogate, run_time
        )
        members_df = transaction.overwrite(self.target, members_df)
        if transaction.has(table):
            rewrite = plan_rewrite(transaction, table, batch_df, key)
            facts_df = transaction.read(table, rewrite.folders)
            affected_df = semi_join(facts_df, batch_df, [key]).drop(
                surrogate, "version_start"
            )
            rekeyed_df = self._point(
                affected_df, semi_join(members_df, batch_df, [key])
            )
            facts_df = anti_join(facts_df, batch_df, [key]).unionByName(rekeyed_df)
            self.star.check_keys(
                save_ranges(transaction, table, facts_df, rewrite), members_df
            )
        return Counts(rows_inserted=members_df.count() - previous_members_df.count())

    def _point(self, facts_df: DataFrame, members_df: DataFrame) -> DataFrame:
        star = self.star
        return lookup_surrogate_keys(
            facts_df, star.fact_time, members_df, self.dimension.key, star.surrogate
        )
