"""Range-partition a current-state table by key, so that merge cost scales with batch size.

Each folder is named after its inclusive lower bound, and its range ends where the next begins.
Null keys belong to the first range. Folders written by other jobs have no range, and the next merge
repartitions their rows. The current versions in a history table use the same layout.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.session import get_folder_bytes
from dimtide.sources.files import SharedPath
from dimtide.sources.warehouse import Snapshot, Transaction, of_part

_MIN_KEY = -(1 << 63)
_SPLITS_PER_RUN = 256


def _find_range_start(key: str, starts: Sequence[int]) -> Column:
    """Binary-search ascending ``starts`` for the largest value <= key, defaulting to the first."""
    if len(starts) == 1:
        return F.lit(starts[0])
    bounds = F.lit(list(starts))

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step) <= F.col(key), index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(starts).bit_length()))]
    return F.get(bounds, F.aggregate(F.lit(steps), F.lit(0), advance))


@dataclass(frozen=True)
class RewritePlan:
    """The folders that a merge rewrites and the lower bounds of their replacement ranges."""

    key: str
    folders: Sequence[str]
    starts: Sequence[int]
    prefix: str

    @property
    def part(self) -> Column:
        """The name of each row's target partition folder."""
        return F.concat(
            F.lit(self.prefix), _find_range_start(self.key, self.starts).cast("string")
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by range so tasks do not write to every folder. Spark splits large ranges."""
        if len(self.starts) == 1:
            return df
        with_range = df.withColumn("_range", _find_range_start(self.key, self.starts))
        return with_range.hint("rebalance", "_range").drop("_range")


def plan_rewrite(
    snapshot: Snapshot,
    table: str,
    batch: DataFrame,
    key: str,
    *,
    prefix: str = "table-from-",
    apart: Sequence[str] = (),
) -> RewritePlan:
    """Plan which folders to rewrite when only rows with keys in ``batch`` are changed or inserted.

    Folders over the size limit are split to about half the limit. The limit rises with the folder
    count, so for very large tables the count grows only with the square root of the table size.
    Folders in ``apart`` hold rows that are not range-partitioned and are excluded from the plan.
    """
    folders = snapshot.folders(table)
    partitions = {
        int(folder.rpartition(prefix)[2]): folder for folder in of_part(folders, prefix)
    }
    unpartitioned = sorted(set(folders).difference(partitions.values(), apart))
    starts = sorted({_MIN_KEY, *partitions})
    if len(starts) > 1:
        keys = batch.select(key).union(snapshot.read(table, unpartitioned).select(key))
        starts = [
            start
            for (start,) in keys.select(_find_range_start(key, starts))
            .distinct()
            .collect()
        ]
    affected = [partitions[start] for start in starts if start in partitions]

    max_bytes = get_folder_bytes(snapshot.spark) * max(
        1, len(partitions) / _SPLITS_PER_RUN
    )
    sizes = {
        folder: SharedPath(snapshot.spark, folder).size()
        for folder in unpartitioned + affected
    }
    to_split = unpartitioned + [
        folder for folder in affected if sizes[folder] > max_bytes
    ]
    if (total_bytes := sum(map(sizes.get, to_split))) > max_bytes:
        num_splits = min(ceil(2 * total_bytes / max_bytes), _SPLITS_PER_RUN)
        split_points = F.percentile_approx(
            key, [i / num_splits for i in range(1, num_splits)]
        )
        starts += snapshot.read(table, to_split).agg(split_points).first()[0] or []
    return RewritePlan(
        key, unpartitioned + affected, sorted(set(starts)) or [_MIN_KEY], prefix
    )


def save_ranges(
    transaction: Transaction, table: str, df: DataFrame, plan: RewritePlan
) -> DataFrame:
    """Replace the folders in ``plan`` with the rows of ``df``, and return the written rows."""
    retained_folders = sorted(set(transaction.folders(table)) - set(plan.folders))
    new_folders = transaction.write(plan.gathered(df), plan.part)
    transaction.set_folders(table, retained_folders + new_folders)
    return transaction.read(table, new_folders)
