"""Point-in-time interval lookups without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.times import to_microseconds
from dimtide.plans.joins import lookup
from dimtide.plans.ordered import order_groups_by_key, max_before
from dimtide.plans.scratch import materialize


def _floor_log2(number: Column) -> Column:
    """Return ``floor(log2(number))`` for a positive integer, without rounding errors."""
    nearest = (F.log2(number) + 0.5).cast("int")
    return nearest - (F.call_function("shiftright", number, nearest) == 0).cast("int")


def _cell_and_offset(micros: Column) -> list[Column]:
    """Return a timestamp's cell at the row's level and an offset increasing towards its sibling."""
    cell = F.call_function("shiftright", micros, F.col("level"))
    return [
        cell.alias("cell"),
        F.when(cell % 2 == 0, micros).otherwise(-micros).alias("offset"),
    ]


def find_latest_covering_start(
    intervals: DataFrame, timestamps: DataFrame, key: str
) -> DataFrame:
    """Return the latest ``start_time`` of the intervals covering each key and ``moment``.

    ``intervals`` must be non-empty and half-open, and may nest to any depth. Timestamps with no
    covering interval are dropped.

    At level ``n``, time is bucketed into cells of ``2**n`` microseconds, which form sibling pairs.
    Every interval has one level at which it starts in a cell and ends in that cell's sibling. In
    both cells it covers everything between its endpoint and the shared boundary, so when a cell is
    sorted towards that boundary, the covering intervals are those whose endpoints sort at or before
    the timestamp. A running maximum gives the result per level, and each timestamp probes every
    level that its key uses (at most 59).
    """
    bounds = intervals.select(
        key,
        "start_time",
        to_microseconds(F.col("start_time")).alias("first"),
        (to_microseconds(F.col("end_time")) - 1).alias("last"),
    ).withColumn(
        "level", _floor_log2(F.col("first").bitwiseXOR(F.col("last")).bitwiseOR(1))
    )
    key_levels = bounds.select(key, "level").distinct()
    levels = materialize(
        key_levels.groupBy(key).agg(F.collect_list("level").alias("levels"))
    )

    endpoints = bounds.withColumn("tick", F.explode(F.array("first", "last"))).select(
        key, "level", *_cell_and_offset(F.col("tick")), "start_time"
    )
    probes = (
        lookup(timestamps, levels, [key], "inner")
        .withColumn("tick", to_microseconds(F.col("moment")))
        .withColumn("level", F.explode("levels"))
        .select(key, "level", *_cell_and_offset(F.col("tick")), "moment")
    )
    windowed = order_groups_by_key(
        endpoints.unionByName(probes, allowMissingColumns=True),
        [key, "level", "cell"],
        ["offset"],
        here=F.max("start_time"),
        moment=F.max("moment"),
    ).add(passed=max_before("here"))
    return (
        windowed.rows.select(
            key, "moment", F.greatest("here", "passed").alias("start_time")
        )
        .dropna(subset=["moment", "start_time"])
        .groupBy(key, "moment")
        .agg(F.max("start_time").alias("start_time"))
    )
