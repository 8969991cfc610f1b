"""Reports on how a dimension changes over time, based on its history table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import any_true, explode_where
from dimtide.functions.times import open_end, seconds_between
from dimtide.model import Dimension
from dimtide.operators.maintenance import deduplicate_versions
from dimtide.plans.ordered import order_groups_by_key, previous, running_aggregate

_MONTHS_PER_MASK = 62
_RANK_ERROR = 0.001


def get_closed_versions(history: DataFrame) -> DataFrame:
    """Return non-current versions with ``valid_seconds``, which is null if they are open-ended."""
    start = F.col("start_time")
    end = F.col("end_time")
    lifetime = F.when(end != open_end(), seconds_between(start, end))
    return history.where(~F.col("is_current")).withColumn("valid_seconds", lifetime)


def compute_lifetime_quantiles(history: DataFrame, by: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 lifetime of closed versions per value of ``by``."""
    percents, end = (50, 90, 99), F.col("end_time")
    closed = get_closed_versions(history).where(
        (F.col("start_time") < end) & (end < open_end())
    )
    quantiles = F.percentile_approx(
        "valid_seconds", [percent / 100 for percent in percents], round(1 / _RANK_ERROR)
    )
    return closed.groupBy(by).agg(
        F.count("*").alias("versions"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ),
    )


def moves(history: DataFrame, key: str, attribute: str) -> DataFrame:
    """Count yearly transitions between values of ``attribute``, and the distinct ``keys`` involved.

    Versions in which the attribute is null or empty are skipped.
    """
    value = F.col("version")[attribute]
    non_empty = history.where(F.col(attribute) != "")
    versions = deduplicate_versions(non_empty, Dimension(key, (attribute,))).add(
        before=previous(value)
    )
    return (
        versions.rows.where(value != F.col("before"))
        .groupBy(
            F.year("start_time").alias("move_year"),
            F.col("before").alias(f"from_{attribute}"),
            value.alias(f"to_{attribute}"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct(key).alias("keys"))
    )


def count_changes_per_month(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count changes and ``keys`` per month and attribute. Unchanged versions count as ``none``."""
    current, prev = F.col("version"), F.col("before")
    versions = deduplicate_versions(history, dimension).add(before=previous(current))
    changed = {
        name: ~current[name].eqNullSafe(prev[name]) for name in dimension.attributes
    }
    changed["none"] = ~any_true(changed.values())
    return (
        explode_where(versions.rows.where(prev.isNotNull()), "attribute", changed)
        .groupBy(F.trunc("start_time", "month").alias("month_start"), "attribute")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct(dimension.key).alias("keys"),
        )
    )


def count_keys_per_month(
    history: DataFrame,
    dimension: Dimension,
    by: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Count ``keys`` per value of ``by`` at the start of each month.

    Version precedence follows ``operators.as_of``. To avoid exploding versions by month, each one
    stores its months as a bitmask. Bits covered by higher-precedence versions are cleared, versions
    are counted per mask, and only those counts are exploded into months.
    """
    first_month = first_month.replace(day=1)
    months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    blocks = F.lit(list(range(0, months, _MONTHS_PER_MASK)))
    versions = history.dropna(subset=[dimension.key]).withColumn(
        "block", F.explode(blocks)
    )

    def merge_masks(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)).bitwiseOR(F.coalesce(right, F.lit(0)))

    ranked = order_groups_by_key(
        versions.withColumn("mask", _month_mask(first_month)),
        [dimension.key, "block"],
        ["start_time", "end_time"],
        mask=F.max("mask"),
        value=F.max(F.struct(*dimension.attributes))[by],
    ).add(outranked=running_aggregate("mask", "after", F.bit_or, merge_masks))
    effective_mask = F.col("mask").bitwiseAND(F.bitwise_not("outranked"))
    month_index = F.col("block") + F.col("bit")
    return (
        ranked.rows.groupBy(
            F.col("value").alias(by), "block", effective_mask.alias("held")
        )
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_MONTHS_PER_MASK - 1))))
        .where((F.getbit("held", "bit") == 1) & (month_index < months))
        .groupBy(month_index.alias("month"), by)
        .agg(F.sum("count").alias("keys"))
        .select(
            F.add_months(F.lit(first_month), "month").alias("month_start"), by, "keys"
        )
    )


def _month_mask(first_month: date) -> Column:
    """Build a mask with bit ``n`` set if the version covers the start of 0-based month ``block + n``."""
    origin = first_month.year * 12 + first_month.month + F.col("block")

    def mask_months_before(time_col: str) -> Column:
        day = (F.col(time_col) - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
        month_count = F.year(day) * 12 + F.month(day) - origin + 1
        bit_count = F.greatest(F.lit(0), F.least(month_count, F.lit(_MONTHS_PER_MASK)))
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_count) - 1

    return mask_months_before("end_time").bitwiseAND(
        F.bitwise_not(mask_months_before("start_time"))
    )
