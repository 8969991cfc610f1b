"""History table integrity checks and reconciliation against the dimension table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import any_true
from dimtide.functions.times import open_end
from dimtide.model import Dimension
from dimtide.plans.ordered import order_groups_by_key, max_before, previous


def find_integrity_violations(history: DataFrame, key: str) -> DataFrame:
    """Return violation counts for each key whose history fails an integrity check.

    Checks for overlaps, gaps, empty intervals, duplicate start times, incorrect current flags and
    multiple current rows. Rows are ordered by start and end time, and each is compared with the
    maximum end time of the preceding rows (``reach``).
    """
    start = F.col("start_time")
    end = F.col("end_time")
    row_count = F.col("copies")
    intervals = order_groups_by_key(
        history.where(F.col(key).isNotNull()),
        [key],
        ["start_time", "end_time"],
        copies=F.count("*"),
        current=F.count_if("is_current"),
    ).add(reach=max_before(end), start_before=previous(start))

    def count_when(condition: Column, count: Column | int = 1) -> Column:
        return F.when(condition, count).otherwise(0)

    # For each duplicate after the first row, the preceding maximum includes the interval's own end.
    prev_max_end = F.col("reach")
    running_max_end = F.greatest("reach", end)
    violation_counts = {
        "overlap_count": count_when(start < prev_max_end)
        + count_when(start < running_max_end, row_count - 1),
        "gap_count": count_when(start > prev_max_end)
        + count_when(start > running_max_end, row_count - 1),
        "empty_count": count_when(end <= start, row_count),
        "repeated_starts": row_count - 1 + count_when(start == F.col("start_before")),
        "flag_errors": F.abs(
            count_when(end == open_end(), row_count) - F.col("current")
        ),
    }
    totals = intervals.rows.groupBy(key).agg(
        F.sum(row_count).alias("versions"),
        F.sum("current").alias("current_versions"),
        *(F.sum(count).alias(name) for name, count in violation_counts.items()),
    )
    has_violation = any_true(F.col(name) > 0 for name in violation_counts)
    return totals.where(has_violation | (F.col("current_versions") > 1))


def reconcile(
    dimension_df: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return keys whose dimension rows and current versions differ, with the first ``finding``."""
    key = dimension.key
    attributes = F.struct(*dimension.attributes).alias("values")
    # Values are only compared when a key has exactly one row, so any_value is safe.
    dimension_summary = dimension_df.groupBy(key).agg(
        F.count("*").alias("dimension_rows"),
        F.any_value(F.struct(attributes, "update_timestamp")).alias("row"),
    )
    current_version = F.when(F.col("is_current"), F.struct(attributes, "start_time"))
    history_summary = history.groupBy(key).agg(
        F.count_if("is_current").alias("current_versions"),
        F.any_value(current_version, ignoreNulls=True).alias("version"),
    )
    row_count = F.col("dimension_rows")
    current_count = F.col("current_versions")
    finding = (
        F.when(row_count.isNull() & (current_count == 0), None)
        .when(row_count.isNull(), "not_in_dimension")
        .when(current_count.isNull(), "no_history")
        .when(current_count == 0, "no_current")
        .when((row_count > 1) | (current_count > 1), "ambiguous")
        .when(F.col("row.values") != F.col("version.values"), "values_differ")
        .when(
            F.col("row.update_timestamp") != F.col("version.start_time"), "time_differs"
        )
    )
    return (
        dimension_summary.join(history_summary, key, "full")
        .select(key, row_count, current_count, finding.alias("finding"))
        .dropna(subset=[key, "finding"])
        .fillna(0, ["dimension_rows", "current_versions"])
    )
