"""Reports on landed files: size, arrival order and load status.

Each report takes lines with ``file_path``, ``line_no``, ``line_text`` and ``landed_at``. Duplicate
lines are counted once, and the line text is reduced to a few derived columns before any shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.functions.csv import CsvFormat, regexp_full_match
from dimtide.model import Dimension
from dimtide.operators.lines import parse_lines
from dimtide.plans.ordered import order_by_key, min_after, position
from dimtide.plans.scratch import materialize


def list_file_sizes(lines: DataFrame, pattern: str) -> DataFrame:
    """List each file with its size, latest arrival time and whether it matches ``pattern``."""
    size = (F.octet_length("line_text") + 1).alias("size")
    return (
        lines.select("file_path", "line_no", "landed_at", size)
        .distinct()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("size").alias("size_bytes"),
            F.max("landed_at").alias("last_modified"),
        )
        .withColumn("is_selected", regexp_full_match(F.col("file_path"), pattern))
    )


def rank_files_by_time(lines: DataFrame, time_pattern: str) -> DataFrame:
    """Rank each folder's files by the timestamp in their names, and flag late arrivals.

    The first group of ``time_pattern`` captures ``yyyyMMddHHmmss``. Files without a valid timestamp
    sort last. A file is late if one with a later timestamp landed before it.
    """
    path = F.col("file_path")
    file_time = F.col("file_time")
    files = materialize(
        lines.groupBy("file_path")
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumn("folder", F.regexp_extract(path, "(?s)^(.*)/", 1))
        .withColumn("file_time", _parse_time(F.regexp_extract(path, time_pattern, 1)))
        .withColumn("undated", file_time.isNull())
    )
    ranked = order_by_key(files, ["folder"], ["undated", "file_time", "file_path"])
    ranked = ranked.add(batch_order=position()).rows
    # Files with the same timestamp are sorted by arrival, so they never flag each other as late.
    by_time = order_by_key(ranked, ["folder"], ["file_time", "landed_at", "file_path"])
    is_late = file_time.isNotNull() & (F.col("first_newer") < F.col("landed_at"))
    return by_time.add(first_newer=min_after("landed_at")).rows.select(
        "file_path",
        "folder",
        "landed_at",
        "file_time",
        "batch_order",
        F.coalesce(is_late, F.lit(False)).alias("is_late"),
    )


def _parse_time(digits: Column) -> Column:
    pattern = r"^(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$"
    return F.regexp_replace(digits, pattern, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def summarize_load_status(
    lines: DataFrame, dimension: Dimension, csv_format: CsvFormat
) -> DataFrame:
    """Count loaded and rejected rows per file, and check its header against the declared columns."""
    header = re.escape(csv_format.delimiter.join(dimension.columns))
    is_header = F.col("is_header")
    is_valid = F.col("reason").isNull()
    line_flags = parse_lines(lines, dimension, csv_format).select(
        "file_path",
        "line_no",
        (~is_header & is_valid).alias("loads"),
        (~is_header & ~is_valid).alias("fails"),
        F.col(dimension.key).isNull().alias("lacks_key"),
        (
            is_header & regexp_full_match(F.col("line_text"), rf"(?i)\uFEFF?{header}")
        ).alias("fits"),
    )
    loaded = F.count_if("loads")
    rejected = F.count_if("fails")
    status = (
        F.when(loaded + rejected == 0, "empty")
        .when(rejected == 0, "loaded")
        .when(loaded == 0, "failed")
        .otherwise("partial")
    )
    return (
        line_flags.distinct()
        .groupBy("file_path")
        .agg(
            loaded.alias("rows_loaded"),
            rejected.alias("rows_rejected"),
            F.count_if(F.col("loads") & F.col("lacks_key")).alias("null_ids"),
            F.bool_or("fits").alias("header_ok"),
            status.alias("status"),
        )
    )
