"""Restore archived files to a landing folder, to reload them or load them elsewhere.

An archive is a table of lines as returned by :meth:`LandingFolder.read_lines`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtide.functions.csv import regexp_full_match
from dimtide.session import CONCURRENT_WRITERS, setting, get_slice_rows
from dimtide.sources.files import SharedPath
from dimtide.sources.landing import MANIFEST, REFUSED_BY, LandingFolder

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def choose_line_separator(lines: DataFrame) -> str:
    """Return a line separator that no archived line contains, preferring CRLF."""
    can_use_crlf = lines.where(F.col("line_text").contains("\r\n")).isEmpty()
    return "\r\n" if can_use_crlf else f"\x1e{uuid4().hex}\n"


def restore_files(lines: DataFrame, landing: LandingFolder) -> None:
    """Deduplicate the archived lines and restore them as text files in a single delivery.

    Files are split into pieces of bounded length, so large files are written in parallel. File
    names and arrival times are stored in the manifest and never used as paths. Pieces of files that
    do not match ``landing.pattern`` go to a separate partition, so ``landing`` can skip them.
    """
    spark = lines.sparkSession
    delivery_id = uuid4().hex
    chunk = F.floor((F.col("line_no") - 1) / get_slice_rows(spark))
    chunk_key = ["file_path", "landed_at", "chunk"]
    # Gaps and islands: consecutive lines share a gap, so a piece can be numbered from its first line.
    gap = F.col("line_no") - F.row_number().over(
        Window.partitionBy(*chunk_key).orderBy("line_no")
    )
    piece_id = F.sha2(
        F.concat_ws("/", F.lit(delivery_id), "gap", *reversed(chunk_key)), 256
    )
    pieces = lines.withColumn("chunk", chunk).distinct().withColumn("gap", gap)
    first_line = F.min("line_no").over(Window.partitionBy(*chunk_key, "gap"))
    pieces = pieces.withColumns({"piece": piece_id, "first_line": first_line})

    is_first = F.col("line_no") == F.col("first_line")
    manifest = pieces.where(is_first).select(
        "piece", "file_path", "landed_at", "first_line"
    )
    manifest.write.mode("append").parquet(f"{landing.path}/{MANIFEST}")

    # The reader strips a file's leading BOM, so a first line that starts with one needs an extra.
    text = F.col("line_text")
    extra_bom = F.when(is_first & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    is_selected = regexp_full_match(F.col("file_path"), landing.pattern)
    output_lines = (
        pieces.withColumn("line_text", F.concat_ws("", extra_bom, text))
        .withColumn(
            REFUSED_BY, F.when(is_selected, "none").otherwise(landing.pattern_id)
        )
        .sortWithinPartitions(REFUSED_BY, "piece", "line_no")
        .select(REFUSED_BY, "piece", "line_text")
    )
    tmp_path = f"{landing.path}/_{delivery_id}"
    # Concurrent writers fall back to their own sort, which would not preserve line order.
    with setting(spark, CONCURRENT_WRITERS, 0):
        output_lines.write.partitionBy(REFUSED_BY, "piece").text(
            tmp_path, lineSep=landing.line_end
        )
    SharedPath(spark, tmp_path).rename_to(
        SharedPath(spark, f"{landing.path}/{delivery_id}")
    )
