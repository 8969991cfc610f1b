"""Batch and streaming readers for a landing folder of delimited files.

Files are read as numbered lines and parsed against the declared schema later, in
``operators.lines``. Spark's CSV reader silently drops blank lines and does not expose a record's
position in its file, which is the tiebreaker between records with the same key.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from dimtide.functions.csv import regexp_full_match
from dimtide.functions.times import to_utc
from dimtide.model import with_fields
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.scratch import materialize
from dimtide.session import setting
from dimtide.sources.files import SharedPath

MANIFEST = "_manifest"
REFUSED_BY = "refused_by"
_MIN_PARTITION_NUM = "spark.sql.files.minPartitionNum"
_MANIFEST_SCHEMA = (
    "piece string, file_path string, landed_at timestamp_ntz, first_line bigint"
)
_PIECE_FOLDER = "(?:^|/)piece=([0-9a-f]{64})/"

RANGE_SCHEMA = with_fields(
    StructType(), file_path=StringType(), first_line=LongType(), last_line=LongType()
)


class NewLines(NamedTuple):
    """Rows of ``(file_path, line_no, line_text, landed_at)`` and the line ranges they cover."""

    lines: DataFrame
    ranges: DataFrame


def with_serial_numbers(df: DataFrame) -> DataFrame:
    """Add a ``serial`` column that increases consecutively within each file split."""
    return df.withColumn("serial", F.monotonically_increasing_id())


def _is_range_loaded(first: Column, last: Column) -> Column:
    return F.exists(
        "loaded", lambda span: (span.first_line <= first) & (last <= span.last_line)
    )


def _find_unloaded_splits(splits: DataFrame, loaded_ranges: DataFrame) -> DataFrame:
    """Return splits with new lines, trimmed to remove overlaps, with their file's loaded ranges."""
    first = F.col("first_line")
    last = F.col("last_line")
    ranges_by_file = semi_join(loaded_ranges, splits, ["file_path"]).groupBy(
        "file_path"
    )
    ranges_by_file = ranges_by_file.agg(
        F.collect_list(F.struct(first, last)).alias("loaded")
    )
    file_window = Window.partitionBy("file_path").orderBy(first, "landed_at", "uri")
    prev_max_line = F.max(last).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        splits.join(ranges_by_file, "file_path", "left")
        .withColumn("loaded", F.coalesce("loaded", F.array()))
        .withColumn("first_line", F.greatest(first, prev_max_line + 1))
        .where((first <= last) & ~_is_range_loaded(first, last))
    )


@dataclass(frozen=True)
class LandingFolder:
    """A directory tree where upstream producers deliver immutable files.

    A file is identified by its path relative to ``path`` and is loaded if that path fully matches
    ``pattern``. Its arrival time is its modification time. A file may also arrive in pieces, each
    in a ``piece=<id>`` folder; the ``_manifest`` table maps each piece to its file path, arrival
    time and first line number. Set ``line_end`` only if a lone carriage return or line feed should
    be treated as data.
    """

    path: str
    pattern: str
    line_end: str | None = None

    @property
    def pattern_id(self) -> str:
        """Short hash of ``pattern``.

        Pieces under ``refused_by=<pattern_id>`` do not match the pattern and are never opened.
        """
        return sha256(self.pattern.encode()).hexdigest()[:16]

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List each file or piece with its size and whether it is selected, without opening it."""
        binary_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        files = binary_df.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("modificationTime").alias("modified"),
            F.col("length").alias("size_bytes"),
        )
        return self._identify(files).select(
            "stored_path", "file_path", "size_bytes", "landed_at", "is_selected"
        )

    @contextmanager
    def reading(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield the raw lines for :meth:`number_lines`. Run all actions on them inside the block.

        Spark sizes file splits by the cores available at each scan, which vary as executors are
        added and removed. Pinning the minimum partition count gives every scan the same splits, so
        the input does not need to be materialized.
        """
        min_partitions = (
            spark.conf.get(_MIN_PARTITION_NUM, None)
            or spark.sparkContext.defaultParallelism
        )
        with setting(spark, _MIN_PARTITION_NUM, min_partitions):
            yield with_serial_numbers(
                self._select(spark.read.options(**self._options).text(self.path))
            )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read each line of the selected files exactly once."""
        empty_ranges = spark.createDataFrame([], RANGE_SCHEMA)
        with self.reading(spark) as text_df:
            return materialize(self.number_lines(text_df, empty_ranges).lines)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the raw lines of newly landed files.

        A micro-batch has the same splits on every scan, so it does not need to be materialized:
        pass it through :func:`with_serial_numbers` to :meth:`number_lines`.
        """
        # By default the file source ignores a file that is a week older than the newest one.
        reader = spark.readStream.options(**self._options, maxFileAge="36500d")
        return self._select(reader.text(self.path))

    def number_lines(self, lines: DataFrame, loaded_ranges: DataFrame) -> NewLines:
        """Number the lines and return those outside ``loaded_ranges``, deduplicating redeliveries.

        Large files span many splits. Line numbers come from a running total of split line counts
        per file, so no file has to go through a single task. This scans ``lines`` twice.
        """
        splits = lines.groupBy("uri", "split_start").agg(
            F.min("serial").alias("first_serial"),
            F.count("*").alias("lines"),
            F.max("modified").alias("modified"),
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("uri").orderBy("split_start")
        )
        last = F.col("first_line") + cumulative_lines - 1
        line_range = {"first_line": last - F.col("lines") + 1, "last_line": last}
        split_ranges = (
            self._identify(splits).where("is_selected").withColumns(line_range)
        )
        shifted = split_ranges.withColumn(
            "shift", F.col("first_line") - F.col("first_serial")
        )
        offsets = materialize(_find_unloaded_splits(shifted, loaded_ranges))

        line_no = F.col("serial") + F.col("shift")
        is_new = (line_no >= F.col("first_line")) & ~_is_range_loaded(line_no, line_no)
        new_df = lookup(
            lines.drop("modified"), offsets, ["uri", "split_start"], "inner"
        ).where(is_new)
        return NewLines(
            new_df.select(
                "file_path", line_no.alias("line_no"), "line_text", "landed_at"
            ),
            offsets.select(RANGE_SCHEMA.names),
        )

    @property
    def _options(self) -> dict[str, str]:
        separator = {"lineSep": self.line_end} if self.line_end else {}
        return {"recursiveFileLookup": "true"} | separator

    def _stored_path(self, spark: SparkSession, uri: Column) -> Column:
        """Return the URL-decoded file path relative to this folder."""
        root = SharedPath(spark, self.path).absolute().rstrip("/")
        encoded = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded, F.lit(len(root) + 2))

    def _select(self, df: DataFrame) -> DataFrame:
        """Filter on file metadata only, so Spark can prune files without opening them."""
        uri = F.col("_metadata.file_path")
        stored_path = self._stored_path(df.sparkSession, uri)
        is_refused = stored_path.contains(f"/{REFUSED_BY}={self.pattern_id}/")
        may_match = F.when(uri.contains("/piece="), ~is_refused)
        return df.where(
            may_match.otherwise(regexp_full_match(stored_path, self.pattern))
        ).select(
            uri.alias("uri"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("value").alias("line_text"),
        )

    def _identify(self, files: DataFrame) -> DataFrame:
        """Resolve each ``uri`` to its logical file, looking up pieces in the manifest."""
        spark = files.sparkSession
        manifest_path = f"{self.path}/{MANIFEST}"
        folders = [manifest_path] if SharedPath(spark, manifest_path).exists() else []
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(*folders)
        files = files.withColumn("stored_path", self._stored_path(spark, F.col("uri")))
        files = files.withColumn(
            "piece", F.regexp_extract("stored_path", _PIECE_FOLDER, 1)
        )
        defaults = {
            "file_path": F.col("stored_path"),
            "landed_at": to_utc(F.col("modified")),
            "first_line": F.lit(1),
        }
        return (
            lookup(files, manifest, ["piece"])
            .withColumns(
                {name: F.coalesce(name, value) for name, value in defaults.items()}
            )
            .withColumn(
                "is_selected", regexp_full_match(F.col("file_path"), self.pattern)
            )
        )
