"""Load files from the landing folder into a staging table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from dimtide.functions.csv import CsvFormat
from dimtide.jobs.runs import Counts, Run, logged_run
from dimtide.jobs.saving import reject_table_name
from dimtide.model import Dimension, with_fields
from dimtide.operators.lines import parse_lines
from dimtide.plans.joins import anti_join
from dimtide.sources.landing import RANGE_SCHEMA, LandingFolder, NewLines
from dimtide.sources.warehouse import Transaction, Warehouse, of_part

REJECT_SCHEMA = with_fields(
    StructType(),
    file_path=StringType(),
    line_no=LongType(),
    line_text=StringType(),
    field_count=IntegerType(),
    reason=StringType(),
)


@dataclass(frozen=True)
class Loader:
    """Parses CSV lines and loads them into the ``staging`` table."""

    staging: str
    dimension: Dimension
    csv_format: CsvFormat = CsvFormat()
    require_key: bool = False

    @property
    def loaded_lines(self) -> str:
        """Name of the table that tracks line ranges already loaded by a stream or backfill."""
        return f"{self.staging}_loaded_lines"

    @property
    def held_files(self) -> str:
        """Name of the table that lists files skipped by the last :meth:`copy_clean_files`."""
        return f"{self.staging}_held_files"

    def create_tables(self, transaction: Transaction) -> None:
        """Create the staging, reject and load-tracking tables if they do not exist."""
        schema = self.dimension.staging_schema
        transaction.create_if_missing(self.staging, schema)
        transaction.create_if_missing(reject_table_name(self.staging), REJECT_SCHEMA)
        transaction.create_if_missing(self.loaded_lines, RANGE_SCHEMA)
        if transaction.read(self.staging, []).columns != schema.names:
            raise ValueError(
                f"to take files, {self.staging} needs the columns {schema.names}"
            )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Return each non-header line with its parsed record or rejection reason."""
        parsed_df = parse_lines(
            lines_df, self.dimension, self.csv_format, require_key=self.require_key
        )
        return parsed_df.where(~F.col("is_header")).withColumnRenamed(
            "landed_at", "load_time"
        )

    def load(
        self, transaction: Transaction, landing: LandingFolder, text_df: DataFrame
    ) -> Counts:
        """Append valid lines to staging and quarantine invalid ones, skipping any already loaded."""
        lines_df, ranges_df = landing.number_lines(
            text_df, transaction.read(self.loaded_lines)
        )
        self._remember(transaction, ranges_df)
        schema = self.dimension.staging_schema
        is_valid = F.col("reason").isNull()
        observation = Observation()
        parsed_df = (
            self.parse(lines_df)
            .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
            .select(*dict.fromkeys([*schema.names, *REJECT_SCHEMA.names]))
            .observe(
                observation,
                F.count_if(is_valid).alias("rows_inserted"),
                F.count_if(~is_valid).alias("rows_rejected"),
            )
        )
        new_folders = transaction.write(
            parsed_df, F.when(is_valid, "good").otherwise("bad")
        )
        transaction.add_folders(self.staging, of_part(new_folders, "good"))
        transaction.add_folders(
            reject_table_name(self.staging), of_part(new_folders, "bad")
        )
        return Counts(**observation.get)

    def copy_clean_files(
        self, warehouse: Warehouse, landing: LandingFolder, run_time: datetime
    ) -> Run:
        """Backfill lines not yet loaded, skipping files in which any such line is invalid.

        Skipped files are retried by the next backfill or loaded by a stream.
        """

        def backfill(transaction: Transaction) -> Counts | None:
            self.create_tables(transaction)
            with landing.reading(warehouse.spark) as text_df:
                new_lines = landing.number_lines(
                    text_df, transaction.read(self.loaded_lines)
                )
                return (
                    None
                    if new_lines.ranges.isEmpty()
                    else self._copy(transaction, new_lines)
                )

        return logged_run(warehouse, f"copy into {self.staging}", run_time, backfill)

    def _remember(self, transaction: Transaction, ranges_df: DataFrame) -> None:
        # Avoid a blind append so that concurrent loads conflict and only one commits.
        folders = transaction.folders(self.loaded_lines) + transaction.write(ranges_df)
        transaction.set_folders(self.loaded_lines, folders)

    def _copy(self, transaction: Transaction, new_lines: NewLines) -> Counts:
        parsed_df = self.parse(new_lines.lines)
        invalid_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no"))
        file_stats_df = parsed_df.groupBy("file_path").agg(
            F.count("*").alias("data_lines"),
            F.count(invalid_line_no).alias("bad_lines"),
            F.min(invalid_line_no).alias("first_bad_line"),
        )
        held_files_df = transaction.overwrite(
            self.held_files, file_stats_df.where("bad_lines > 0")
        )
        self._remember(
            transaction, anti_join(new_lines.ranges, held_files_df, ["file_path"])
        )
        valid_df = anti_join(parsed_df, held_files_df, ["file_path"])
        copied_df = transaction.append(
            self.staging, valid_df.select(*self.dimension.staging_schema.names)
        )
        return Counts(rows_inserted=copied_df.count())
