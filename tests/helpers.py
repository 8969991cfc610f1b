"""Helpers for building small test DataFrames and comparing results."""

import time
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from dimtide.queries.inputs import SCHEMAS
from dimtide.session import ARRAY_ROWS, FOLDER_BYTES, LOADS_PER_PASS, SLICE_ROWS

TINY_LIMITS = {SLICE_ROWS: 5, ARRAY_ROWS: 4, LOADS_PER_PASS: 6, FOLDER_BYTES: 3000}
"""Thresholds low enough for a few dozen rows to trigger the hot-key plans."""


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    table = df.select(*columns or "*").toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def query_expected_rows(data_dir: str, sql: str) -> Counter:
    return Counter(connect_duckdb(data_dir).sql(sql).fetchall())


def wait_until(condition: Callable[[], object], timeout_seconds: int = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)
