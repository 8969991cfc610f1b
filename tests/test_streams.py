"""Test that streaming results are unaffected by micro-batch boundaries and replays."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dimtide import customer
from dimtide.customer import (
    DIMENSION_TABLE,
    FLOWS,
    HISTORY_TABLE,
    STAGING_TABLE,
    TYPE3_TABLE,
    TYPE4_HISTORY_TABLE,
)
from dimtide.queries import histories_sql, merges_sql
from dimtide.queries.inputs import (
    SCHEMAS,
    read_table,
    with_end_time_as_string,
    create_working_copy,
)
from dimtide.streaming import triggers
from dimtide.streaming.loads import merge_load_stream
from tests.helpers import to_multiset, query_expected_rows


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a stream once per batch. The last run fails right after committing its data and is retried."""
    logged_run = triggers.logged_run

    def commit_then_fail(*args):
        logged_run(*args)
        raise OSError("power cut")

    def run_batches(table, batches, start_query):
        (input_dir := tmp_path / "inbox").mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
        for batch_no, batch in enumerate(batches, start=1):
            pq.write_table(batch, input_dir / f"{batch_no}.parquet")
            if batch_no == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(triggers, "logged_run", commit_then_fail)
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run_batches


def split_into_overlapping_thirds(data_dir, table):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    batch_size = len(arrow_table) // 3
    return [
        arrow_table.slice(offset, batch_size + 20)
        for offset in (0, batch_size, 2 * batch_size)
    ]


parametrize_load_flows = pytest.mark.parametrize(
    ("flow", "table", "sql"),
    [
        ("scd1-loads", DIMENSION_TABLE, merges_sql.STREAM_SCD1_LOADS),
        ("scd3-loads", TYPE3_TABLE, merges_sql.STREAM_SCD3_LOADS),
        ("scd4-loads", TYPE4_HISTORY_TABLE, histories_sql.STAGING_TO_SCD4_HISTORY),
    ],
    ids=["type 1", "type 3", "type 4"],
)


@parametrize_load_flows
def test_stream_merges_split_and_out_of_order_loads(
    spark, sample_dir, deliver, flow, table, sql
):
    type4_sources = {
        customer.TYPE4_TABLE: DIMENSION_TABLE,
        TYPE4_HISTORY_TABLE: HISTORY_TABLE,
    }
    warehouse = create_working_copy(
        spark, sample_dir, DIMENSION_TABLE, TYPE3_TABLE, **type4_sources
    )
    staged = pq.read_table(f"{sample_dir}/{STAGING_TABLE}.parquet")
    batches = [staged.take(list(range(offset, len(staged), 2))) for offset in range(2)]

    deliver(
        STAGING_TABLE,
        batches,
        lambda stream_df: merge_load_stream(stream_df, warehouse, *FLOWS[flow].tasks),
    )
    df = warehouse.read(table)
    assert to_multiset(
        with_end_time_as_string(df) if table == TYPE4_HISTORY_TABLE else df
    ) == query_expected_rows(sample_dir, sql)
