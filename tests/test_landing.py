"""Test ingestion of files on disk. Their malformed lines are synthetic test data."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC

import pytest

from dimtide import Dimension, customer
from dimtide.customer import FLOWS, KEYED_LOADER, LOADER, STAGING_TABLE
from dimtide.functions.csv import CsvFormat
from dimtide.operators.lines import parse_lines
from dimtide.queries.inputs import LINES, SCHEMAS, read_table
from dimtide.queries.landing import scheduled_task_service
from dimtide.queries.landing_sql import FILES_TO_SCD2_HISTORY, INGEST_LANDED_FILES
from dimtide.session import SLICE_ROWS, setting
from dimtide.sources.archive import restore_files
from dimtide.sources.landing import LandingFolder
from tests.helpers import to_multiset, day, query_expected_rows, create_df
from tests.odd_tables import HEADER


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return LandingFolder(str(tmp_path / "landing zone"), customer.FILE_PATTERN)


@pytest.fixture
def land(tmp_path, landing):
    def write_landing_file(name, landed_at, *lines, line_end="\n"):
        temp_file = tmp_path / "draft"
        path = tmp_path / landing.path / name
        temp_file.write_bytes(
            "".join(text + line_end for text in (HEADER, *lines)).encode()
        )
        os.utime(temp_file, (0, landed_at.replace(tzinfo=UTC).timestamp()))
        path.parent.mkdir(exist_ok=True)
        temp_file.replace(path)

    return write_landing_file


def make_csv_line(key, email):
    return f"{key},,,{email},,,,"


def test_line_numbers_are_preserved_across_file_splits(spark, landing, land):
    land("customer_large.csv", day(1), *(str(line_no) for line_no in range(2, 2001)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        lines_df = landing.read_lines(spark).where("line_no > 1")
    assert to_multiset(lines_df, "line_no", "line_text") == Counter(
        (n, str(n)) for n in range(2, 2001)
    )


def test_restored_file_chunks_are_pruned_by_file_pattern(spark, landing):
    rows = [(name, 1, name, day(1)) for name in ("customer_1.csv", "supplier_1.csv")]
    restore_files(create_df(spark, SCHEMAS[LINES], rows), landing)
    with landing.reading(spark) as customer_lines_df:
        assert to_multiset(customer_lines_df, "line_text") == {("customer_1.csv",): 1}
        assert customer_lines_df.rdd.getNumPartitions() == 1
    supplier_lines_df = replace(landing, pattern="supplier.*").read_lines(spark)
    assert to_multiset(supplier_lines_df, "line_text") == {("supplier_1.csv",): 1}


def test_restored_archive_round_trips(spark, landing, sample_dir):
    archive_df = read_table(spark, sample_dir, LINES)
    unfiltered_landing = replace(landing, pattern=".*")
    with setting(spark, SLICE_ROWS, 200):
        restore_files(archive_df, unfiltered_landing)
    assert to_multiset(unfiltered_landing.read_lines(spark)) == to_multiset(
        archive_df.distinct()
    )


def test_parses_custom_delimiter_with_quoting(spark):
    lines = ['1|"a|""b"""', "2|a,b", '3|"' + "x" * 50_000 + '"', '4|a"b']
    lines_df = create_df(
        spark, "line_no long, line_text string", enumerate(lines, start=1)
    )
    csv_format = CsvFormat("|", header_lines=0, quoting=True)
    parsed_df = parse_lines(lines_df, Dimension("key", ("text",)), csv_format)
    assert to_multiset(parsed_df.where("NOT is_header"), "text", "reason") == Counter(
        [('a|"b"', None), ("a,b", None), ("x" * 50_000, None), (None, "bad_quoting")]
    )


def test_service_log_shows_file_ingestion_and_exactly_once_processing(spark, odd_dir):
    columns = "task_name", "scheduled_time", "run_state", "rows_inserted"
    success_minutes = defaultdict(set)
    insert_counts = Counter()
    scheduled_runs = set()
    for name, scheduled_time, state, rows_inserted in to_multiset(
        scheduled_task_service(spark, odd_dir), *columns
    ):
        if state == "SUCCEEDED":
            success_minutes[name].add(scheduled_time.minute)
            insert_counts[name] += rows_inserted
        elif state == "SCHEDULED":
            scheduled_runs.add((name, scheduled_time.minute))
    assert scheduled_runs == {(task.name, 2) for task in FLOWS["all"].tasks}
    assert (
        success_minutes.pop("scd3_merge") == {1}
        and list(success_minutes.values()) == [{0, 1}] * 5
    )

    totals_sql = f"""SELECT count(customer_id), count(DISTINCT customer_id) FILTER (known IS NULL)
        FROM ({INGEST_LANDED_FILES})
        LEFT JOIN (SELECT DISTINCT customer_id, 1 AS known FROM customer_dim) USING (customer_id)"""
    ((keyed_line_count, new_id_count),) = query_expected_rows(odd_dir, totals_sql)
    assert insert_counts[f"ingest_{STAGING_TABLE}"] == keyed_line_count
    assert {
        insert_counts[name] for name in ("scd1_merge", "scd3_merge", "scd4_current")
    } == {new_id_count}
