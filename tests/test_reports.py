"""Test reports on small inputs against manually calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from dimtide import OPEN_END
from dimtide.queries.catalog import QUERIES
from tests.helpers import to_multiset, day
from tests.odd_tables import HEADER, write_tables


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


def table(names, *rows, **constants):
    return [dict(zip(names.split(), row, strict=True)) | constants for row in rows]


def second(offset):
    return day(1) + timedelta(seconds=offset)


RUNS = table(
    "run_id task_name run_state scheduled_time started_time completed_time message",
    (
        1,
        "scd1_merge",
        "SUCCEEDED",
        second(0),
        second(0),
        second(61),
        "updated=2 inserted=3",
    ),
    (2, "scd1_merge", "SUCCEEDED", second(60), second(70), second(80), "error: hidden"),
    (3, "scd1_merge", "SKIPPED", second(270), None, None, None),
    (4, "scd3_merge", "FAILED", second(0), second(10), second(70), None),
    deployment="a",
)
HISTORY = table(
    "customer_id country start_time end_time is_current",
    (1, "morning", second(0), second(9), False),
    (1, "evening", second(9), day(3), False),
    (1, "now", day(5), OPEN_END, True),
    (2, "now", day(2), datetime(2024, 3, 1), False),
)


def test_task_health(report):
    assert to_multiset(report("task_run_health", task_runs=RUNS)) == Counter(
        [
            ("a", "scd1_merge", 3, 1, 0, 1, 1, 1, 2, 3, second(61)),
            ("a", "scd3_merge", 1, 0, 1, 0, 0, 0, 0, 0, None),
        ]
    )


def test_schedule_gaps_count_whole_missed_minutes(report):
    gaps = to_multiset(report("task_schedule_gaps", task_runs=RUNS))
    assert gaps == {("a", "scd1_merge", second(60), second(270), 2): 1}


def test_adjacent_runs_are_not_reported_as_races(report):
    races = to_multiset(report("task_staging_races", task_runs=RUNS))
    assert races == {(1, 4, "a", "scd1_merge", "scd3_merge", second(10), second(61)): 1}


def test_files_are_ordered_by_filename_timestamp(report):
    first_path, later_path, invalid_date_path = (
        f"s/customer_2024{n}000000.csv" for n in ("0101", "0102", "0230")
    )
    files = (first_path, day(4)), (later_path, day(3)), (invalid_date_path, day(1))
    lines = table("file_path landed_at", *files, line_no=1, line_text=HEADER)
    ordered_df = report("landed_file_order", landing_lines=lines)
    assert to_multiset(
        ordered_df, "file_path", "file_time", "batch_order", "is_late"
    ) == Counter(
        [
            (first_path, day(1), 1, True),
            (later_path, day(2), 2, False),
            (invalid_date_path, None, 3, False),
        ]
    )


def test_ingest_status_deduplicates_redelivered_lines(report):
    lines = table(
        "file_path line_no line_text",
        ("customer_a.csv", 1, HEADER),
        *[("customer_b.csv", 2, ",,,,,,,")] * 2,
        ("customer_b.csv", 3, ""),
        landed_at=day(1),
    )
    assert to_multiset(report("ingest_status", landing_lines=lines)) == Counter(
        [
            ("customer_a.csv", 0, 0, 0, True, "empty"),
            ("customer_b.csv", 1, 1, 1, False, "partial"),
        ]
    )


def test_null_and_empty_string_conflict_but_duplicates_do_not(report):
    rows = (1, 1, None), (2, 1, ""), (3, 1, ""), (4, 2, "x"), (5, 2, "x")
    staged = table("row_seq customer_id city", *rows, load_time=day(1))
    assert to_multiset(report("staging_conflicts", customer_raw=staged)) == {
        (day(1), 1, 3, 2, "city"): 1
    }


def test_date_ranges_keep_latest_version_per_day_without_gaps(report):
    ranges_df = report("history_date_ranges", customer_history=HISTORY)
    assert to_multiset(
        ranges_df, "country", "start_date", "end_date", "is_active"
    ) == Counter(
        [
            ("evening", date(2024, 1, 1), date(2024, 1, 4), False),
            ("now", date(2024, 1, 5), OPEN_END.date(), True),
            ("now", date(2024, 1, 2), date(2024, 3, 1), False),
        ]
    )


def test_monthly_counts_use_inclusive_start_and_exclusive_end(report):
    counts = to_multiset(report("monthly_customer_counts", customer_history=HISTORY))
    expected = [(1, "morning", 1), (2, "now", 2), (3, "now", 1)]
    assert counts == Counter((date(2024, month, 1), *rest) for month, *rest in expected)


def test_feed_hazards(report):
    feed = table(
        "change_row_id customer_id change_action",
        (1, 1, "INSERT"),
        (2, 2, "DELETE"),
        (3, 2, "INSERT"),
        (4, None, "DELETE"),
        update_timestamp=day(2),
        change_is_update=False,
    )
    hazards_df = report(
        "feed_hazard_audit", customer_changes=feed, customer_history=HISTORY
    )
    expected = [
        (1, "late"),
        (1, "second_current"),
        (2, "nothing_to_close"),
        (4, "null_id"),
    ]
    expected += [(3, "start_taken"), (3, "readded")]
    assert to_multiset(hazards_df, "change_row_id", "hazard") == Counter(expected)


def test_restated_purchases(report):
    edits = table(
        "edit_id customer_id city dml_type update_timestamp received_at",
        (1, 1, "old town", "I", day(1), day(1)),
        (2, 1, "new town", "U", day(3), day(6)),
        (3, 1, "new town", "U", day(7), day(9)),
        (4, 1, None, "D", day(10), day(12)),
        (5, 2, "far away", "I", day(1), day(5)),
    )
    purchases = table(
        "purchase_id customer_id purchased_at",
        (1, 1, day(2)),
        *[(2, 1, day(3))] * 2,
        (3, 1, day(6)),
        (4, 1, day(8)),
        (5, 1, day(11)),
        (6, 2, day(2)),
        (7, None, day(4)),
        (8, 1, None),
    )
    restated_df = report(
        "pit_restated_purchases", purchases=purchases, customer_edits=edits
    )
    columns = (
        "purchase_id",
        "known_edit_id",
        "final_edit_id",
        "known_city",
        "final_city",
    )
    assert to_multiset(restated_df, *columns) == Counter(
        [
            (2, 1, 2, "old town", "new town"),
            (5, 3, 4, "new town", None),
            (6, None, 5, None, "far away"),
        ]
    )
