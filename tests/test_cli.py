"""End-to-end tests for the CLI. All customer data is synthetic."""

import json

import pytest

from dimtide.cli import main
from dimtide.customer import STAR_SCHEMA
from dimtide.queries import tables_sql
from tests.helpers import to_multiset, query_expected_rows


@pytest.fixture
def dimtide(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_lists_and_exports_query(spark, dimtide, odd_dir, tmp_path):
    assert "unique_customer_ids: " in dimtide("queries")
    dimtide("query", "unique_customer_ids", odd_dir, "--out", tmp_path / "out")
    exported = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(exported) == query_expected_rows(
        odd_dir, tables_sql.UNIQUE_CUSTOMER_IDS
    )
