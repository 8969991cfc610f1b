"""Test each query against its reference SQL on sample, edge-case and empty tables."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from dimtide.queries.catalog import QUERIES
from tests.helpers import TINY_LIMITS, to_multiset, connect_duckdb

SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# The edge-case tables also exercise the skew-aware plans and a time zone with daylight saving.
SETTINGS = {
    "sample_dir": {},
    "odd_dir": TINY_LIMITS | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        df = QUERIES[name](session, data_dir)
        return df.columns, to_multiset(df)

    cases = [item for item in request.session.items if "results" in item.fixturenames]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        name, tables = case.callspec.params["name"], case.callspec.params["tables"]
        data_dir = request.getfixturevalue(tables)
        futures[name, tables] = pool.submit(run_query, name, data_dir, SETTINGS[tables])
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(request, results, tables, name):
    columns, rows = results[name, tables].result()
    expected = connect_duckdb(request.getfixturevalue(tables)).sql(SQL[name])
    assert columns == expected.columns
    assert rows == Counter(expected.fetchall())


def test_documented_queries_match_catalog():
    documentation = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"(?m)^- `(\w+)`", documentation)) == set(QUERIES)


def test_only_queries_without_single_exact_result_lack_reference_sql():
    assert set(QUERIES) - set(SQL) == {
        "approx_customers_per_load",
        "approx_hot_customers",
        "approx_version_lifetimes",
        "change_propensity",
        "fact_rekey_run",
        "scheduled_task_service",
        "star_schema_load",
    }
