"""All documents here, including the email address, are synthetic test data."""

import pytest

from corpus_pipeline import STAGES, run
from dimtide.llm.simhash import group_near_duplicates
from dimtide.plans.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(100, 4)


def write_tables(spark, data_dir, rows) -> str:
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.selectExpr(
        "*", "cast(null AS string) AS source", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    large_text = generate_text(1, 6000)
    rows = [
        (1, None, "aa"),
        (2, "", None),
        (3, "404 ???", "bb"),
        (4, large_text, "aa"),
        (5, f"{large_text} kalo", "aa"),
        *[(6, generate_text(2, 9, "bb"), "bb")] * 2,
        (7, f"{generate_text(3, 5)} {BENCHMARK_ITEM} {generate_text(4, 5)}", "aa"),
        (8, f"{generate_text(5, 5)} a@example.org", None),
        (None, generate_text(6, 9, "bb"), "bb"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    schema = docs.schema
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.schema == schema
        ids_by_stage.append(collect_by_doc_id(docs, "doc_id"))
    assert ids_by_stage == [
        [4, 5, 6, 6, 7, 8, None],
        [4, 6, 7, 8, None],
        *[[4, 6, 8, None]] * 2,
    ]
    redacted = f"{generate_text(5, 5)} <EMAIL>"
    assert docs.where("doc_id = 8").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )

    encoded = STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {row.doc_id for row in encoded if row.round_trip and row.n_pieces} == {
        4,
        6,
        8,
        None,
    }


def test_every_stage_accepts_raw_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    row_counts = [
        len(stage(spark, docs, corpus_dir).collect()) for _, stage in STAGES[1:]
    ]
    assert row_counts == [7, 9, 10, 10]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [])).collect() == []
    assert group_near_duplicates(create_docs_from_rows(spark, [])).collect() == []
