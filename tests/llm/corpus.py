"""Synthetic text and edge-case rows that every operator must handle."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so", "pa", "vi", "he"],
    "bb": ["sch", "ung", "ber", "tz", "ö", "ach", "ein", "pf", "ß", "dor"],
    "cc": ["до", "ри", "на", "ст", "ов", "ле", "ку", "мя", "жи", "бы"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "hash",
    "count",
    "kind",
    "start",
    "end",
    "rank",
    "group",
    "wins",
    "spans",
    "first",
    "text_hash",
    "fingerprint",
    "vector",
    "bucket",
    "payload",
    "digest",
    "all",
    "a.b",
)


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)]


def generate_text(seed: int, num_sentences: int, language: str = "aa") -> str:
    """Generate synthetic text with eight words per sentence."""
    tokens = words(seed, 8 * num_sentences, language)
    sentences = (
        " ".join(tokens[start : start + 8]) for start in range(0, len(tokens), 8)
    )
    return " ".join(f"{sentence}." for sentence in sentences)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect ``column`` in ``doc_id`` order, asserting that conflicting columns are preserved."""
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return [row[column] for row in rows]


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
