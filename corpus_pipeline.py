"""Convert raw documents to token ids by running the ``dimtide.llm`` corpus operators in one job.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the Parquet tables
``documents`` and ``benchmark``. All stages but the last preserve their input columns, and empty
input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.llm.contamination import drop_contaminated
from dimtide.llm.language import filter_by_language_score, train_language_model
from dimtide.llm.personal_data import redact_pii
from dimtide.llm.queries import encode_documents, read_table
from dimtide.llm.simhash import drop_near_duplicates
from dimtide.plans.scratch import materialize
from dimtide.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents and filter the corpus by language score.

    Drops texts that are null, empty, have no letters or match no trained language. Rows are not
    dropped for having a null ``lang`` or for being duplicates.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` per near-duplicate group (SimHash distance <= 2).

    Exact duplicates form a group, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Keeps null, empty and duplicate clean texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Keeps all rows and preserves nulls."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of sampled SentencePiece encodings per document; a null text has none."""
    return encode_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in order, materializing the results between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.out_dir
    )
