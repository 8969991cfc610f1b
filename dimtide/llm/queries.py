"""Queries that run the operators on a directory of Parquet tables, given ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.llm import warc
from dimtide.llm.contamination import find_leaks
from dimtide.llm.identifiers import PII_KINDS
from dimtide.llm.language import identify_language, train_language_model
from dimtide.llm.neighbours import NeighbourIndex
from dimtide.llm.personal_data import find_pii
from dimtide.llm.pieces import sample_encodings
from dimtide.llm.repeated_spans import remove_repeated_spans
from dimtide.llm.secrets import SECRET_PATTERNS, find_secrets
from dimtide.llm.simhash import group_near_duplicates
from dimtide.llm.vocabulary import Vocabulary
from dimtide.plans.scratch import scratch_path

CAPTURE_TIME = datetime(2024, 3, 1)
"""Capture timestamp for archived pages, since the source table has none."""

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
"""Default model, loaded from ``TOKENIZER_DIR`` when no model file is given."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(parts, ",")


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_listed(filter_by_kind(*base_kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(spans_col, "kind", "start", "end").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, detected by format or by context."""
    annotated = find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(annotated, "personal", PII_KINDS)


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans from each document and report how much text was removed."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "text",
        removed_chars.alias("removed_chars"),
        _listed("removed", "start", "end").alias("removed_spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify_language(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.bits_per_byte",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return each document's sampled ``encodings``, the first one's length, and whether all round-trip."""
    vocabulary = Vocabulary.load(
        model_file or f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL}"
    )
    return sample_encodings(docs, vocabulary).select(
        "doc_id",
        F.zeroifnull(F.array_size(F.get("encodings", 0).ids)).alias("n_pieces"),
        (~F.array_contains("encodings.round_trip", False)).alias("round_trip"),
        "encodings",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample three distinct segmentations of each document as SentencePiece ids."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_file)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(vectors.where(F.col("vec_id") % 20 == 0), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read the records back."""
    scratch_dir = scratch_path(spark)
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, f"{scratch_dir}/whole", CAPTURE_TIME)
    if (
        failure := warc.normalise_archives(archives, f"{scratch_dir}/seekable")
        .dropna()
        .first()
    ):
        raise OSError(f"{failure.source}: {failure.error}")
    records = warc.read_records(spark, f"{scratch_dir}/seekable")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item:start:end``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_matches"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
        _listed("leaks", "item_id", "start", "end").alias("matches"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, both known formats and high-entropy strings."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        "secrets",
        SECRET_PATTERNS,
    )
