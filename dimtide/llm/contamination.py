"""Benchmark contamination detection, used to keep evaluation data out of training data."""

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.llm.columns import temp_column_name
from dimtide.llm.tasks import make_batch_udf
from dimtide.llm.window_search import (
    BYTES_PER_CHARACTER,
    BYTES_PER_ITEM,
    ItemIndex,
    SimilarityConfig,
)
from dimtide.plans.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id long, start int, end int, similarity double>>"


def _match_benchmark_items(
    spark: SparkSession, items: DataFrame, text_col: str, likeness: SimilarityConfig
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(ItemIndex(items.collect(), likeness))

    def search_batch(texts: pa.Array) -> list:
        return broadcast_index.value.search(texts.to_pylist())

    return make_batch_udf(spark, search_batch, _LEAKS_SCHEMA)(text_col)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    likeness: SimilarityConfig = SimilarityConfig(),
    index_bytes: int = 1 << 27,
    into: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` column with each item's best match as ``(item_id, start, end, similarity)``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Its index is broadcast to avoid
    shuffling the documents. If the index would exceed ``index_bytes``, the benchmark is sharded,
    and each shard requires one pass over the documents.

    Offsets are in code points. Ties are broken by smallest Hamming distance, then by earliest
    position. Texts and items that are null or contain no words never match, and an item shorter
    than a shingle matches wherever all its words appear consecutively. Long inputs are not
    truncated. Items are deduplicated and may have a null id; duplicate documents are preserved.
    Either DataFrame may be empty.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = BYTES_PER_ITEM + BYTES_PER_CHARACTER * F.length("text").cast("long")
    estimated_bytes = items.agg(F.sum(item_bytes)).first()[0]
    num_shards = ceil((estimated_bytes or 1) / index_bytes)
    docs = docs.withColumn(into, F.array().cast(_LEAKS_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        matches = _match_benchmark_items(
            docs.sparkSession, shard_items, text_col, likeness
        )
        docs = (materialize(docs) if shard else docs).withColumn(
            into, F.concat(into, matches)
        )
    return docs.withColumn(into, F.sort_array(into))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, leaving the rest unchanged."""
    leaks_col = temp_column_name()
    docs_with_leaks = find_leaks(
        docs, benchmark, text_col, likeness=likeness, into=leaks_col
    )
    return docs_with_leaks.where(F.size(leaks_col) == 0).drop(leaks_col)
