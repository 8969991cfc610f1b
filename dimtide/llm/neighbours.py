"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is assigned to one bucket per hash table. A query probes its most likely buckets, and
all vectors in them are scored exactly. The probe count is tuned against brute force on a sample.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.llm.cross_polytope import CrossPolytopeLSH
from dimtide.llm.tasks import make_batch_udf
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize

_SCORE_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_MULTIPLIER = 1.2


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``(id, vector)`` for finite, non-zero vectors with a non-null id, deduplicated by id."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col(key).isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    valid_df = (
        df.where(is_valid).select(F.col(key).cast("long"), vector).toDF("id", "vector")
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = -np.partition(-scores, k - 1, axis=1)[:, k - 1, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _score_top_k(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k + 1`` candidates, minus any self-match. Ties go to the smaller id."""
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    # Unlike a BLAS product, this sums each pair in the same order, so equal vectors tie exactly.
    scores = np.einsum(
        "qd,rd->qr",
        *(_to_matrix(table["vector"], width) for table in (queries, candidates)),
    )
    query_idx, candidate_idx = np.nonzero(
        _top_k_mask(scores, k + 1) & (candidate_ids != query_ids[:, None])
    )
    columns = (
        query_ids[query_idx],
        candidate_ids[candidate_idx],
        scores[query_idx, candidate_idx],
    )
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Spark applies the limit per task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()


def _contenders(df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in the top ``k`` of any query.

    Identical vectors always tie, so only the ``k`` smallest ids are kept, plus one in case the
    query is among them. This keeps the cost of a duplicate group linear in its size. Spark applies
    the rank limit within each task, before the shuffle.
    """
    hashed = df.withColumn("hash", F.xxhash64("vector"))
    frequent_hashes = materialize(
        hashed.groupBy("hash").count().where(F.col("count") > k + 1)
    )
    if frequent_hashes.isEmpty():
        return df
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    duplicates = lookup(hashed, frequent_hashes, ["hash"], "semi").withColumn(
        "place", row_number
    )
    top_duplicates = materialize(
        duplicates.where(F.col("place") <= k + 1).select(df.columns)
    )
    return (
        lookup(hashed, frequent_hashes, ["hash"], "anti")
        .select(df.columns)
        .union(top_duplicates)
    )


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select("id", "vector", F.explode("buckets").alias("bucket"))


def _salt_skewed_buckets(
    df: DataFrame, skewed_buckets: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Salt each row by id and replicate it across all salt values of the other side of its bucket."""
    salt_counts = {
        name: F.coalesce(name, F.lit(1)) for name in (salt_col, other_salt_col)
    }
    return lookup(df, skewed_buckets, ["bucket"]).select(
        "id",
        "vector",
        "bucket",
        F.pmod(F.xxhash64("id"), salt_counts[salt_col]).alias(salt_col),
        F.explode(F.sequence(F.lit(0), salt_counts[other_salt_col] - 1)).alias(
            other_salt_col
        ),
    )


class NeighbourIndex:
    """An LSH index over a DataFrame of vectors. The bucket count scales with the number of vectors.

    Rows are ignored if their id is null, or their vector is null, zero or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded. A task compares about ``block_rows`` queries with as many rows at a time,
    regardless of how many duplicates share a bucket.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        *,
        tables: int = 8,
        block_rows: int = 1024,
        seed: int = 0,
    ):
        self._columns = (key, vector)
        self._block_rows = block_rows
        self._rows = _select_valid_vectors(df, key, vector)
        num_vectors, dimensions = self._rows.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        self._hashes = CrossPolytopeLSH(
            dimensions or 1, tables, 2 * max(num_vectors, 1) / block_rows, seed
        )
        self._filed = self._with_buckets(self._rows, 1)

    def _with_buckets(self, df: DataFrame, num_probes: int) -> DataFrame:
        lsh = self._hashes

        def find_buckets(vectors: pa.Array) -> pa.Array:
            buckets = lsh.nearest_buckets(_to_matrix(vectors, lsh.width), num_probes)
            return pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets.shape[1])

        buckets_udf = make_batch_udf(
            df.sparkSession, find_buckets, "array<long>", ceil((1 << 16) / num_probes)
        )
        return materialize(df.withColumn("buckets", buckets_udf("vector")))

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact top ``k`` by brute force, for the small query sample used in tuning."""
        width = self._hashes.width
        block_size = 8 * self._block_rows

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    candidates = pa.table(batch.slice(start, block_size))
                    yield from _score_top_k(queries, candidates, width, k).to_batches()

        return _rank_top_k(self._rows.mapInArrow(score_batches, _SCORE_SCHEMA), k)

    def _tune(self, queries: DataFrame, k: int, recall: float, sample_size: int) -> int:
        """Return the lowest probe count tried at which a sample of the queries reaches ``recall``."""
        sample = (
            queries.orderBy(F.xxhash64("id")).limit(sample_size).toArrow().sort_by("id")
        )
        ground_truth = self._exact(sample, k).select(
            "query_id", F.col("vec_id").alias("id")
        )
        neighbours = (
            self._filed.join(F.broadcast(ground_truth), "id")
            .select("query_id", "buckets")
            .collect()
        )
        vectors = _to_matrix(sample["vector"], self._hashes.width)
        num_probes = 1
        while neighbours and num_probes < self._hashes.buckets:
            buckets = self._hashes.nearest_buckets(vectors, num_probes).tolist()
            probed_buckets = dict(zip(sample["id"].to_pylist(), map(set, buckets)))
            hits = sum(
                not probed_buckets[query_id].isdisjoint(bucket_ids)
                for query_id, bucket_ids in neighbours
            )
            if hits >= recall * len(neighbours):
                break
            num_probes = ceil(num_probes * _PROBE_MULTIPLIER)
        return num_probes

    def _probe(
        self, queries: DataFrame, candidates: DataFrame, k: int, num_probes: int
    ) -> DataFrame:
        width = self._hashes.width
        query_buckets = _explode_buckets(self._with_buckets(queries, num_probes))

        def count_blocks(condition: Column) -> Column:
            return F.ceil(F.count_if(condition) / self._block_rows)

        candidate_buckets = candidates.select("bucket", F.lit(False).alias("asks"))
        block_counts = (
            candidate_buckets.union(query_buckets.select("bucket", F.lit(True)))
            .groupBy("bucket")
            .agg(
                count_blocks(F.col("asks")).alias("query_block"),
                count_blocks(~F.col("asks")).alias("row_block"),
            )
        )
        skewed = materialize(
            block_counts.where(F.col("query_block") * F.col("row_block") > 1)
        )
        group_keys = "bucket", "query_block", "row_block"
        query_groups = _salt_skewed_buckets(
            query_buckets, skewed, "query_block", "row_block"
        ).groupBy(*group_keys)
        candidate_groups = _salt_skewed_buckets(
            candidates, skewed, "row_block", "query_block"
        ).groupBy(*group_keys)
        scores = query_groups.cogroup(candidate_groups).applyInArrow(
            lambda query_block, row_block: _score_top_k(
                query_block, row_block, width, k
            ),
            _SCORE_SCHEMA,
        )
        return _rank_top_k(scores, k)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        sample_size: int = 256,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` neighbours.

        ``queries`` has the same two columns as the index and is filtered in the same way. A query
        never matches the row with its own id. ``score`` is the inner product in double precision,
        and ties go to the smaller id. The probe count is tuned until ``sample_size`` queries reach
        ``recall``. Queries with too few matches are retried with more probes, so they return all
        rows if there are fewer than ``k``. Both the index and ``queries`` may be empty.
        """
        pending = _select_valid_vectors(queries, *self._columns)
        results = []
        num_probes = self._tune(pending, k, recall, sample_size)
        candidates = _explode_buckets(_contenders(self._filed, k))
        while True:
            matches = materialize(self._probe(pending, candidates, k, num_probes))
            completed_ids = matches.where(F.col("rank") == k).select("query_id")
            pending = materialize(
                lookup(pending, completed_ids.toDF("id"), ["id"], "anti")
            )
            if num_probes >= self._hashes.buckets or pending.isEmpty():
                return reduce(DataFrame.union, results, matches)
            results.append(lookup(matches, completed_ids, ["query_id"], "semi"))
            num_probes *= 4
