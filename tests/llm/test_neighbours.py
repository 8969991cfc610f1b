from collections import defaultdict

import numpy as np
import pytest

from dimtide.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from dimtide.llm.neighbours import NeighbourIndex
from dimtide.llm.queries import nearest_neighbours
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(
    rows: list, vectors: dict[int, np.ndarray], k: int
) -> float:
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    for query, neighbours in neighbours_by_query.items():
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        expected = sorted(
            vectors.keys() - {query}, key=lambda n: (-vectors[query] @ vectors[n], n)
        )
        hits += len({row.vec_id for row in neighbours} & set(expected[:k]))
    return hits / (k * len(neighbours_by_query))


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_increasing_probes_returns_supersets_up_to_all_buckets():
    lsh = CrossPolytopeLSH(10, tables=2, buckets=200, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, lsh.width))
    probed_buckets = [
        lsh.nearest_buckets(vectors, probes).tolist() for probes in (1, 7, 256)
    ]
    for single_probe, multi_probe, exhaustive in zip(*probed_buckets):
        assert (
            set(single_probe)
            < set(multi_probe)
            < set(exhaustive)
            == set(range(2 * 256))
        )


def test_recall_on_sample_table(spark, large_dir):
    rows = read_parquet_rows(large_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, large_dir).collect(), vectors, 20
        )
        >= 0.95
    )


def test_recall_with_varying_norms_duplicates_and_small_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 12)) * rng.uniform(0.2, 3, (600, 1))
    matrix[::3] = matrix[0]
    df = table(spark, enumerate(matrix.tolist()))
    result_df = NeighbourIndex(df, tables=4, block_rows=40).search(
        df.where("vec_id % 20 = 0"), 10
    )
    assert (
        validate_and_compute_recall(result_df.collect(), dict(enumerate(matrix)), 10)
        >= 0.95
    )


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    df = table(
        spark, [(n, [3.0, 1.0] if n < 300 else [0.1, n / 1000]) for n in range(400)]
    )
    result_df = NeighbourIndex(df, tables=2, block_rows=50).search(
        df.where("vec_id < 300"), 4
    )
    assert sorted(result_df.collect()) == [
        (query_id, rank, neighbour_id, 10.0)
        for query_id in range(300)
        for rank, neighbour_id in enumerate(
            [n for n in range(5) if n != query_id][:4], 1
        )
    ]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
    ]
    df = table(spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 20)])
    result_df = NeighbourIndex(df, tables=1).search(
        df.where("vec_id % 20 = 0"), 20, recall=0.1
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_tables(spark):
    df = table(spark, [])
    assert NeighbourIndex(df).search(df, 20).collect() == []
