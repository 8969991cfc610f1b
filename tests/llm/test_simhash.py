import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dimtide.llm.hamming_trie import build_fingerprint_edges
from dimtide.llm.queries import near_duplicate_groups
from dimtide.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    generate_text,
    read_parquet_rows,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_near_pairs(
    ids: list[int], fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    index_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return [(ids[i], ids[j]) for i, j in index_pairs]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "ÄB Cd",
        "a\xa0b\x1cc d\x0be\x0cf",
        "x y z " * 9,
        generate_text(0, 30, "bb"),
    ],
)
def test_simhash_matches_reference(text):
    assert simhash(3, text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("distance", "node_size"), [(2, 1 << 15), (3, 150)])
def test_trie_components_match_all_pairs_comparison(spark, distance, node_size):
    rng = Random(distance)
    values = {0, 1, 2**63, 2**64 - 1, 2**63 - 1}
    for cluster in range(40):
        value = rng.getrandbits(64)
        # One cluster differs only in its lower bits, so its branch must be split further.
        for _ in range(12 if cluster else 400):
            for bit in rng.sample(range(64 if cluster else 56), rng.randint(1, 4)):
                value ^= 1 << bit
            values |= {value, value ^ 1 << 63 if rng.random() < 0.05 else value}
    fingerprints = np.array(sorted(values), np.uint64)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long").coalesce(2)
    edges = build_fingerprint_edges(fingerprints_df, distance, node_size).collect()
    expected = reference_connected_components(
        signed, reference_near_pairs(signed, fingerprints, distance)
    )
    assert reference_connected_components(signed, edges) == expected


def build_edge_case_rows() -> list[tuple]:
    large_text = generate_text(1, 10_000)
    text = generate_text(2, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, large_text),
        (4, f"{large_text} more"),
        (5, text),
        (5, text),
    ]
    return rows + [
        (5, generate_text(3, 5)),
        (5, " "),
        (None, text.upper()),
        *[(None, generate_text(4, 5))] * 2,
    ]


def test_grouping_handles_edge_case_rows(spark):
    actual = group_near_duplicates(
        create_docs_from_rows(spark, build_edge_case_rows())
    ).select("doc_id", "component_id")
    expected = [(1, 1), (2, 1), (3, 3), (4, 3), (5, 1), (5, 5), (5, 5), (5, 5)]
    expected += [(None, 5), (None, None), (None, None)]
    assert sorted(map(tuple, actual.collect()), key=str) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    assert collect_by_doc_id(
        drop_near_duplicates(create_docs_from_rows(spark, build_edge_case_rows())),
        "doc_id",
    ) == [1, 3, 5, 5, None]


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    roots = reference_connected_components(
        ids, reference_near_pairs(ids, np.array(fingerprints, np.uint64), 2)
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
