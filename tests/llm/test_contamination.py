from collections import Counter
from random import Random

import numpy as np
import pytest

from dimtide.llm.contamination import drop_contaminated, find_leaks
from dimtide.llm.queries import benchmark_leaks
from dimtide.llm.window_search import HammingIndex, ItemIndex, SimilarityConfig
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    create_docs_from_texts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


@pytest.mark.parametrize("size", [1, 60, 800])
@pytest.mark.parametrize("radius", [0, 3, 6, 15])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, size):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(size)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 20)) for n in range(2000)
    ]
    probes = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    expected = {
        (distance, n, m)
        for n, probe in enumerate(probes)
        for m, value in enumerate(fingerprints)
        if (distance := (probe ^ value).bit_count()) <= radius
    }
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    assert index.near(np.array(probes, np.uint64)) == expected


def test_locates_exact_matches_of_any_length_at_radius_zero():
    items = [" ".join(words(size, size)) for size in [*range(5, 70), 300, 700]]
    index = ItemIndex(list(enumerate(items)), SimilarityConfig(radius=0))
    for prefix, suffix in [
        ("", ""),
        (f"😀 {generate_text(1000, 3, 'bb')} ", f"? {generate_text(1001, 2)}"),
    ]:
        matches = index.search([prefix + item + suffix for item in items])
        assert matches == [
            [(n, len(prefix), len(prefix + x), 1.0)] for n, x in enumerate(items)
        ]


def test_near_duplicates_must_meet_similarity_threshold():
    items = [words(seed, 60) for seed in range(100)]
    index = ItemIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], SimilarityConfig()
    )

    def search_with_edits(*positions: int) -> list[list[tuple]]:
        texts = [
            ["xxxxxx" if n in positions else word for n, word in enumerate(x)]
            for x in items
        ]
        return index.search(
            [
                f"{generate_text(200, 2)} {' '.join(text)} {generate_text(201, 2)}"
                for text in texts
            ]
        )

    single_edit_leaks = [leak for leaks in search_with_edits(30) for leak in leaks]
    assert len(single_edit_leaks) == 100 and {
        leak[-1] for leak in single_edit_leaks
    } == {51 / 61}
    assert not any(search_with_edits(20, 40))


def best_similarity(item: list[str], text: list[str]) -> float:
    """Brute-force the maximum weighted Jaccard similarity over all windows of the item's length."""

    def get_shingle_weights(tokens: list[str]) -> Counter:
        counts = Counter(zip(*(tokens[offset:] for offset in range(5))))
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in counts.items()}
        )

    weights = get_shingle_weights(item)
    starts = range(len(text) - len(item) + 1)
    window_weights = (
        get_shingle_weights(text[start : start + len(item)]) for start in starts
    )
    return max(
        (weights & other).total() / (weights | other).total()
        for other in window_weights
    )


def test_search_matches_brute_force_near_similarity_threshold():
    rng, items, texts = Random(0), [], []
    for seed in range(300):
        item = [word * rng.randint(1, 3) for word in words(seed, rng.randint(35, 65))]
        position = rng.randrange(len(item))
        edit = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited_item = [
            *item[:position],
            *["xxxxxx"] * edit[0],
            *item[position + edit[1] :],
        ]
        items.append(item)
        texts.append([*words(seed, 12, "cc"), *edited_item, *words(seed + 1, 12, "cc")])
    index = ItemIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], SimilarityConfig()
    )
    matches = [
        leak for leaks in index.search(list(map(" ".join, texts))) for leak in leaks
    ]
    scores = dict(enumerate(map(best_similarity, items, texts)))
    expected = {item_id: score for item_id, score in scores.items() if score >= 0.8}
    assert {leak[0]: leak[-1] for leak in matches} == expected and 100 < len(
        expected
    ) < 250


def test_clean_text_skips_hamming_lookup_with_large_benchmark(monkeypatch):
    items = [(seed, generate_text(seed, 3 + seed % 5)) for seed in range(5000)]
    index = ItemIndex(items, SimilarityConfig())
    assert [leak[0] for leak in index.search([items[4321][1]])[0]] == [4321]
    monkeypatch.setattr(
        HammingIndex, "near", lambda *_: pytest.fail("a window was looked up")
    )
    phrase = " ".join(items[7][1].split()[:8])
    assert index.search(
        [f"{generate_text(9000, 500)} {phrase} {generate_text(9001, 500)}", phrase]
    ) == [[], []]


def test_windows_respect_document_boundaries_and_cover_short_texts():
    item = words(1, 41)
    index = ItemIndex([(0, " ".join(item)), (1, "Two words")], SimilarityConfig())
    texts = [
        item[:20],
        item[20:],
        item[:38],
        ["two", "words!"],
        ["just", "two", "words"],
    ]
    matches = index.search([" ".join(text) for text in texts])
    assert [[leak[0] for leak in leaks] for leaks in matches] == [[], [], [0], [1], [1]]


def test_finds_embedded_items_shorter_than_a_shingle():
    items = [" ".join(words(size, size)) for size in range(1, 7)]
    index = ItemIndex(list(enumerate(items)), SimilarityConfig())
    prefix = f"😀 {generate_text(1000, 3, 'bb')} "
    suffix = f"? {generate_text(1001, 2, 'cc')}"
    matches = index.search([prefix + item.upper() + suffix for item in items])
    assert matches == [
        [(n, len(prefix), len(prefix + x), 1.0)] for n, x in enumerate(items)
    ]
    assert not any(index.search([prefix + item[:-1] + suffix for item in items]))
    assert not any(index.search(items[3].split(maxsplit=1)))


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 3, "bb")
    items = benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, " ?! ")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(2, 9000)} {item.upper()}"),
        *[(None, generate_text(3, 9))] * 2,
    ]
    matches = collect_by_doc_id(
        find_leaks(create_docs_from_rows(spark, rows), items), "leaks"
    )
    assert [[leak.item_id for leak in leaks] for leaks in matches] == [
        [],
        [],
        [None, 7],
        [],
        [],
    ]
    assert collect_by_doc_id(
        drop_contaminated(create_docs_from_rows(spark, rows), items), "doc_id"
    ) == [1, 2, None, None]
    assert drop_contaminated(
        create_docs_from_rows(spark, rows), benchmark(spark, [])
    ).count() == len(rows)


def test_benchmark_over_index_size_limit_is_searched_in_chunks(spark):
    items = [generate_text(seed, 3) for seed in range(12)]
    docs = create_docs_from_texts(spark, items)
    matches = collect_by_doc_id(
        find_leaks(docs, benchmark(spark, enumerate(items)), index_bytes=10**5), "leaks"
    )
    assert [[leak.item_id for leak in leaks] for leaks in matches] == [
        [n] for n in range(12)
    ]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        item["text"].casefold() for item in read_parquet_rows(sample_dir, "benchmark")
    ]
    docs = read_parquet_rows(sample_dir, "documents")
    expected = {
        doc["doc_id"]
        for doc in docs
        for item in items
        if item in doc["text"].casefold()
    }
    rows = benchmark_leaks(spark, sample_dir).collect()
    assert len(rows) == len(docs)
    assert {row.doc_id for row in rows if row.contaminated} == expected != set()
