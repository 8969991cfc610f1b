from collections import defaultdict
from random import Random

from dimtide.llm.queries import without_repeated_spans
from dimtide.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    create_docs_from_texts,
    generate_text,
    read_parquet_rows,
    words,
)


def test_matches_sequential_scan_of_three_sentence_windows(spark):
    rng = Random(0)
    sentence_pool = [generate_text(seed, 1) for seed in range(7)]
    docs = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(80)]
    seen, expected = set(), []
    for sentences in docs:
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            if (window := tuple(sentences[start : start + 3])) in seen:
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(window)
        expected.append(
            " ".join(
                sentence
                for n, sentence in enumerate(sentences)
                if n not in duplicate_indices
            )
        )
    result = remove_repeated_spans(create_docs_from_texts(spark, map(" ".join, docs)))
    assert [text.strip() for text in collect_by_doc_id(result, "text")] == expected


def test_removes_reformatted_duplicate_and_preserves_surrounding_text(spark):
    original = generate_text(1, 4, "bb")
    prefix = f"😀 {generate_text(2, 2)}\n"
    suffix = f"«{generate_text(3, 2)}»"
    duplicate = original.upper().replace(". ", "!\n\n") + " "
    result = remove_repeated_spans(
        create_docs_from_texts(spark, [original, prefix + duplicate + suffix])
    )
    assert collect_by_doc_id(result, "text") == [original, prefix + suffix]
    assert collect_by_doc_id(result, "removed") == [
        [],
        [(len(prefix), len(prefix + duplicate))],
    ]


def test_extends_short_windows_and_deduplicates_single_long_sentences(spark):
    short_sentences = "Yes. No. Maybe."
    long_sentence = " ".join(words(4, 60)) + "."
    full_text = f"{short_sentences} {generate_text(5, 3)} {short_sentences}"
    texts = [
        full_text,
        full_text,
        f"{short_sentences} {generate_text(6, 3)}",
        long_sentence,
        f"{generate_text(7, 1)} {long_sentence}",
    ]
    deduplicated = collect_by_doc_id(
        remove_repeated_spans(create_docs_from_texts(spark, texts)), "text"
    )
    assert deduplicated == [
        full_text,
        "",
        texts[2],
        long_sentence,
        f"{generate_text(7, 1)} ",
    ]


def test_removes_long_duplicate_not_aligned_to_sentence_boundaries(spark):
    passage = ". ".join(" ".join(words(size, size)) for size in (8, 21, 15, 7))
    texts = [f"One {passage} two.", f"Three {passage} four."]
    deduplicated = collect_by_doc_id(
        remove_repeated_spans(create_docs_from_texts(spark, texts)), "text"
    )
    assert deduplicated == [texts[0], "Three four."]


def test_matches_sequential_scan_of_fifty_word_windows(spark):
    rng = Random(1)
    word_pool = words(20, 1500)
    docs = [["echo", "back"] * 27]
    for doc_index in range(60):
        start = rng.randrange(1400)
        docs.append(
            [
                f"a{doc_index}",
                *word_pool[start : start + rng.randint(45, 100)],
                f"z{doc_index}",
            ]
        )
    seen, expected = set(), []
    for doc in docs:
        duplicate_indices = set()
        for start in range(len(doc) - 49):
            if (window := tuple(doc[start : start + 50])) in seen:
                duplicate_indices.update(range(start, start + 50))
            seen.add(window)
        expected.append(
            [word for n, word in enumerate(doc) if n not in duplicate_indices]
        )
    result = remove_repeated_spans(create_docs_from_texts(spark, map(" ".join, docs)))
    assert [text.split() for text in collect_by_doc_id(result, "text")] == expected


def test_handles_edge_case_rows(spark):
    text = generate_text(8, 5)
    large_text = generate_text(9, 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, f"{large_text} {text}"),
        (None, text),
    ]
    deduplicated = collect_by_doc_id(
        remove_repeated_spans(create_docs_from_rows(spark, rows)), "text"
    )
    assert deduplicated == [None, "", text, text, f"{large_text} ", ""]
    assert remove_repeated_spans(create_docs_from_rows(spark, [])).collect() == []


def test_deduplicates_passage_across_texts_with_same_key(spark):
    rows = [
        (1, f"{generate_text(seed, 1)} {generate_text(10, 3)}") for seed in (11, 12)
    ]
    deduplicated = collect_by_doc_id(
        remove_repeated_spans(create_docs_from_rows(spark, rows)), "text"
    )
    assert sorted(generate_text(10, 3) in text for text in deduplicated) == [
        False,
        True,
    ]


def test_query_returns_empty_text_for_later_duplicates(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in without_repeated_spans(spark, sample_dir).collect()
    }
    ids_by_text = defaultdict(list)
    for doc in read_parquet_rows(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert len(row.text) + row.removed_chars == len(doc["text"])
        if doc["text"].count(". ") > 5:
            ids_by_text[doc["text"]].append(doc["doc_id"])
    duplicate_texts = [
        rows_by_id[doc_id].text
        for ids in ids_by_text.values()
        for doc_id in sorted(ids)[1:]
    ]
    assert duplicate_texts and not any(duplicate_texts)
