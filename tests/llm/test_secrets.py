"""All keys and passwords here are synthetic test data."""

import re
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from dimtide.llm.queries import secret_spans
from dimtide.llm.secrets import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    SECRET_PATTERNS,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    create_docs_from_texts,
    read_parquet_rows,
)

RANDOM_KEY = "q8Zr2LwX5nT0bVy7HcK3mDf9GsJ1uPa4"


def reference_secret_spans(text: str) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ia)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *x.span())
        for x in re.finditer(assignment_pattern, text)
        if len(x[2]) >= 6
    ]
    spans += [
        ("access", *x.span())
        for x in re.finditer("AKIA[A-Z0-9]+", text)
        if len(x[0]) >= 20
    ]
    spans += [
        ("hex", *x.span()) for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regex_reference(spark):
    rng = Random(0)
    parts = [
        "token",
        "API_key",
        "paſſword",
        *'==: "😀\n',
        "AKIA",
        "ABCDEFG1",
        "0123456789ab",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts.append("token=token = abcdefg")
    for text, spans in zip(
        texts,
        collect_by_doc_id(
            find_secrets(create_docs_from_texts(spark, texts)), "secrets"
        ),
    ):
        assert [
            span[:3] for span in spans if span.kind in SECRET_PATTERNS
        ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    "of", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_max_window_entropy_matches_brute_force(spark, of):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / of.window * log2(n / of.window) for n in Counter(window).values()
        )

    rng = Random(1)
    texts = [
        "".join(rng.choices(of.alphabet[: rng.randint(1, 66)], k=rng.randint(20, 90)))
        for _ in range(100)
    ]
    scored = create_docs_from_texts(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), of)
    )
    for text, max_entropy in zip(texts, collect_by_doc_id(scored, "peak")):
        windows = (text[n : n + of.window] for n in range(len(text) - of.window + 1))
        assert max_entropy == pytest.approx(
            max(map(compute_entropy, windows), default=None), abs=1e-5
        )


def test_detects_key_with_low_entropy_padding(spark):
    (spans,) = collect_by_doc_id(
        find_secrets(create_docs_from_texts(spark, [f"é {'A' * 200}{RANDOM_KEY} x"])),
        "secrets",
    )
    assert [span[:3] for span in spans] == [("entropy_base64", 2, 234)]


def test_allowlist_suppresses_only_entropy_findings(spark):
    texts = [
        f"sha512-{RANDOM_KEY}",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"token={RANDOM_KEY}",
    ]

    def detect_kinds(**options) -> list[list[str]]:
        spans_by_doc = collect_by_doc_id(
            find_secrets(create_docs_from_texts(spark, texts), **options), "secrets"
        )
        return [[span.kind for span in spans] for spans in spans_by_doc]

    assert detect_kinds(allowed=()) == [["entropy_base64"]] * 2 + [
        ["assign", "entropy_base64"]
    ]
    assert detect_kinds(allowed=(*ALLOWLIST_PATTERNS, RANDOM_KEY)) == [
        [],
        [],
        ["assign"],
    ]


def test_allowlist_suppresses_only_matched_substring(spark):
    short_key = f"xje{RANDOM_KEY[:21]}"
    expected = {
        f"é host.com/api/webhooks/123/{RANDOM_KEY} x": [f"/123/{RANDOM_KEY}"],
        f"host.com/api/webhooks/{short_key}": [f"/{short_key}"],
        f"{RANDOM_KEY}Example{RANDOM_KEY[::-1]}changeme": [
            RANDOM_KEY,
            RANDOM_KEY[::-1],
        ],
        "host.com/2024/the-quick-brown-fox-jumps-over-lazy-dogs-with-vigour": [],
        "3f2b8c1e-9d47-4a06-b5e3-7c10d9a4f862": [],
        f"{'abc-' * 20_000}{RANDOM_KEY}": [f"-{RANDOM_KEY}"],
    }
    for text, spans in zip(
        expected,
        collect_by_doc_id(
            find_secrets(create_docs_from_texts(spark, expected)), "secrets"
        ),
    ):
        assert [text[span.start : span.end] for span in spans] == expected[text]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "secret: abcdef " * 20_000),
        *[(None, "passwd=123456")] * 2,
    ]
    actual = collect_by_doc_id(
        find_secrets(create_docs_from_rows(spark, rows)), "secrets"
    )
    assert list(map(len, actual)) == [0, 0, 20_000, 1, 1]
    assert actual[2][-1] == ("assign", 299_985, 299_999, None)
    assert find_secrets(create_docs_from_rows(spark, [])).collect() == []


def test_query_hashes_spans_of_every_document_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    result = secret_spans(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    hashes_by_id = {row.doc_id: row.base_sha256 for row in result.collect()}
    for doc in read_parquet_rows(sample_dir, "documents"):
        serialized = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(doc["text"])
        )
        assert hashes_by_id[doc["doc_id"]] == sha256(serialized.encode()).hexdigest()
