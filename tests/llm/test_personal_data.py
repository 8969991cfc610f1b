"""All addresses, card numbers and phone numbers here are synthetic test data."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimtide.llm.identifiers import seed_spans
from dimtide.llm.personal_data import (
    BootstrapConfig,
    find_pii,
    bootstrap_patterns,
    extract_mentions,
    redact_pii,
)
from dimtide.llm.queries import personal_data_spans
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    create_docs_from_texts,
    read_parquet_rows,
    words,
)


def reference_seed_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_luhn_valid(candidate: str) -> bool:
        doubled = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(candidate)[::-1])
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 16 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 8 <= len(extract_digits(x)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.. -+(é😀\n", "b.c", "1", "25.", "256", "0000", "4111 1111"]
        )
    )
)
def test_seed_spans_match_regex_reference(parts):
    assert seed_spans("".join(parts)) == reference_seed_spans("".join(parts))


def build_two_hop_corpus() -> list[str]:
    """Build a corpus where seeds bootstrap ``ring me on``, whose matches bootstrap ``my fax``."""
    noise = iter(words(1, 200))
    lines = [f"ring me on +49 30 9018{n:02}" for n in range(90)]
    lines += [f"ring me on 030/7700{n:02}\nmy fax 030/7700{n:02}" for n in range(20)]
    return [
        "my fax 040/123456",
        "order 555000111 shipped",
        *(f"{x} {next(noise)}" for x in lines),
    ]


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    docs = create_docs_from_texts(spark, build_two_hop_corpus())
    actual = collect_by_doc_id(find_pii(docs), "personal")
    assert actual[:3] == [[("like_phone", 7, 17)], [], [("phone", 11, 24)]]
    assert actual[-1] == [("like_phone", 11, 21), ("like_phone", 29, 39)]

    first_round = bootstrap_patterns(extract_mentions(docs), BootstrapConfig(rounds=1))
    assert {row.pattern for row in first_round.patterns.collect()} == {
        "on _",
        "me on _",
        "ring me on _",
    }
    assert first_round.identifiers.count() == 20


def test_duplicate_seeds_and_generic_tokens_do_not_cause_false_positives(spark):
    texts = ["write to user_4711", *["write to a@example.org"] * 50]
    texts += [f"host is 10.0.0.{n}" for n in range(20)] + ["host is 2024-01-31"]
    texts += [f"{word} 2024-01-31" for word in words(2, 60)]
    actual = collect_by_doc_id(
        find_pii(create_docs_from_texts(spark, texts)), "personal"
    )
    assert {span.kind for spans in actual for span in spans} == {"email", "ip"}


def test_redacts_phone_number_with_many_distinct_right_contexts(spark):
    suffixes = [" ".join(words(seed, 2, "bb")) for seed in range(100)]
    texts = [f"ring me on 089/555123 {suffix}" for suffix in suffixes]
    redacted = collect_by_doc_id(
        redact_pii(create_docs_from_texts(spark, texts + build_two_hop_corpus())),
        "text",
    )
    assert redacted[:100] == [f"ring me on <PHONE> {suffix}" for suffix in suffixes]


def test_detects_phone_number_in_repeated_signature(spark):
    texts = [f"{word}\ndesk 089/555123" for word in words(3, 50)] + [
        "ring me on 089/555123"
    ]
    actual = collect_by_doc_id(
        find_pii(create_docs_from_texts(spark, texts + build_two_hop_corpus())),
        "personal",
    )
    assert [[span.kind for span in spans] for spans in actual[:51]] == [
        ["like_phone"]
    ] * 51


def test_redaction_handles_edge_case_rows(spark):
    long_runs = f"{'a' * 300_000} {'7' * 300_000} "
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 1.2.3.4@example.org, 4111 1111 1111 1111."),
        (3, "😀 1.2.3.4@example.org, 4111 1111 1111 1111."),
        (4, f"{long_runs}and a@example.org"),
        (None, "not 4111 1111 1111 1112 nor 1.2.3.256"),
    ]
    expected = [
        None,
        "",
        *["😀 <EMAIL>, <CARD>."] * 2,
        f"{long_runs}and <EMAIL>",
        rows[-1][1],
    ]
    assert (
        collect_by_doc_id(redact_pii(create_docs_from_rows(spark, rows)), "text")
        == expected
    )


def test_rejects_config_that_allows_ambiguous_pattern_kinds():
    with pytest.raises(ValueError):
        BootstrapConfig(min_confidence=0.5)


def test_query_hashes_seed_spans_of_every_document(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_parquet_rows(sample_dir, "documents"):
        spans, row = reference_seed_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row.n_card == sum(kind == "card" for kind, _, _ in spans)
