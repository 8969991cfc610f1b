import os
from collections import Counter
from math import exp, log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dimtide.llm.pieces import decode_pieces, sample_batch, sample_encodings
from dimtide.llm.queries import SENTENCEPIECE_MODEL, sampled_pieces
from dimtide.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_from_rows,
    generate_text,
    read_parquet_rows,
)

WEIGHTS = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.15,
    b"ab": 0.1,
    b" a": 0.05,
    b"ba": 0.02,
    b" ab": 0.01,
}
TOY_VOCABULARY = Vocabulary(
    [*(bytes([byte]) for byte in range(256)), *WEIGHTS],
    {piece_id: log(weight) for piece_id, weight in enumerate(WEIGHTS.values(), 256)},
    range(256),
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL}"


@pytest.fixture(scope="module")
def vocabulary(model_file) -> Vocabulary:
    return Vocabulary.load(model_file)


def sample_segmentations(
    vocabulary, texts, num_samples, alpha=1.0, first_seed=0
) -> list[list[dict]]:
    seeds = np.arange(first_seed, first_seed + len(texts), dtype=np.uint64)
    return sample_batch(vocabulary, texts, seeds, num_samples, alpha).to_pylist()


def enumerate_segmentations(text: str, alpha: float) -> dict[tuple, float]:
    def segment(remaining: bytes) -> list[tuple[tuple, float]]:
        return [((), 1.0)] * (not remaining) + [
            ((piece_id, *ids), weight**alpha * suffix_weight)
            for piece_id, (surface, weight) in enumerate(WEIGHTS.items(), 256)
            if remaining.startswith(surface)
            for ids, suffix_weight in segment(remaining[len(surface) :])
        ]

    weights = dict(segment(f" {text}".encode()))
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.parametrize("alpha", [0.0, 0.5, 1.0])
def test_returns_each_segmentation_once_when_sample_size_exceeds_population(alpha):
    expected = enumerate_segmentations("aba ab b", alpha)
    (samples,) = sample_segmentations(TOY_VOCABULARY, ["aba ab b"], 100, alpha)
    assert len(samples) == len(expected)
    assert {
        tuple(sample["ids"]): exp(sample["log_prob"]) for sample in samples
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in samples} == {0.0}


def test_distribution_matches_sampling_without_replacement():
    probabilities = enumerate_segmentations("ab aba", 1.0)
    num_rows = 20_000
    actual = sample_segmentations(TOY_VOCABULARY, ["ab aba"] * num_rows, 3)
    pair_counts = Counter(
        (tuple(row[0]["ids"]), tuple(row[1]["ids"])) for row in actual
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = num_rows * p * q / (1 - p) * (first != second)
            assert abs(
                pair_counts[first, second] - expected
            ) <= 4.5 * expected**0.5 + 2 * bool(expected)


def test_inclusion_probabilities_give_unbiased_estimates():
    mean_length = sum(
        p * len(ids) for ids, p in enumerate_segmentations("ab aba", 0.5).items()
    )
    estimates = [
        sum(
            exp(sample["log_prob"] - sample["log_inclusion"]) * len(sample["ids"])
            for sample in row
        )
        for row in sample_segmentations(TOY_VOCABULARY, ["ab aba"] * 8000, 4, 0.5)
    ]
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.025)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁the\n\r<s>梦😀"), min_size=1, max_size=4))
def test_encodings_round_trip_and_are_batch_independent(vocabulary, texts):
    actual = sample_segmentations(vocabulary, texts, 3)
    assert all(sample["round_trip"] for row in actual for sample in row)
    assert (
        sample_segmentations(vocabulary, texts[-1:], 3, first_seed=len(texts) - 1)
        == actual[-1:]
    )


def test_handles_edge_case_rows(spark, vocabulary):
    text = generate_text(1, 5)
    large_text = f"{generate_text(2, 5000, 'bb')} {'a' * 5000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "7"),
        (4, large_text),
        (5, text),
        (None, text),
        (None, text),
    ]
    actual = collect_by_doc_id(
        sample_encodings(create_docs_from_rows(spark, rows), vocabulary), "encodings"
    )
    assert [len({tuple(sample.ids) for sample in row}) for row in actual] == [
        0,
        1,
        1,
        3,
        3,
        3,
        3,
    ]
    assert actual[1] == [([], 0.0, 0.0, True)]
    assert actual[4] != actual[5] == actual[6]
    assert all(sample.round_trip for row in actual for sample in row)


def test_decoding_handles_edge_case_ids(spark, vocabulary, model_file):
    ids = SentencePieceProcessor(model_file=model_file).encode("  Héllo 😀\n")
    rows = [
        ([1, *ids, 2],),
        (None,),
        ([],),
        ([None, 10**6],),
        ([int(vocabulary.byte_ids[255])],),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert [row.text for row in decoded.collect()] == [
        "  Héllo 😀\n",
        None,
        "",
        "⁇  ⁇ ",
        "�",
    ]


def test_sentencepiece_decodes_every_query_sample(spark, sample_dir, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    for row in sampled_pieces(spark, sample_dir).toArrow().to_pylist():
        text = texts.pop(row["doc_id"])
        assert row["round_trip"] and all(
            model.decode(x["ids"]) == text for x in row["encodings"]
        )
    assert not texts
