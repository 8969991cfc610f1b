from random import Random
from string import ascii_lowercase
from zlib import crc32

import pytest

from dimtide.llm.cross_parsing import CrossParser
from dimtide.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from dimtide.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_docs_from_rows,
    create_docs_from_texts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

MODEL = LanguageModel(
    {language: generate_text(0, 100, language) for language in SYLLABLES}
)


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("texts", [3, 200])
def test_cross_parser_phrase_counts_match_substring_search(texts):
    rng = Random(texts)
    samples = [bytes(rng.choices(b"abc", k=size)) for size in (1, 30, 500)] + [
        b"a" * 40
    ]
    batch = [
        bytes(rng.choices(b"aaabbcd", k=rng.randint(0, 120))) for _ in range(texts)
    ]
    expected = [
        [reference_phrase_count(text, sample) for sample in samples] for text in batch
    ]
    assert CrossParser(samples).phrases(batch).tolist() == expected


def test_training_sample_size_does_not_bias_predictions():
    model = LanguageModel(
        {"aa": generate_text(0, 1000), "bb": generate_text(0, 3, "bb"), "tiny": "k"}
    )
    predictions = model.guess([generate_text(1, 2), generate_text(1, 2, "bb")])
    assert [language for language, _, _ in predictions] == ["aa", "bb"]


def test_ties_break_alphabetically_with_equal_probability():
    assert LanguageModel({"y": "same", "x": "same"}).guess(["same"])[0][:2] == (
        "x",
        0.5,
    )


def test_long_texts_in_unknown_languages_score_low():
    model = LanguageModel(
        {"aa": generate_text(0, 1000), "bb": generate_text(0, 50, "bb")}
    )
    noise = "".join(Random(0).choices(f"{ascii_lowercase}  ", k=3000))
    predictions = model.guess(
        [generate_text(1, 50, "cc"), "日本語" * 500, noise, generate_text(1, 50, "bb")]
    )
    assert [round(score, 3) for _, score, _ in predictions] == [0, 0, 0, 1]


def test_handles_edge_case_rows(spark):
    mixed_language_text = f"{generate_text(1, 500)} {generate_text(2, 5000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (4, mixed_language_text),
        (5, "日本語"),
    ]
    docs = create_docs_from_rows(
        spark, rows + [(None, generate_text(3, 1, "bb").upper())] * 2
    )
    predictions = collect_by_doc_id(identify_language(docs, MODEL), "language")
    assert predictions[:3] == [("und", 0.0, None)] * 3
    assert [predictions[n].lang for n in (3, 5, 6)] == ["cc", "bb", "bb"]
    assert collect_by_doc_id(filter_by_language_score(docs, MODEL), "doc_id") == [
        4,
        None,
        None,
    ]


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_unlabelled_rows(
    spark,
):
    rows = [
        (generate_text(seed, 3, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    noise = [rows[0]] * 50 + [(generate_text(99, 3), None), (None, "dd"), ("123", "ee")]
    models = [
        train_language_model(
            with_conflicting_columns(
                spark.createDataFrame(training_rows, "text string, lang string")
            ),
            sample_texts=15,
        )
        for training_rows in (rows, noise + rows[::-1])
    ]
    predictions = [model.guess([text for text, _ in rows]) for model in models]
    assert predictions[0] == predictions[1]
    assert sum(bits < 0.5 for _, _, bits in predictions[0]) == 15


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = create_docs_from_texts(spark, ["word", "42"])
    model = train_language_model(
        docs.selectExpr("text", "cast(null as string) as lang")
    )
    assert {
        prediction.lang
        for prediction in collect_by_doc_id(identify_language(docs, model), "language")
    } == {"und"}
    assert collect_by_doc_id(filter_by_language_score(docs, model), "text") == ["word"]


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    rows = predicted_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
