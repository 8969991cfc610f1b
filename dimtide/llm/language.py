"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

Each text is parsed into the longest phrases found in a language's sample. Encoding a phrase costs
more bits in a longer sample, and the language with the lowest total cost is predicted.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtide.llm.columns import temp_column_name
from dimtide.llm.cross_parsing import CrossParser
from dimtide.llm.tasks import make_batch_udf
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang string, score double, bits_per_byte double>"
_BITS_PER_LENGTH = 8
_BASELINE_PHRASE_BYTES = 2
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, remove ASCII digits and punctuation, and collapse whitespace."""
    normalized = (
        f" {text} ".lower().encode().translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
    )
    return (
        b" ".join([b"", *normalized.split(), b""])
        if b"  " in normalized
        else normalized
    )


class LanguageModel:
    """A language classifier backed by a suffix automaton of each language's sample text."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        normalized = [_normalize_text(samples[language]) for language in self.languages]
        self._parser = CrossParser(normalized)
        self._bits_per_phrase = (
            np.log2([len(sample) for sample in normalized]) + _BITS_PER_LENGTH
        )

    def guess(self, texts: list[str | None]) -> list[tuple[str, float, float | None]]:
        """Return the lowest-cost language for each text, with its probability and bits per byte."""
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return predictions
        normalized = [_normalize_text(texts[text_idx]) for text_idx in valid_indices]
        bits = self._parser.phrases(normalized) * self._bits_per_phrase
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        # Softmax: each extra phrase relative to the best language divides the likelihood by e.
        normalizer = np.exp(
            (min_bits[:, None] - bits) / self._bits_per_phrase.mean()
        ).sum(axis=1)
        # Phrases beyond the random-match baseline suggest an unknown language and get the same penalty.
        lengths = np.array([len(text) for text in normalized])
        excess_phrases = (
            min_bits / self._bits_per_phrase[best_idx]
            - lengths / _BASELINE_PHRASE_BYTES
        )
        scores = np.exp(-excess_phrases.clip(min=0)) / normalizer
        for row, text_idx in enumerate(valid_indices):
            predictions[text_idx] = (
                self.languages[best_idx[row]],
                scores[row],
                min_bits[row] / lengths[row],
            )
        return predictions


def train_language_model(
    labelled_docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    *,
    sample_texts: int = 640,
    sample_chars: int = 400,
) -> LanguageModel:
    """Train on at most ``sample_texts`` texts, using up to ``sample_chars`` characters of each.

    Each language gets an equal quota, filled by its distinct texts with the lowest hashes, so row
    order and duplicates do not affect the result. Rows with no label or no letters are skipped; if
    all rows are skipped, the model has no languages.
    """
    valid_docs = labelled_docs.select(
        F.col(label_col).alias("lang"), F.col(text_col).alias("text")
    )
    valid_docs = valid_docs.where((F.col("lang") != UNDETERMINED) & _has_letter("text"))
    valid_docs = valid_docs.withColumn("hash", F.xxhash64("text"))
    hashes = materialize(valid_docs.select("lang", "hash").distinct())
    language_counts = materialize(hashes.groupBy("lang").count())
    quota = sample_texts // max(language_counts.count(), 1)
    if not quota:
        raise ValueError("there are more languages than sample_texts")

    # Hashes are uniform, so this prefilter leaves about twice the quota to rank, even for the
    # largest language.
    is_candidate = (F.col("hash") / 2.0**64 + 0.5) * F.col("count") <= 2 * quota + 40
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked = (
        lookup(hashes, language_counts, ["lang"])
        .where(is_candidate)
        .withColumn("rank", rank)
    )
    sampled_hashes = F.broadcast(ranked.where(F.col("rank") <= quota))
    excerpt_start = (
        F.greatest((F.length("text") - sample_chars) / 2, F.lit(0)).cast("int") + 1
    )
    excerpt = F.struct(
        "hash", F.substring("text", excerpt_start, sample_chars).alias("text")
    )
    concatenated = F.array_join(F.sort_array(F.collect_set(excerpt)).text, " ")
    samples = (
        valid_docs.join(sampled_hashes, ["lang", "hash"], "semi")
        .groupBy("lang")
        .agg(concatenated)
    )
    return LanguageModel(dict(samples.collect()))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    into: str = "language",
) -> DataFrame:
    """Add a ``language`` struct: the predicted ``lang``, ``score`` (0 to 1) and ``bits_per_byte``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. A text that matches no sample better than chance, such as one in an unseen
    script, gets the nearest language with a score near 0. Long texts are not truncated, and ties
    are broken alphabetically. Rows are scored independently, so duplicates are preserved and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        return broadcast_model.value.guess(texts.to_pylist())

    return docs.withColumn(
        into,
        make_batch_udf(spark, predict_batch, _PREDICTION_SCHEMA, size=1 << 23)(
            text_col
        ),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`identify_language` score is at least ``min_score``.

    Texts that are null or contain no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter(text_col))
    prediction_col = temp_column_name()
    is_confident = (F.col(prediction_col).lang != UNDETERMINED) & (
        F.col(prediction_col).score >= min_score
    )
    return (
        identify_language(docs, model, text_col, into=prediction_col)
        .where(is_confident)
        .drop(prediction_col)
    )
