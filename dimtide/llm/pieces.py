"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.llm.arrays import mix64, sizes_to_offsets
from dimtide.llm.gumbel_search import GumbelSearch
from dimtide.llm.lattice import Lattice
from dimtide.llm.tasks import make_batch_udf
from dimtide.llm.vocabulary import Vocabulary

_ENCODINGS_SCHEMA = """array<struct<
    ids array<int>, log_prob double, log_inclusion double, round_trip boolean
>>"""
# Repeated words share their part of the lattice, so larger batches cost less per byte.
_LATTICE_BYTES = 1 << 20


def sample_batch(
    vocabulary: Vocabulary,
    texts: list[str | None],
    seeds: np.ndarray,
    samples: int,
    alpha: float,
) -> pa.Array:
    """Sample encodings for a batch of texts, given an unsigned 64-bit seed for each."""
    lattice = Lattice(
        vocabulary, [f" {text}".encode() if text else b"" for text in texts], alpha
    )
    draws = [
        lattice.draw(mix64(mix64(seeds) + sample_idx)) for sample_idx in range(samples)
    ]
    samples_by_text = [
        [] if text is None else GumbelSearch(lattice, text_idx, seed).sample(draws)
        for text_idx, (text, seed) in enumerate(zip(texts, seeds.tolist()))
    ]
    segmentations = [seg for text_samples in samples_by_text for seg in text_samples]
    ids = np.concatenate([np.empty(0, np.int32), *(seg.ids for seg in segmentations)])
    ids = pa.ListArray.from_arrays(
        sizes_to_offsets([len(seg.ids) for seg in segmentations]), ids
    )
    source_texts = (
        text for text, text_samples in zip(texts, samples_by_text) for _ in text_samples
    )
    round_trips = [
        decoded == text for decoded, text in zip(vocabulary.decode(ids), source_texts)
    ]
    fields = {
        "ids": ids,
        "log_prob": pa.array([seg.log_prob for seg in segmentations], pa.float64()),
        "log_inclusion": pa.array(
            [seg.log_inclusion for seg in segmentations], pa.float64()
        ),
        "round_trip": pa.array(round_trips, pa.bool_()),
    }
    encodings = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, samples_by_text))), encodings
    )


def sample_encodings(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    *,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``encodings``: distinct segmentations of the full text, sampled without replacement.

    Each encoding has ``ids``, ``log_prob`` and ``log_inclusion``, its log inclusion probability.
    Weighting by probability divided by inclusion probability gives unbiased estimates.
    ``round_trip`` is true if decoding the ids reproduces the text. ``alpha`` ranges from 0, where
    all segmentations are equally likely, to 1, where the piece weights apply in full.

    The result depends only on the row's key, its text and ``seed``, so task retries and duplicate
    rows give the same output. Null keys are treated like any other key. A null text has no
    encodings, an empty text has one with no ids, and a short text may have fewer than ``samples``.
    Empty input returns an empty DataFrame.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError("samples must be positive and alpha between 0 and 1")
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        unsigned_seeds = seeds.to_numpy().view(np.uint64)
        return sample_batch(
            broadcast_vocab.value, texts.to_pylist(), unsigned_seeds, samples, alpha
        )

    encode_udf = make_batch_udf(spark, encode, _ENCODINGS_SCHEMA, _LATTICE_BYTES)
    return docs.withColumn("encodings", encode_udf(text, F.xxhash64(F.lit(seed), key)))


def decode_pieces(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Decode each list of piece ids into a ``text`` column. A null list decodes to null.

    Control ids are skipped, null and out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    decode_udf = make_batch_udf(
        spark, lambda id_lists: broadcast_vocab.value.decode(id_lists), "string"
    )
    return df.withColumn("text", decode_udf(ids))
