"""Deduplicate passages across a corpus by hashing sliding windows of sentences.

Long passages that start or end mid-sentence are found with sliding windows of words. To avoid one
row per word, adjacent windows share an anchor: their n-gram with the minimum hash (winnowing,
Schleimer et al., SIGMOD 2003). Equal windows have equal anchors, so windows are compared only where
an anchor repeats in text that the sentence pass did not remove. This does not affect the result.
"""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.llm.arrays import expand_ranges, hash_ranges
from dimtide.llm.columns import null_safe_lookup_join, temp_column_name
from dimtide.llm.tasks import make_batch_udf, make_row_udf
from dimtide.llm.words import TokenizedTexts, code_points
from dimtide.plans.joins import lookup, semi_join
from dimtide.plans.scratch import materialize, scratch_path, scratch_scope

# A terminator ends a sentence only before whitespace or closing punctuation; a hard break always does.
_SENTENCE_TERMINATORS = code_points(".!?…")
_TRAILING_CHARS = code_points(" \t\r\xa0\"')]”’»")
_HARD_BREAKS = code_points("\n。！？")
_OPENING_PUNCTUATION = code_points("\"'([“‘«¿¡")

_SECONDARY_HASH_BASE = 0xD6E8FEB86659FD93
_POSITION_MASK = (1 << 32) - 1
_DOC_KEY_COLUMNS = ("id", "text_hash")
_SPANS_SCHEMA = "array<struct<hash long, check int, start int, end int>>"
_RANGES_SCHEMA = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class SpanConfig:
    """Size thresholds for the spans that are compared.

    Every window of ``sentences`` sentences is a span. Spans shorter than ``min_words`` would repeat
    by chance, so they are extended to that length, once forwards and once backwards. Fewer
    sentences also form a span if they contain at least ``long_words`` words, as does any window of
    ``passage_words`` consecutive words.
    """

    sentences: int = 3
    min_words: int = 10
    long_words: int = 40
    passage_words: int = 50


def _find_sentence_boundaries(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    terminators = np.flatnonzero(
        np.isin(words.codes, _SENTENCE_TERMINATORS, kind="sort")
    )
    terminators = terminators[np.isin(words.codes[terminators + 1], _TRAILING_CHARS)]
    hard_breaks = np.flatnonzero(np.isin(words.codes, _HARD_BREAKS, kind="sort"))
    return np.unique(
        np.searchsorted(words.starts, np.concatenate(([0], terminators, hard_breaks)))
    )


def _find_sentence_ranges(
    boundaries: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end sentence indices of each span, in sorted order."""
    indices = np.arange(len(boundaries))
    min_ends = np.searchsorted(boundaries, boundaries + rule.min_words)
    max_starts = np.searchsorted(boundaries, boundaries - rule.min_words, "right") - 1
    long_ends = np.searchsorted(boundaries, boundaries + rule.long_words)
    is_long = long_ends < indices + rule.sentences
    forward_ends = np.maximum(indices + rule.sentences, min_ends)
    backward_starts = np.minimum(indices - rule.sentences, max_starts)
    starts = np.concatenate((indices, backward_starts, indices[is_long]))
    ends = np.concatenate((forward_ends, indices, long_ends[is_long]))
    in_bounds = (starts >= 0) & (ends < len(boundaries))
    packed_ranges = np.sort(starts[in_bounds] * len(boundaries) + ends[in_bounds])
    return np.divmod(
        packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], len(boundaries)
    )


def _windows(words: TokenizedTexts, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices of each window's start and its anchor's range. Windows never cross texts."""
    window_counts = np.maximum(np.diff(words.firsts) - window_size + 1, 0)
    anchor_size = window_size // 3 + 1
    starts = expand_ranges(words.firsts[:-1], window_counts)
    ends = np.arange(anchor_size, len(words.starts) + 1)
    ngram_hashes = hash_ranges(words.hashes, ends - anchor_size, ends).view(np.int64)
    rolling_min = (ngram_hashes & ~_POSITION_MASK) | ends
    covered = 1
    num_ngrams = window_size - anchor_size + 1
    while step := min(covered, num_ngrams - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    ends = rolling_min[starts] & _POSITION_MASK
    return starts, np.stack((ends - anchor_size, ends))


def _listed(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    ranges_to_hash: ArrayLike,
) -> pa.Array:
    """Build each text's spans, with hashes of ``ranges_to_hash`` and offsets up to the next word."""
    text_idx = np.searchsorted(words.firsts, starts, "right") - 1
    has_opening_punct = np.isin(
        words.codes[words.starts - 1], _OPENING_PUNCTUATION, kind="sort"
    )
    word_offsets = np.append(words.starts - has_opening_punct, len(words.codes))
    text_starts = words.origins[text_idx]
    text_ends = words.origins[text_idx + 1] - 1
    fields = {
        "hash": hash_ranges(words.hashes, *ranges_to_hash).view(np.int64),
        "check": hash_ranges(
            words.hashes, *ranges_to_hash, _SECONDARY_HASH_BASE
        ).astype(np.int32),
        "start": word_offsets[starts] - text_starts,
        "end": np.minimum(word_offsets[ends], text_ends) - text_starts,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(words.firsts))), spans
    )


def _hash_spans(rule: SpanConfig, texts: pa.Array) -> pa.Array:
    """Hash the sentence spans of each text."""
    words = TokenizedTexts(texts.to_pylist())
    boundaries = _find_sentence_boundaries(words)
    starts, ends = (
        boundaries[indices] for indices in _find_sentence_ranges(boundaries, rule)
    )
    within_text = ends <= words.firsts[np.searchsorted(words.firsts, starts, "right")]
    spans = starts[within_text], ends[within_text]
    return _listed(words, *spans, spans)


def _hash_anchors(rule: SpanConfig, texts: pa.Array) -> pa.Array:
    """Return each anchor's hash and the text range covered by its windows."""
    words = TokenizedTexts(texts.to_pylist())
    starts, anchors = _windows(words, rule.passage_words)
    is_first = np.diff(anchors[0], prepend=-1) != 0
    is_last = np.diff(anchors[0], append=-1) != 0
    return _listed(
        words,
        starts[is_first],
        starts[is_last] + rule.passage_words,
        anchors[:, is_first],
    )


def _hash_windows(rule: SpanConfig, texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Hash the windows whose anchor hash is in ``wanted``."""
    words = TokenizedTexts(texts.to_pylist())
    starts, anchors = _windows(words, rule.passage_words)
    starts = starts[
        np.isin(hash_ranges(words.hashes, *anchors).view(np.int64), wanted.flatten())
    ]
    spans = starts, starts + rule.passage_words
    return _listed(words, *spans, spans)


def _build_span_table(
    texts: DataFrame, hash_func: Callable[..., pa.Array], *extra_cols: str
) -> DataFrame:
    spans_col = make_batch_udf(texts.sparkSession, hash_func, _SPANS_SCHEMA)(
        "text", *extra_cols
    )
    spans_by_doc = texts.select(*_DOC_KEY_COLUMNS, spans_col.alias("spans"))
    return materialize(spans_by_doc.select(*_DOC_KEY_COLUMNS, F.inline("spans")))


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each span. Counting first avoids ranking unique spans."""
    duplicate_hashes = spans.groupBy("hash").count().where("count > 1").drop("count")
    sort_key = F.struct(
        F.col("id").isNull().alias("lacks_id"), "id", "text_hash", "start"
    )
    occurrences = materialize(lookup(spans, duplicate_hashes, ["hash"], "semi"))
    first_occurrences = occurrences.groupBy("hash", "check").agg(
        F.min(sort_key).alias("first")
    )
    return lookup(occurrences, first_occurrences, ["hash", "check"], "inner").where(
        sort_key != F.col("first")
    )


def _collect_spans_by_doc(
    spans: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end", *extra_cols)))
    return spans.groupBy(*_DOC_KEY_COLUMNS).agg(sorted_spans.alias(output_col))


def _merge_intervals(spans: list[dict]) -> list[tuple[int, int]]:
    merged, max_end = [], 0
    for span in spans:
        start = (
            merged.pop()[0] if merged and span["start"] <= max_end else span["start"]
        )
        max_end = max(max_end, span["end"])
        merged.append((start, max_end))
    return merged


def _build_removal_ranges(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into ``cuts``, a sorted array of disjoint ranges to remove."""
    merged = make_row_udf(spans.sparkSession, _merge_intervals, _RANGES_SCHEMA)("cuts")
    return _collect_spans_by_doc(spans, "cuts").withColumn("cuts", merged)


def _find_sentence_removal_ranges(texts: DataFrame, rule: SpanConfig) -> DataFrame:
    return _build_removal_ranges(
        _find_duplicate_spans(_build_span_table(texts, partial(_hash_spans, rule)))
    )


def _get_uncovered_hashes(stretches: list[dict], cuts: list[dict] | None) -> list[int]:
    """Return the hashes of the ranges in ``stretches`` that no removal range fully covers."""
    starts, ends = (
        [-1, *(span[field] for span in cuts or ())] for field in ("start", "end")
    )
    removal_ends = (ends[bisect_right(starts, span["start"]) - 1] for span in stretches)
    return [
        span["hash"]
        for span, removal_end in zip(stretches, removal_ends)
        if removal_end < span["end"]
    ]


def _find_candidate_anchors(
    texts: DataFrame, cuts: DataFrame, rule: SpanConfig
) -> DataFrame:
    """Return each document's ``wanted`` anchors: those with a later duplicate not fully covered by ``cuts``."""
    anchors = _build_span_table(texts, partial(_hash_anchors, rule))
    duplicates = _collect_spans_by_doc(
        _find_duplicate_spans(anchors), "stretches", "hash"
    )
    hashes_col = make_row_udf(texts.sparkSession, _get_uncovered_hashes, "array<long>")(
        "stretches", "cuts"
    )
    uncovered = lookup(duplicates, cuts, _DOC_KEY_COLUMNS, nulls_match=True).select(
        hashes_col.alias("hashes")
    )
    candidates = semi_join(
        anchors, uncovered.select(F.explode("hashes").alias("hash")), ["hash"]
    )
    return candidates.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_set("hash").alias("wanted")
    )


def _extend_removal_ranges(
    texts: DataFrame, cuts: DataFrame, wanted: DataFrame, rule: SpanConfig
) -> DataFrame:
    """Extend ``cuts`` with later duplicates of the windows whose anchors are in ``wanted``."""
    # Hashes alone can be broadcast even when ``wanted`` is too large, so other texts avoid a shuffle.
    text_hashes = materialize(wanted.select("text_hash").distinct())
    candidate_texts = lookup(texts, text_hashes, ["text_hash"], "semi")
    with_anchors = lookup(
        candidate_texts, wanted, _DOC_KEY_COLUMNS, "inner", nulls_match=True
    )
    duplicates = _find_duplicate_spans(
        _build_span_table(with_anchors, partial(_hash_windows, rule), "wanted")
    )
    existing_ranges = cuts.select(*_DOC_KEY_COLUMNS, F.inline("cuts"))
    return _build_removal_ranges(
        existing_ranges.union(duplicates.select(existing_ranges.columns))
    )


def _stored(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint a step's result to Parquet and immediately free its much larger intermediate tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        result = step()
        result.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _cut(text: str | None, cuts: list[dict] | None) -> str | None:
    if text is None:
        return None
    boundaries = [
        0,
        *(span[field] for span in cuts for field in ("start", "end")),
        len(text),
    ]
    return "".join(text[start:end] for start, end in batched(boundaries, 2))


def remove_repeated_spans(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    rule: SpanConfig = SpanConfig(),
) -> DataFrame:
    """Remove all but the first occurrence of each repeated span from ``docs``.

    Spans are compared by a 96-bit hash of their words, ignoring case, whitespace and punctuation.
    Occurrences are ordered by key (nulls last) and then by offset, so repeats within a single text
    are also removed. The ``removed`` column lists the ``(start, end)`` of each removed range, as
    code point offsets into the original text.

    No rows are dropped, though a text may end up empty. Null, empty and short texts have no spans
    and are unchanged; long texts are processed in full. Texts that share a key are ordered by their
    hash. Rows with the same key and text are treated as one document and get the same result. Empty
    input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ranges_col = temp_column_name()
    join_keys = dict(zip(_DOC_KEY_COLUMNS, (F.col(key), F.xxhash64(text))))
    texts = docs.select(*join_keys.values(), text).toDF(*join_keys, "text")
    sentence_ranges = _stored(
        spark, partial(_find_sentence_removal_ranges, texts, rule)
    )
    candidate_anchors = _stored(
        spark, partial(_find_candidate_anchors, texts, sentence_ranges, rule)
    )
    removal_ranges = _stored(
        spark,
        partial(
            _extend_removal_ranges, texts, sentence_ranges, candidate_anchors, rule
        ),
    )

    affected_text = F.when(F.col(ranges_col).isNotNull(), F.col(text))
    output_cols = {
        text: F.coalesce(
            make_row_udf(spark, _cut, "string")(affected_text, ranges_col), text
        ),
        "removed": F.coalesce(ranges_col, F.array()),
    }
    joined = null_safe_lookup_join(
        docs, removal_ranges.withColumnRenamed("cuts", ranges_col), join_keys
    )
    return joined.withColumns(output_cols).drop(ranges_col)
