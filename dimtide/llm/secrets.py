"""Detect credentials in text using regex patterns and sliding-window entropy.

Detection uses only column expressions, so a scan runs in the JVM without a shuffle.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6

SECRET_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
"""Regex for each kind of secret that can be detected by pattern alone."""

ALLOWLIST_PATTERNS = (
    "^[0-9]*$",  # numbers
    "^[^0-9]*$",  # long words, identifiers and paths
    "(?<![a-z])[a-z]{3,}+(?:[/_-][a-z]{3,}+(?![A-Z0-9])){2,}+",  # slugs
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^sha(256-.{0,43}|384-.{0,64}|512-.{0,86})",  # integrity checksums
    "(?i)example|placeholder|changeme|abcdefgh|12345678",  # placeholders and alphabets
)
"""Known false positives of the entropy check. Each pattern excludes only the text it matches."""

_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window``-length substring has entropy >= ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def runs(self) -> str:
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.0),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling; appending to an array for each number would be quadratic."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - offset))
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
    return F.aggregate(
        F.transform(exponents, lambda n: F.pow(2, n).cast("int")), numbers, add_shifted
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``(value, end)`` for each leftmost match, with offsets from gap and match lengths."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _let(lengths, _prefix_sums)
        matches = F.zip_with(
            values, ends, lambda v, e: F.struct(v.alias("value"), e.alias("end"))
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _find_unmatched_segments(run: Column, pattern: str) -> Column:
    """Split a ``(value, end)`` run into unmatched ``(value, end)`` segments, including empty ones."""
    separators = F.array_prepend(F.regexp_extract_all(run.value, F.lit(pattern), 0), "")

    def with_offsets(segments: Column, offset: Column) -> Column:
        def build_segment(value: Column, end: Column) -> Column:
            return F.struct(value.alias("value"), (offset + end).alias("end"))

        lengths = F.zip_with(
            separators, segments, lambda sep, value: F.length(sep) + F.length(value)
        )
        return F.zip_with(segments, _let(lengths, _prefix_sums), build_segment)

    split = F.split(run.value, pattern)
    start = run.end - F.length(run.value)
    return _let(
        split,
        lambda segments: _let(start, lambda offset: with_offsets(segments, offset)),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy in bits per character, or null if the run is too short.

    Entropy is ``log2(n) - sum(c * log2(c)) / n`` over the counts ``c`` of a window's characters.
    Each step updates two counts and the running sum, which uses fixed point to avoid rounding drift.
    """
    terms = [
        round(count * log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(char_class.window + 2)
    ]
    deltas = F.array(
        *(
            F.lit(terms[n + 1] - terms[n]).cast("long")
            for n in range(char_class.window + 1)
        )
    )

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - char_class.window)
            decrement = F.zeroifnull(F.get(deltas, F.get(state.counts, outgoing) - 1))
            change = deltas[state.counts[incoming]] - decrement
            total = state.total + F.when(incoming == outgoing, 0).otherwise(change)

            def update_count(count: Column, symbol: Column) -> Column:
                removed = symbol.eqNullSafe(outgoing).cast("int")
                return count + (symbol == incoming).cast("int") - removed

            min_total = F.when(
                index >= char_class.window - 1, F.least(state.least, total)
            )
            return build_state(
                F.transform(state.counts, update_count), total, min_total
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        indices = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            indices, initial_state, slide_window, lambda state: state.least
        )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        sums = total.cast("long").alias("total"), min_total.cast("long").alias("least")
        return F.struct(counts.alias("counts"), *sums)

    symbols = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    return F.round(
        log2(char_class.window)
        - _let(symbols, min_window_sum) / (char_class.window * _FIXED_POINT_SCALE),
        6,
    )


def _build_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        (match.end - F.length(match.value)).alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        match.end.alias("end"),
        entropy.cast("double").alias("entropy"),
    )


def _detect_by_pattern(text: Column, rank: int, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    matches = _find_matches(text, SECRET_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, meets_min_length)
    return F.transform(
        matches, lambda match: _build_span(match, rank, kind, F.lit(None))
    )


def _detect_by_entropy(
    text: Column, rank: int, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    def score_match(match: Column) -> Column:
        return _build_span(
            match,
            rank,
            f"entropy_{char_class.name}",
            max_window_entropy(match.value, char_class),
        )

    runs = _find_matches(text, char_class.runs)
    if allowlist_regex := "|".join(f"(?:{pattern})" for pattern in allowed):
        runs = F.flatten(
            F.transform(
                runs, lambda run: _find_unmatched_segments(run, allowlist_regex)
            )
        )
    spans = F.transform(
        F.filter(runs, lambda run: F.length(run.value) >= char_class.window),
        score_match,
    )
    return F.filter(spans, lambda span: span.entropy >= char_class.min_bits)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, entropy)``, ordered by start, then by kind.

    Every match of :data:`SECRET_PATTERNS` is reported with a null entropy. Each run of a character
    class that contains a high-entropy window is reported as ``entropy_<class>``. The ``allowed``
    patterns are combined into one regex alternation; its matches are excluded from each run, and
    the remaining segments are scored as separate runs. Spans are measured in code points, are
    end-exclusive and may overlap across kinds.

    Null and empty texts have no secrets, and long texts are scanned in full. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    detections = [
        _detect_by_pattern(content, rank, kind)
        for rank, kind in enumerate(SECRET_PATTERNS)
    ]
    for rank, char_class in enumerate(classes, len(SECRET_PATTERNS)):
        detections.append(_detect_by_entropy(content, rank, char_class, allowed))

    def to_output_struct(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        )

    return docs.withColumn(
        "secrets", F.transform(F.sort_array(F.concat(*detections)), to_output_struct)
    )
