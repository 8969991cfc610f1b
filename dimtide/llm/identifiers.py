"""Extract identifiers and their context words from a text. Every scan runs in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from xxhash import xxh64_intdigest

PII_KINDS = ("email", "ip", "card", "phone")
"""The kinds of PII that can be detected by format alone."""

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE_MARKER = re.compile(r"[0-9@_]")
_CANDIDATE_SUFFIX = re.compile(
    r"[0-9@_](?:[\w@]|[./+-](?=\w)|(?<=[0-9])\)? (?=[0-9]))*+"
)
_MIN_CANDIDATE_LENGTH = 6
_WORD = re.compile(r"\b[^\W\d_]+\b")
_CONTEXT_CHARS = 80


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``kind`` is ``None`` for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


class Mention(NamedTuple):
    """A span with its identifier hash (ignoring case and punctuation) and its context patterns."""

    kind: str | None
    start: int
    end: int
    identifier: int
    patterns: list[str]


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_token_start(text: str, min_start: int, end: int, token_chars: str) -> int:
    return min_start + len(text[min_start:end].rstrip(token_chars))


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by anchoring on ``@``; matching the local part first would take quadratic time."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = _find_token_start(text, min_start, domain.start(), _LOCAL_PART_CHARS)
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def seed_spans(text: str | None) -> list[Span]:
    """Return the spans of well-formed identifiers, ordered by kind and then by start offset.

    Spans of the same kind do not overlap.
    """
    if not text or not _CANDIDATE_MARKER.search(text):
        return []
    spans = list(_find_emails(text))
    for kind, regex, is_valid in _NUMERIC_DETECTORS:
        spans += [
            Span(kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_candidates(text: str, seeds: list[Span]) -> Iterator[Span]:
    """Yield non-seed tokens containing a digit, ``@`` or ``_``, merging adjacent digit groups."""
    min_start = 0
    for gap_end, next_gap_start in [
        *sorted(seed[1:] for seed in seeds),
        (len(text), len(text)),
    ]:
        for match in _CANDIDATE_SUFFIX.finditer(text, min_start, gap_end):
            start = _find_token_start(text, min_start, match.start(), _LOCAL_PART_CHARS)
            if match.end() - start >= _MIN_CANDIDATE_LENGTH:
                yield Span(None, start, match.end())
            min_start = match.end()
        min_start = max(min_start, next_gap_start)


def _extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return same-line context patterns with ``_`` in place of the span, e.g. ``call me at _``."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].rpartition("\n")[2]
    after = text[span.end : span.end + _CONTEXT_CHARS].partition("\n")[0]
    left_words = _WORD.findall(before.lower())
    right_words = _WORD.findall(after.lower())
    return [
        " ".join(
            [*left_words[len(left_words) - num_left :], "_", *right_words[:num_right]]
        )
        for num_left, num_right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if num_left <= len(left_words) and num_right <= len(right_words)
    ]


def _hash_identifier(text: str, span: Span) -> int:
    normalized = re.sub(r"[^\w@]", "", text[span.start : span.end].lower())
    return xxh64_intdigest(normalized.encode()) >> 1


def mentions(text: str | None) -> list[Mention]:
    """Return a mention for each seed span and every other candidate identifier in the text."""
    if not text or not _CANDIDATE_MARKER.search(text):
        return []
    seeds = seed_spans(text)
    spans = [*seeds, *_find_candidates(text, seeds)]
    return [
        Mention(
            *span, _hash_identifier(text, span), _extract_context_patterns(text, span)
        )
        for span in spans
    ]
