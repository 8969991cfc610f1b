"""Separate a message's original text from its quoted text.

Three quoting styles are supported: leading ``>`` markers, forum ``[quote]`` tags, and the
``-----Original Message-----`` separator, below which an email client appends the previous message.
Each adds one quote level, and they can be mixed.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*+>)*+")
_SENTENCE_END = re.compile(r"[.!?] ")
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb\b.{0,200}|a écrit|escribió)\s?:\s*$"
)
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r"-{3,} ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original) ?-+",
    re.IGNORECASE,
)
_HEADER_FIELD = re.compile(r"[\w -]{1,20}:(?:\s|$)")
_QUOTE_TAG = re.compile(r"\[(?i:(/)quote|quote(?:[= ][^\]\n]{0,200})?)\]")


class Passage(NamedTuple):
    """A sentence's quote level (0 if unquoted), hash and length in bytes."""

    level: int
    passage: int
    weight: int


def _split_on_quote_tags(text: str) -> Iterator[tuple[int, str]]:
    """Yield the depth and text of each section between quote tags. Unmatched tags are plain text."""
    open_tags, matched_tags = [], []
    for tag in _QUOTE_TAG.finditer(text):
        if not tag[1]:
            open_tags.append(tag.span())
        elif open_tags:
            matched_tags += [(*open_tags.pop(), 1), (*tag.span(), -1)]
    depth = offset = 0
    for start, end, delta in sorted(matched_tags):
        yield depth, text[offset:start]
        depth, offset = depth + delta, end
    yield depth, text[offset:]


def _assign_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content, skipping the header fields of appended messages."""
    for depth, section in _split_on_quote_tags(text):
        separator_levels, in_header = [], False
        for line in section.split("\n"):
            prefix = _QUOTE_PREFIX.match(line)[0]
            level = prefix.count(">")
            content = line[len(prefix) :]
            while separator_levels and separator_levels[-1] > level:
                separator_levels.pop()
            if _ORIGINAL_MESSAGE_SEPARATOR.fullmatch(content.strip()):
                separator_levels.append(level)
                in_header = True
            elif not (in_header and _HEADER_FIELD.match(content)):
                in_header = False
                yield depth + len(separator_levels) + level, content


def _extract_content_lines(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, excluding attribution lines."""
    lines, next_level = [], 0
    for level, content in reversed(list(_assign_quote_levels(text))):
        if not (level < next_level and _ATTRIBUTION.search(content)):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return lines[::-1]


def _extract_passages(lines: list[tuple[int, str]]) -> Iterator[Passage]:
    """Split each paragraph into sentences and hash them, ignoring case and line wrapping."""
    for (level, _), paragraph in groupby(
        lines, lambda line: (line[0], not line[1].strip())
    ):
        words = " ".join(content for _, content in paragraph).casefold().split()
        for sentence in _SENTENCE_END.split(" ".join([*words, ""])):
            if sentence_bytes := sentence.strip().encode():
                yield Passage(
                    level, xxh64_intdigest(sentence_bytes) >> 1, len(sentence_bytes)
                )


def parse_message(text: str | None) -> tuple[str, list[Passage]]:
    """Return the message's unquoted text and its distinct passages at every quote level."""
    lines = _extract_content_lines(text or "")
    unquoted_text = "\n".join(content for level, content in lines if not level).strip()
    return unquoted_text, sorted(set(_extract_passages(lines)))
