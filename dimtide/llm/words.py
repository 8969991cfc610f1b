"""Vectorized word tokenization for batches of texts."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from dimtide.llm.arrays import sizes_to_offsets, hash_ranges

_PLANES_WITH_LETTERS = 4


@cache
def _word_character_mask() -> np.ndarray:
    codes = range(_PLANES_WITH_LETTERS << 16)
    return np.array([unicodedata.category(chr(code))[0] in "LMN" for code in codes])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _find_word_boundaries(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff(_word_character_mask().take(codes, mode="clip"), prepend=False)
    )
    return boundaries[::2], boundaries[1::2]


class TokenizedTexts:
    """Texts split into words (runs of letters, marks and digits) with case-insensitive hashes.

    ``codes`` holds the code points of all texts, each followed by a newline, and ``origins`` holds
    each text's start offset. ``starts`` and ``ends`` are word offsets into ``codes``. Text ``i``
    spans words ``firsts[i]:firsts[i + 1]``. Null texts are treated as empty.
    """

    def __init__(self, texts: Sequence[str | None]):
        lines = [f"{text or ''}\n" for text in texts]
        self.codes = code_points("".join(lines))
        self.origins = sizes_to_offsets([len(line) for line in lines])
        self.starts, self.ends = boundaries = _find_word_boundaries(self.codes)
        self.firsts = np.searchsorted(self.starts, self.origins)
        casefolded = code_points("".join(map(str.casefold, lines)))
        if len(casefolded) != len(self.codes):
            boundaries = _find_word_boundaries(casefolded)
        self.hashes = hash_ranges(casefolded, *boundaries)
