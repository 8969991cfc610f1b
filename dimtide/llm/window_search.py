"""Search texts for short benchmark items using SimHash over item-sized sliding windows.

A window slides over a text one shingle at a time. Multi-index hashing (Norouzi et al., CVPR 2012)
finds every item whose fingerprint is within the Hamming radius of the window's, and candidates are
verified by the weighted Jaccard similarity of their shingles. Window sizes grow by about 25% per
step so that items of similar length share one. Each item is indexed by its centered window and
verified in full.

Lookup cost grows with the number of items, so a prefilter skips windows that share too few shingles
with the benchmark to reach the similarity threshold. The prefilter does not affect the results.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from dimtide.llm.arrays import expand_ranges, mix64, sizes_to_offsets, hash_ranges
from dimtide.llm.words import TokenizedTexts

BYTES_PER_ITEM = 512
BYTES_PER_CHARACTER = 16
"""With ``BYTES_PER_ITEM``, an upper bound on an item's memory usage in an :class:`ItemIndex`."""

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_PROBE_BATCH_SIZE = 1 << 9
_SLOTS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching a passage to an item. Case, spacing and punctuation are ignored.

    Exact copies are found at any ``radius``. At a similarity of 0.8, fingerprints differ in about
    ten bits, and in more than 15 about 5% of the time. To improve recall, each window has several
    independent ``fingerprints``, only one of which needs to be within the radius.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    fingerprints: int = 3


@cache
def _bit_flip_masks(reach: int) -> np.ndarray:
    """Return all block values with at most ``reach`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= reach)


class _BlockTable:
    """Lookup table that buckets fingerprints by the value of one block."""

    def __init__(self, block_values: np.ndarray, reach: int):
        self._reach = reach
        self._owners = np.argsort(block_values)
        self._values, self._sizes = np.unique(block_values, return_counts=True)
        self._firsts = sizes_to_offsets(self._sizes)
        self._is_used = np.bincount(block_values, minlength=1 << _BLOCK_BITS) > 0

    def _near_buckets(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find nearby buckets by scanning bit flips or occupied buckets, whichever are fewer."""
        masks = _bit_flip_masks(self._reach)
        if len(self._values) <= len(masks):
            return np.nonzero(
                np.bitwise_count(keys[:, None] ^ self._values) <= self._reach
            )
        neighbors = (keys[:, None] ^ masks).ravel()
        hits = np.flatnonzero(self._is_used.take(neighbors))
        return hits // len(masks), self._values.searchsorted(
            neighbors[hits].astype(keys.dtype)
        )

    def near(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return key and fingerprint indices for blocks that differ by at most ``reach`` bits."""
        key_idx, buckets = self._near_buckets(keys)
        sizes = self._sizes[buckets]
        return (
            np.repeat(key_idx, sizes),
            self._owners[expand_ranges(self._firsts[buckets], sizes)],
        )


class HammingIndex:
    """Index for finding all stored fingerprints within a Hamming radius of a probe.

    Two fingerprints within the radius differ by at most a quarter of it in at least one of their
    four blocks. Each fingerprint is therefore indexed once per block, and a probe checks every
    bucket within that distance of its own block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = [
            _BlockTable(block, radius // _NUM_BLOCKS)
            for block in _split_into_blocks(fingerprints)
        ]

    def near(self, probes: np.ndarray) -> set[tuple[int, int, int]]:
        """Return ``(distance, probe index, fingerprint index)`` for all pairs within the radius."""
        matches = set()
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[start : start + _PROBE_BATCH_SIZE]
            for block, table in zip(_split_into_blocks(batch), self._tables):
                probe_idx, stored_idx = table.near(block)
                distances = np.bitwise_count(
                    batch[probe_idx] ^ self._fingerprints[stored_idx]
                )
                hits = np.flatnonzero(distances <= self._radius)
                columns = distances[hits], start + probe_idx[hits], stored_idx[hits]
                matches.update(zip(*(column.tolist() for column in columns)))
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class _Shingles:
    """Shingles for a batch of texts. Text ``i`` spans shingles ``firsts[i]:firsts[i + 1]``.

    Each shingle is weighted by the total length of its words: longer words are rarer, so they are
    stronger evidence of a passage's source.
    """

    def __init__(self, tokens: TokenizedTexts, width: int):
        self._words = tokens
        word_counts = np.diff(tokens.firsts)
        self.sizes = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        self.firsts = sizes_to_offsets(self.sizes)
        self._from = expand_ranges(tokens.firsts[:-1], self.sizes)
        self._to = self._from + np.repeat(np.minimum(word_counts, width), self.sizes)
        self.hashes = hash_ranges(tokens.hashes, self._from, self._to)
        cum_lengths = sizes_to_offsets(tokens.ends - tokens.starts)
        self.weights = cum_lengths[self._to] - cum_lengths[self._from]

    def place(self, text_idx: int, passage: slice) -> tuple[int, int]:
        """Return the start and end code point offsets of a shingle range within its text."""
        tokens = self._words
        text_offset = self._words.origins[text_idx]
        first = self._from[passage.start]
        last = self._to[passage.stop - 1] - 1
        return int(tokens.starts[first] - text_offset), int(
            tokens.ends[last] - text_offset
        )


def _sum_shingle_weights(hashes: np.ndarray, weights: np.ndarray) -> Counter[int]:
    """Return the total weight of each distinct shingle across its occurrences."""
    totals = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        totals[shingle] += weight
    return totals


def _iter_simhashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the SimHash of each ``hashes[start:end]`` indefinitely, rehashing between iterations.

    Each iteration uses an independent hash function. Fingerprints are computed from per-bit prefix
    sums over the hashes covered by any window. Several counters are packed into one machine word;
    their carries cancel on subtraction because a window's counts fit the counter type.
    """
    opened, closed = (
        np.bincount(bounds, minlength=len(hashes) + 1) for bounds in (starts, ends)
    )
    covered = np.flatnonzero(np.cumsum(opened - closed))
    hashes, sizes = np.append(np.uint64(0), hashes[covered]), ends - starts
    starts, count_dtype = covered.searchsorted(starts), np.min_scalar_type(sizes.max())
    thresholds = (sizes // 2).astype(count_dtype)[:, None]
    while True:
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        prefix_sums = (
            bits.astype(count_dtype, copy=False).view(np.uint64).cumsum(axis=0)
        )
        counts = (prefix_sums[starts + sizes] - prefix_sums[starts]).view(count_dtype)
        yield np.packbits(counts > thresholds).view(np.uint64)
        hashes = mix64(hashes)


def _window_size(num_shingles: int) -> int:
    """Return the largest window size that fits. Sizes are odd to avoid ties in SimHash votes."""
    size = 1
    while (next_size := size + 2 * max(1, round(size / 8))) <= num_shingles:
        size = next_size
    return size


class _IndexedItem(NamedTuple):
    """An item's first shingle index, shingle count and window offset (``lead``) within the item."""

    item_id: int | None
    first: int
    size: int
    lead: int

    @property
    def shingles(self) -> slice:
        return slice(self.first, self.first + self.size)


class _WindowSizeGroup:
    """Fingerprint indexes for the items that share a window size."""

    def __init__(
        self,
        window_size: int,
        items: list[_IndexedItem],
        shingles: _Shingles,
        likeness: SimilarityConfig,
    ):
        self._window = window_size
        self._items = items
        self._least = likeness.min_similarity
        self._overhang = max(item.size - window_size - item.lead for item in items)
        self._lightest = min(shingles.weights[item.shingles].sum() for item in items)
        starts = np.array([item.first + item.lead for item in items])
        simhashes = _iter_simhashes(shingles.hashes, starts, starts + window_size)
        self._indexes = [
            HammingIndex(next(simhashes), likeness.radius)
            for _ in range(likeness.fingerprints)
        ]

    def _may_match(
        self, hit_weight: np.ndarray, total_weight: np.ndarray
    ) -> np.ndarray:
        """Check whether an upper bound on the Jaccard similarity meets the threshold.

        The intersection weighs at most ``hit_weight``, and the union at least as much as each side.
        """
        return hit_weight / np.maximum(total_weight, self._lightest) >= self._least

    def _windows(
        self, shingles: _Shingles, cum_weights: np.ndarray, cum_hit_weights: np.ndarray
    ) -> np.ndarray:
        """Return the text indices, starts and ends of the windows that pass the prefilter."""
        size, offsets = self._window, shingles.firsts
        padded = np.pad(cum_hit_weights, self._overhang, "edge")
        span = size + 2 * self._overhang
        hit_weights = padded[span:] - padded[:-span]
        weights = cum_weights[size:] - cum_weights[:-size]
        starts = np.flatnonzero(self._may_match(hit_weights, weights))
        text_indices = offsets.searchsorted(starts, "right") - 1
        ends = starts + size
        windows = np.stack((text_indices, starts, ends))[
            :, ends <= offsets[text_indices + 1]
        ]
        # Treat a text shorter than the window size as a single window.
        is_candidate = self._may_match(
            np.diff(cum_hit_weights[offsets]), np.diff(cum_weights[offsets])
        )
        short_idx = np.flatnonzero(
            is_candidate & (shingles.sizes > 0) & (shingles.sizes < size)
        )
        return np.hstack(
            (windows, np.stack((short_idx, offsets[short_idx], offsets[short_idx + 1])))
        )

    def candidates(
        self, shingles: _Shingles, cum_weights: np.ndarray, cum_hit_weights: np.ndarray
    ) -> Iterator[tuple[int, _IndexedItem, slice]]:
        """Yield ``(text index, item, passage)`` candidates in order of increasing Hamming distance.

        ``cum_weights`` is the cumulative weight of all shingles. ``cum_hit_weights`` counts only
        the shingles that may occur in an indexed item.
        """
        text_indices, starts, ends = self._windows(
            shingles, cum_weights, cum_hit_weights
        )
        if not len(text_indices):
            return
        queries = zip(self._indexes, _iter_simhashes(shingles.hashes, starts, ends))
        for _, window_idx, item_idx in sorted(
            set().union(*(index.near(probes) for index, probes in queries))
        ):
            text_idx = text_indices[window_idx]
            item = self._items[item_idx]
            start = starts[window_idx] - item.lead
            text_start, text_end = shingles.firsts[text_idx : text_idx + 2]
            yield text_idx, item, slice(
                max(start, text_start), min(start + item.size, text_end)
            )


class _ShingleWidthIndex:
    """Index of the fingerprints and shingles of items with ``width`` words per shingle."""

    def __init__(
        self,
        width: int,
        items: Sequence[tuple[int | None, str]],
        likeness: SimilarityConfig,
    ):
        self._width = width
        shingles = _Shingles(TokenizedTexts([text for _, text in items]), width)
        self._likeness = likeness
        self._hashes = shingles.hashes
        self._weights = shingles.weights
        self._is_taken = np.zeros(
            1 << (_SLOTS_PER_SHINGLE * len(self._hashes)).bit_length(), bool
        )
        self._is_taken[self._slots(self._hashes)] = True
        items_by_window = defaultdict(list)
        spans = zip(shingles.firsts.tolist(), shingles.sizes.tolist())
        for (item_id, _), (offset, size) in zip(items, spans):
            window = _window_size(size)
            items_by_window[window].append(
                _IndexedItem(item_id, offset, size, (size - window) // 2)
            )
        self._classes = [
            _WindowSizeGroup(*group, shingles, likeness)
            for group in items_by_window.items()
        ]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._is_taken) - 1)

    def _similarity(
        self, item: _IndexedItem, shingles: _Shingles, passage: slice
    ) -> float:
        left = self._hashes[item.shingles]
        right = shingles.hashes[passage]
        if set(left.tolist()).isdisjoint(right.tolist()):
            return 0.0
        left = _sum_shingle_weights(left, self._weights[item.shingles])
        right = _sum_shingle_weights(right, shingles.weights[passage])
        return (left & right).total() / (left | right).total()

    def search(self, tokens: TokenizedTexts) -> list[list[tuple]]:
        shingles = _Shingles(tokens, self._width)
        is_hit = self._is_taken.take(self._slots(shingles.hashes))
        cum_weights = sizes_to_offsets(shingles.weights)
        cum_hit_weights = sizes_to_offsets(shingles.weights * is_hit)
        results: list[dict[_IndexedItem, tuple]] = [{} for _ in shingles.sizes]
        for group in self._classes:
            for text_idx, item, passage in group.candidates(
                shingles, cum_weights, cum_hit_weights
            ):
                if (best_similarity := results[text_idx].get(item, (0.0,))[-1]) == 1:
                    continue
                similarity = self._similarity(item, shingles, passage)
                if (
                    similarity > best_similarity
                    and similarity >= self._likeness.min_similarity
                ):
                    results[text_idx][item] = (
                        item.item_id,
                        *shingles.place(text_idx, passage),
                        similarity,
                    )
        return [list(matches.values()) for matches in results]


class ItemIndex:
    """Search index over ``(item_id, text)`` pairs.

    Items shorter than one shingle use their own word count as the shingle width.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], likeness: SimilarityConfig
    ):
        items_by_width = defaultdict(list)
        word_counts = np.diff(TokenizedTexts([text for _, text in items]).firsts)
        for item, word_count in zip(items, word_counts.tolist()):
            if word_count:
                items_by_width[min(word_count, likeness.shingle_words)].append(item)
        self._indexes = [
            _ShingleWidthIndex(*group, likeness) for group in items_by_width.items()
        ]

    def search(self, texts: Sequence[str | None]) -> list[list[tuple]]:
        """Return the ``(item_id, start, end, similarity)`` matches found in each text."""
        tokens = TokenizedTexts(texts)
        results = [[] for _ in texts]
        for index in self._indexes:
            for matches, new_matches in zip(results, index.search(tokens)):
                matches.extend(new_matches)
        return results
