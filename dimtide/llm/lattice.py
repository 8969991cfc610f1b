"""A lattice of all segmentations of a batch of texts, with independent path sampling."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dimtide.llm.arrays import GOLDEN_GAMMA, expand_ranges, mix64, sizes_to_offsets
from dimtide.llm.vocabulary import Vocabulary


class SampledPaths(NamedTuple):
    """The edges of one sampled path per text. The edges of unit ``i`` start at ``firsts[i]``."""

    edges: np.ndarray
    firsts: np.ndarray


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, start positions, piece ids)`` for the vocabulary matches of each length."""
    transitions, num_internal, node_pieces = vocabulary.trie
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.intp)
    length = 0
    while len(positions):
        nodes = transitions.take(256 * nodes + data[length:].take(positions)).astype(
            np.intp
        )
        length += 1
        pieces = node_pieces.take(nodes)
        matched = np.flatnonzero(pieces >= 0)
        yield length, positions.take(matched), pieces.take(matched)
        active = np.flatnonzero(
            (nodes > 0) & (nodes < num_internal) & (bytes_left.take(positions) > length)
        )
        positions = positions.take(active)
        nodes = nodes.take(active)


class Lattice:
    """A segmentation graph whose nodes are byte positions and whose edges are vocabulary pieces.

    A path's probability is proportional to the product of its piece weights raised to the power
    ``alpha``. Texts are split into units, usually words, whose boundaries no piece can cross.
    Identical units share their nodes. Text ``i`` consists of the units from ``first_units[i]`` up
    to ``first_units[i + 1]``.

    Position ``p`` has ``degree[p]`` outgoing edges, numbered from ``first_edge[p]``. Each edge has
    a ``piece``, a ``source``, a ``target`` (-1 at the end of a unit) and a ``cost``, which is its
    negative log probability conditional on reaching the source.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes], alpha: float):
        data, boundaries = self._split(vocabulary, texts)
        bytes_left = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(data)
        )
        # Number the edges in backward-pass order, starting from the ends of the units.
        order = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        self._connect(vocabulary, data, bytes_left, order)
        layers = np.split(order, np.cumsum(np.bincount(bytes_left)))[1:-1]
        self._weigh(alpha * vocabulary.log_weights, layers)

    def _split(
        self, vocabulary: Vocabulary, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, ...]:
        """Split the texts into units, deduplicate them, and return their bytes and boundaries."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = 256 * data[:-1].astype(np.uint16) + data[1:]
        is_boundary[1:-1] = vocabulary.parts_pieces.take(byte_pairs)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.first_units = np.searchsorted(boundaries, text_offsets)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        units = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        units = units.dictionary_encode()
        _, boundaries, data = units.dictionary.buffers()
        boundaries = np.frombuffer(boundaries, np.int64, len(units.dictionary) + 1)
        self._entries = boundaries.take(units.indices.to_numpy())
        return np.frombuffer(data, np.uint8, boundaries[-1]), boundaries

    def _connect(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        bytes_left: np.ndarray,
        order: np.ndarray,
    ) -> None:
        """Build each position's edges, longest first, with byte fallback where no piece matches."""
        matches = list(_find_piece_matches(vocabulary, data, bytes_left))
        self.degree = np.zeros(len(data), np.intp)
        for _, positions, _ in matches:
            self.degree[positions] += 1
        unmatched = np.flatnonzero(self.degree == 0)
        matches.append((1, unmatched, vocabulary.byte_ids[data[unmatched]]))
        self.degree[unmatched] = 1

        self.source = np.repeat(order, self.degree[order])
        self.first_edge = np.empty_like(order)
        self.first_edge[order] = sizes_to_offsets(self.degree[order])[:-1]
        self.piece, self.target = np.empty(len(self.source), np.int32), np.empty_like(
            self.source
        )
        next_slot = self.first_edge.copy()
        for length, positions, pieces in reversed(matches):
            edges = next_slot.take(positions)
            next_slot[positions] = edges + 1
            self.piece[edges] = pieces
            self.target[edges] = np.where(
                bytes_left.take(positions) > length, positions + length, -1
            )

    def _weigh(self, log_weights: np.ndarray, layers: list[np.ndarray]) -> None:
        """Run the backward pass; ``log_beta`` is the log weight of all paths to the unit's end."""
        log_beta = np.zeros(len(self.degree) + 1)
        self.cost, self._share = np.empty((2, len(self.source)))
        for positions in layers:
            degrees = self.degree.take(positions)
            offsets = self.first_edge.take(positions)
            edges = slice(offsets[0], offsets[-1] + degrees[-1])
            source_idx = np.repeat(np.arange(len(positions)), degrees)
            scores = log_weights.take(self.piece[edges]) + log_beta.take(
                self.target[edges]
            )
            max_scores = np.maximum.reduceat(scores, offsets - offsets[0])
            log_totals = max_scores + np.log(
                np.bincount(source_idx, np.exp(scores - max_scores.take(source_idx)))
            )
            log_beta[positions] = log_totals
            self.cost[edges] = log_totals.take(source_idx) - scores
        np.exp(-self.cost, out=self._share)
        self._share[self.first_edge + self.degree - 1] = np.inf

    def draw(self, seeds: np.ndarray) -> SampledPaths:
        """Sample one path per text by probability. Each depends only on its own text and seed."""
        unit_counts = np.diff(self.first_units)
        unit_ordinals = expand_ranges(np.zeros_like(unit_counts), unit_counts).astype(
            np.uint64
        )
        rng_states = mix64(np.repeat(seeds, unit_counts) + unit_ordinals * GOLDEN_GAMMA)
        units = np.arange(len(self._entries))
        positions = self._entries
        steps, lengths = [], np.zeros(len(units), np.intp)
        while len(units):
            edges = self._choose(
                positions, (rng_states >> 11).view(np.int64) * 2.0**-53
            )
            steps.append((units, edges))
            lengths[units] = len(steps)
            positions = self.target.take(edges)
            active = np.flatnonzero(positions >= 0)
            units = units.take(active)
            positions = positions.take(active)
            rng_states = mix64(rng_states.take(active))
        offsets = sizes_to_offsets(lengths)
        path = np.empty(offsets[-1], np.intp)
        for step, (units, edges) in enumerate(steps):
            path[step:][offsets.take(units)] = edges
        return SampledPaths(path, offsets)

    def _choose(self, positions: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        edges = self.first_edge.take(positions)
        pending = np.arange(len(positions))
        candidates = edges
        while len(pending):
            uniforms = uniforms - self._share.take(candidates)
            active = np.flatnonzero(uniforms >= 0)
            pending = pending.take(active)
            uniforms = uniforms.take(active)
            edges[pending] = candidates = candidates.take(active) + 1
        return edges

    def next_edge(self, edge: int, uniform: float) -> int:
        """Sample the next edge using a uniform random number. ``edge`` must not end its unit."""
        edge = self.first_edge.item(self.target.item(edge))
        while (uniform := uniform - self._share.item(edge)) >= 0:
            edge += 1
        return edge

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source position."""
        position = self.source.item(edge)
        start = self.first_edge.item(position)
        return [
            sibling
            for sibling in range(start, start + self.degree.item(position))
            if sibling != edge
        ]
