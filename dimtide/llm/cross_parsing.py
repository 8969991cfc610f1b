"""Greedy longest-match parsing of texts against reference samples, using suffix automata."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from dimtide.llm.arrays import sizes_to_offsets

_MIN_LANES = 96


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of ``sample`` as ``(state, byte, next state)`` transition rows."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32)


class CrossParser:
    """Counts the phrases needed to parse texts against each of several non-empty samples.

    A phrase is the longest prefix of the remaining text found in the sample, or else a single byte.
    """

    def __init__(self, samples: Sequence[bytes]):
        self._automata = [build_suffix_automaton(sample) for sample in samples]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The combined transition table, and each sample's byte-to-column map and start row.

        Each entry is twice the next row's offset, plus one if the byte starts a new phrase. The
        table is much larger than the automata, so it is built lazily in the process that uses it.
        """
        tables = []
        column_maps = []
        start_rows = []
        offset = 0
        for transitions in self._automata:
            states, symbols, targets = transitions.T
            alphabet = np.unique(symbols)
            width = len(alphabet) + 1
            dead_state = int(targets.max()) + 1
            column_map = np.zeros(256, np.intp)
            column_map[alphabet] = np.arange(1, width)
            entry_dtype = (
                np.int32 if offset + (dead_state + 1) * width < 1 << 30 else np.int64
            )
            entries = 2 * (
                offset + width * np.arange(dead_state + 1, dtype=entry_dtype)
            )
            restart_row = np.full(width, entries[dead_state] + 1)
            restart_row[column_map[symbols[states == 0]]] = (
                entries[targets[states == 0]] + 1
            )
            table = np.tile(restart_row, (dead_state + 1, 1))
            table[states, column_map[symbols]] = entries[targets]
            tables.append(table.ravel())
            column_maps.append(column_map)
            start_rows.append(offset + width * dead_state)
            offset += table.size
        return (
            np.concatenate(tables),
            np.column_stack(column_maps),
            np.array(start_rows),
        )

    def phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return phrase counts, with one row per text and one column per sample.

        Parsing is vectorized across texts, one byte per step. It falls back to a scalar loop once
        too few texts remain to justify the overhead.
        """
        table, column_maps, start_rows = self._tables
        lengths = np.array([len(text) for text in texts], np.int64)
        longest_first = np.argsort(-lengths)
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = sizes_to_offsets(lengths)[longest_first]
        ends = lengths[longest_first].tolist()
        rows = np.tile(start_rows, (len(texts), 1))
        counts = np.zeros(rows.shape, np.int32)

        consumed = 0
        while len(ends) * len(start_rows) >= _MIN_LANES:
            active = slice(len(ends))
            for position in range(consumed, ends[-1]):
                symbols = data[position:].take(offsets[active])
                entries = table.take(column_maps.take(symbols, axis=0) + rows[active])
                counts[active] += entries & 1
                rows[active] = entries >> 1
            consumed = ends.pop()
        for lane, text_idx in enumerate(longest_first[: len(ends)]):
            for sample_idx, row in enumerate(rows[lane].tolist()):
                counts[lane, sample_idx] += self._finish(
                    texts[text_idx][consumed:], sample_idx, row
                )
        return counts[np.argsort(longest_first)]

    def _finish(self, remaining: bytes, sample_idx: int, row: int) -> int:
        table = memoryview(self._tables[0])
        column_map = self._tables[1][:, sample_idx].tolist()
        count = 0
        for byte in remaining:
            entry = table[row + column_map[byte]]
            count += entry & 1
            row = entry >> 1
        return count
