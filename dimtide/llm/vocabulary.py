"""SentencePiece vocabulary with lookup structures for lattice construction and decoding."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from dimtide.llm.arrays import sizes_to_offsets

_SPACE_MARKER = "▁"
_UNKNOWN_PIECE_BYTES = " ⁇ ".encode()


class PieceTrie(NamedTuple):
    """Byte trie in which ``steps[256 * node + byte]`` is the next node, or 0 if there is none.

    Only nodes with an index below ``inner`` have transitions.
    """

    steps: np.ndarray
    inner: int
    piece_at: np.ndarray


class Vocabulary:
    """Holds the surface bytes of each id, the log weights of normal pieces and the byte piece ids.

    The only normalisation is a leading space, so decoding reproduces the original text exactly.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_weights: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self.surfaces = list(surfaces)
        self.byte_ids = np.array(byte_ids, np.int32)
        self._ordinary = {surfaces[piece_id]: piece_id for piece_id in log_weights}
        self.log_weights = np.full(len(surfaces), min(log_weights.values()))
        self.log_weights[list(log_weights)] = list(log_weights.values())

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model, which must have byte fallback.

        Unigram scores are used directly as weights. BPE scores only rank the pieces, so BPE weights
        follow Zipf's law in id order.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte pieces, so some texts cannot be encoded"
            )
        surfaces, scores = [b""] * model.vocab_size(), {}
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[model.unk_id()] = _UNKNOWN_PIECE_BYTES
        for piece_id in range(len(surfaces)):
            if not (
                surfaces[piece_id]
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = (
                    model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
                )
                scores[piece_id] = model.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(zip(scores, np.log(zipf_weights / zipf_weights.sum())))
        return cls(surfaces, scores, byte_ids)

    @cached_property
    def trie(self) -> PieceTrie:
        proper_prefixes = {
            piece[:length] for piece in self._ordinary for length in range(len(piece))
        }
        prefixes = [
            *sorted(proper_prefixes, key=len),
            *(self._ordinary.keys() - proper_prefixes),
        ]
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.zeros(
            256 * len(proper_prefixes), np.min_scalar_type(len(nodes))
        )
        indices = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        transitions[indices] = np.arange(1, len(nodes))
        piece_ids = np.array(
            [self._ordinary.get(prefix, -1) for prefix in prefixes], np.int32
        )
        return PieceTrie(transitions, len(proper_prefixes), piece_ids)

    @cached_property
    def parts_pieces(self) -> np.ndarray:
        """Mask of byte pairs that never occur within a piece, indexed by ``256 * byte + next_byte``."""
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[
            [256 * a + b for piece in self._ordinary for a, b in zip(piece, piece[1:])]
        ] = False
        return is_boundary

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array([*self.surfaces, _UNKNOWN_PIECE_BYTES], pa.binary())

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each id sequence to text.

        Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
        """
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, len(self.surfaces))
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surface_array.take(ids)
        surface_lists = pa.ListArray.from_arrays(
            offsets, surfaces, mask=sequences.is_null()
        )
        return [
            (
                None
                if content is None
                else content.removeprefix(b" ").decode(errors="replace")
            )
            for content in pc.binary_join(surface_lists, b"").to_pylist()
        ]
