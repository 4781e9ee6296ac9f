"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no token can span."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from linkloom.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PreTokens:
    """A batch of normalised texts, split into dictionary-encoded pre-tokens.

    Pre-token ``n`` is ``spellings[uses[n]]`` and starts at byte ``starts[n]`` of the batch. Text ``t``
    contains the pre-tokens from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    texts: pa.Array
    spellings: pa.Array
    uses: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """A BPE or unigram model with byte fallback, so that it can encode any text.

    ``path`` is a ``.model`` file, by default in the ``TOKENIZER_DIR`` directory. It is read once at
    construction and its contents are sent to tasks. ``spellings`` maps each ID to its bytes, with
    whitespace markers replaced by spaces.
    """

    def __init__(self, path: str | None = None) -> None:
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.processor = processor = SentencePieceProcessor(
            model_proto=model_path.read_bytes()
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(f"{model_path} has no byte fallback")
        ids = list(range(len(processor)))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ordinary_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        )
        pieces = [
            piece.replace(_SPACE_MARK, " ").encode()
            for piece in processor.id_to_piece(ids)
        ]
        # Lookup table of byte pairs that can be adjacent within a piece. UTF-8 characters are never split.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for pair in {
            pair
            for piece_id in self.ordinary_ids
            for pair in zip(pieces[piece_id], pieces[piece_id][1:])
        }:
            self._joins[pair] = True
        for byte, piece_id in enumerate(self.byte_ids):
            pieces[piece_id] = bytes([byte])
        for piece_id in np.flatnonzero(
            np.logical_or(processor.is_control(ids), processor.is_unknown(ids))
        ):
            pieces[piece_id] = processor.decode([int(piece_id)]).encode()
        self.spellings = pa.array(pieces, pa.large_binary())
        self._lead = b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Normalise the texts and split them between bytes that are never adjacent within a piece.

        No token can span these boundaries, so a pre-token is segmented the same way alone as in context.
        """
        text_bytes = (
            self.processor.normalize(text).replace(_SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        )
        normalised = pa.array(text_bytes, pa.large_binary(), size=len(texts))
        data, offsets = unpack_bytes(normalised)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._joins.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        encoded = pack_bytes(data, boundaries).dictionary_encode()
        indices = encoded.indices.to_numpy()
        return PreTokens(
            normalised,
            encoded.dictionary,
            indices,
            boundaries[:-1],
            np.searchsorted(boundaries, offsets),
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the normalised bytes of each ID sequence delimited by ``offsets``."""
        data, byte_offsets = unpack_bytes(self.spellings.take(ids))
        return pack_bytes(data, byte_offsets[offsets])

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of IDs to text, or to None if the list is null or has a null or out-of-range ID."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        out_of_range = (ids < 0) | (ids >= len(self.spellings))
        valid_mask = id_lists.is_valid().to_numpy(zero_copy_only=False) & (
            np.diff(lengths_to_offsets(out_of_range)[offsets]) == 0
        )
        text_bytes = self.spell(np.where(out_of_range, 0, ids), offsets).to_pylist()
        texts = (
            text.removeprefix(self._lead).decode(errors="replace")
            for text in text_bytes
        )
        return [text if is_valid else None for text, is_valid in zip(texts, valid_mask)]
