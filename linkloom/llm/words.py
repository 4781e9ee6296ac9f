"""Tokenize batches of texts, dictionary-encoding the words so that each distinct word is scored only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import lengths_to_offsets, unpack_bytes


@dataclass(frozen=True)
class TokenizedTexts:
    """``spellings[uses[bounds[n] : bounds[n + 1]]]`` are the words of text ``n``, in order."""

    spellings: pa.Array
    uses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on whitespace, lowercase the tokens, strip non-letters and drop empty tokens."""
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"\PL+", ""
        ).cast(pa.string())
        encoded_words = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        word_ids = encoded_words.indices.fill_null(-1).to_numpy()[
            tokens.indices.to_numpy()
        ]
        offsets = token_lists.offsets.to_numpy()
        dropped_counts = np.searchsorted(np.flatnonzero(word_ids < 0), offsets)
        return cls(
            encoded_words.dictionary, word_ids[word_ids >= 0], offsets - dropped_counts
        )


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and per-word offsets."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    text = unpack_bytes(padded)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def extend_hash(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Update each 32-bit string hash with one more character. The high bits are the best mixed."""
    return (hashes ^ (hashes >> 15) ^ code_points) * np.uint32(0x9E3779B1)
