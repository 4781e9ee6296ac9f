"""Compute the CRC-32 of every word n-gram in a batch of texts using Arrow kernels.

Words are dictionary-encoded. An n-gram is represented by the index of its prefix and the index of its
last word, so each order is dictionary-encoded in turn and only distinct pairs are checksummed.

N-grams are never materialised as strings. CRC is linear, so the checksum of a concatenation is the first
string's checksum, advanced by one zero byte per byte of the second string, XORed with the second's checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A run of separators (any ASCII character except lowercase letters and digits) that does not start with a space.
_PUNCTUATION = r"[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F][\x00-\x2F\x3A-\x60\x7B-\x7F]*"
_CHECKSUM_BYTES = 4


class Ngrams(NamedTuple):
    """Hashed n-grams of one order. Text ``n`` has the checksums ``checksums[uses[bounds[n] : bounds[n + 1]]]``."""

    checksums: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray


def hashed_ngrams(texts: pa.Array, max_order: int) -> Iterator[Ngrams]:
    """Hash the space-joined n-grams of 1 to ``max_order`` words, lower-casing A to Z. Texts must be non-null."""
    words, text_indices = _words(texts)
    vocabulary = _ChecksumVocabulary(words.dictionary)
    word_ids = words.indices.to_numpy()
    word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    has_next_word = np.diff(text_indices, append=-1) == 0

    checksums = vocabulary.checksums
    ngram_ids = word_ids
    end_positions = np.arange(len(words))
    for order in range(max_order):
        if order:
            can_extend = has_next_word.take(end_positions)
            ngram_ids = ngram_ids[can_extend]
            end_positions = end_positions[can_extend] + 1
            pairs = pc.dictionary_encode(
                (ngram_ids.astype(np.int64) << 32) | word_ids.take(end_positions)
            )
            distinct_pairs = pairs.dictionary.to_numpy()
            checksums = vocabulary.extend(
                checksums.take(distinct_pairs >> 32), distinct_pairs & (2**32 - 1)
            )
            ngram_ids = pairs.indices.to_numpy()
        yield Ngrams(checksums, ngram_ids, np.searchsorted(end_positions, word_offsets))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, dictionary-encoded, and the index of each word's source text.

    Most words are followed by a single space, and a literal split is much faster than a regex split.
    """
    phrases = pc.split_pattern_regex(pc.ascii_lower(texts), _PUNCTUATION)
    token_lists = pc.split_pattern(pc.list_flatten(phrases), " ")
    tokens = pc.list_flatten(token_lists)
    is_word = pc.not_equal(tokens, "")
    text_indices = pc.list_parent_indices(phrases).take(
        pc.list_parent_indices(token_lists).filter(is_word)
    )
    return pc.dictionary_encode(tokens.filter(is_word)), text_indices.to_numpy()


class _ChecksumVocabulary:
    """The ``checksums`` of distinct words, with lookup tables for appending a word to an existing checksum."""

    def __init__(self, words: pa.Array) -> None:
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.checksums = np.fromiter(map(zlib.crc32, word_bytes), np.uint32)
        self._spaced = np.fromiter(
            map(zlib.crc32, word_bytes, repeat(zlib.crc32(b" "))), np.uint32
        )
        lengths = pc.dictionary_encode(pc.binary_length(words))
        self._tables = np.array(
            [_build_crc_shift_table(n + 1) for n in lengths.dictionary.to_pylist()],
            np.uint32,
        ).ravel()
        self._table_starts = (
            lengths.indices.to_numpy().astype(np.int64) * _CHECKSUM_BYTES * 256
        )

    def extend(self, checksums: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Extend each checksum with a space and the corresponding word in ``word_ids``."""
        extended = self._spaced.take(word_ids)
        table_offsets = self._table_starts.take(word_ids)
        for byte_index in range(_CHECKSUM_BYTES):
            extended ^= self._tables[256 * byte_index :].take(
                table_offsets + (checksums >> 8 * byte_index & 255)
            )
        return extended


@lru_cache(maxsize=1_024)
def _build_crc_shift_table(length: int) -> np.ndarray:
    """Build ``table[byte_index, value]``, the contribution of each checksum byte after ``length`` more bytes."""
    zeros = bytes(length)
    table = np.zeros((_CHECKSUM_BYTES, 256), np.uint32)
    zeros_crc = zlib.crc32(zeros)
    for byte_index, bit in np.ndindex(_CHECKSUM_BYTES, 8):
        contribution = zlib.crc32(zeros, 1 << 8 * byte_index + bit) ^ zeros_crc
        table[byte_index, 2**bit : 2 ** (bit + 1)] = (
            table[byte_index, : 2**bit] ^ contribution
        )
    return table
