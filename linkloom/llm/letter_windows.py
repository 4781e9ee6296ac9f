"""Sliding windows of letters, used to isolate abusive terms from the surrounding text.

A window is the lower-cased letters of one or more consecutive words, with separators removed. For example,
"listen,idiot", "i di ot" and "I.D.I.O.T" all contain the window "idiot", and phrases need no special
handling. In scripts without spaces, and in words longer than the window width, a window can start at any letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_by_cost,
    concat_ranges,
    find_run_offsets,
    mix64,
    unpack_bytes,
)

_WINDOWS_PER_BATCH = 2**16
# Thai to Myanmar, Khmer, and the Chinese and Japanese scripts.
_UNSPACED_SCRIPT_RANGES = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF))
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Windows:
    """A batch of windows. Window ``n``, from text ``texts[n]``, is ``letters[cuts[firsts[n]] : cuts[lasts[n]]]``."""

    letters: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    texts: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return self.cuts.take(self.firsts)

    @cached_property
    def stops(self) -> np.ndarray:
        return self.cuts.take(self.lasts)

    def by_text(self) -> Iterator[tuple[int, int, int]]:
        """Iterate over ``(text_index, start, stop)`` tuples giving each text's range of windows."""
        offsets = find_run_offsets(self.texts).tolist()
        return zip(self.texts[offsets[:-1]].tolist(), offsets, offsets[1:])

    def spell(self, index: int) -> str:
        return (
            self.letters[self.starts[index] : self.stops[index]]
            .tobytes()
            .decode("utf-32-le")
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each range of letters."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums.take(stops) - prefix_sums.take(starts))
            * inverse_powers.take(starts)
        ).view(np.int64)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
        powers, inverse_powers = (
            np.full(len(self.letters), base, np.uint64).cumprod() for base in bases
        )
        return (
            np.append(
                np.uint64(0), (mix64(self.letters.astype(np.uint64)) * powers).cumsum()
            ),
            inverse_powers,
        )


def iter_windows(texts: pa.Array, width: int) -> Iterator[Windows]:
    """Yield all windows of up to ``width`` letters, in order, in batches of bounded size."""
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        unpack_bytes(lowered)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    text_offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
    can_start = np.append(True, ~is_letter)
    unspaced = np.flatnonzero(
        np.any(
            [
                (code_points >= low) & (code_points <= high)
                for low, high in _UNSPACED_SCRIPT_RANGES
            ],
            axis=0,
        )
    )
    can_start[text_offsets] = can_start[unspaced] = can_start[unspaced + 1] = True
    letters = code_points[is_letter]
    is_boundary = np.append(can_start[:-1][is_letter], True)
    word_offsets = np.flatnonzero(is_boundary)
    letter_offsets = word_offsets[
        np.searchsorted(np.flatnonzero(can_start[:-1] & is_letter), text_offsets)
    ]
    is_long = np.diff(word_offsets) > width
    is_boundary[
        concat_ranges(word_offsets[:-1][is_long], np.diff(word_offsets)[is_long])
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    text_indices = offsets_to_row_indices(np.searchsorted(boundaries, letter_offsets))
    max_stops = (
        np.searchsorted(
            boundaries,
            np.minimum(boundaries[:-1] + width, letter_offsets[text_indices + 1]),
            "right",
        )
        - 1
    )
    counts = max_stops - np.arange(len(max_stops))
    for chunk in chunk_by_cost(counts, _WINDOWS_PER_BATCH):
        offsets = boundaries[chunk.start : max_stops[chunk.stop - 1] + 1]
        indices = np.arange(chunk.stop - chunk.start)
        start_indices = np.repeat(indices, counts[chunk])
        stop_indices = concat_ranges(indices + 1, counts[chunk])
        yield Windows(
            letters[offsets[0] : offsets[-1]],
            offsets - offsets[0],
            start_indices,
            stop_indices,
            text_indices[chunk].take(start_indices),
        )
