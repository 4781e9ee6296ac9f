"""Recompression (Jeż, 2015): a parse that gives identical word sequences identical interior symbols.

Each round replaces runs of one symbol, then pairs of a left and a right symbol, with new symbols. A
symbol's name is a hash of its children, and one bit of a hash of that name marks it as left or right in
each round, so all tasks agree on both without a shared dictionary.

The parse near the ends of a sequence depends on the surrounding words. Each symbol therefore tracks its
context: the span of words that guarantees the parse produces that symbol at that position, in any text.
A symbol is interior to a window of words if the window contains its entire context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from linkloom.llm.arrays import mix64

# A round pairs up half of the symbols, on average.
_GROWTH_PER_ROUND = 4 / 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An anchor spanning a quarter of its window rarely repeats by chance and leaves room for its context.
_ANCHORS_PER_WINDOW = 4
_WINDOWS_PER_PASSAGE = 2
_MAX_RANKED_WORDS = 2**7 - 1


@dataclass(frozen=True)
class Symbols:
    """Parallel arrays of symbols, where symbol ``n`` covers the word range ``[starts[n], stops[n])``.

    Its context is ``[context_starts[n], context_stops[n])``. For a symbol at either end of a text, the
    context extends past the text boundary.
    """

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    context_starts: np.ndarray
    context_stops: np.ndarray

    @classmethod
    def concatenate(cls, parts: list[Symbols]) -> Symbols:
        return cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(
            *(getattr(self, field.name).take(indices) for field in fields(self))
        )


class Parse:
    """The current ``symbols`` of a batch of texts, initialized from 64-bit word hashes and text offsets."""

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray) -> None:
        positions = np.arange(len(word_hashes), dtype=np.int32)
        self.symbols = Symbols(
            word_hashes, positions, positions + 1, positions - 1, positions + 2
        )
        self._words = word_hashes
        self._is_inner = np.ones(len(word_hashes) + 1, bool)
        self._is_inner[offsets] = False

    def rounds(self, count: int) -> Iterator[Symbols]:
        """Compress runs and then pairs ``count`` times, yielding the symbols created by each step."""
        for round_index in range(count):
            yield self._compress_runs()
            yield self._compress_pairs(round_index)

    def _compress_runs(self) -> Symbols:
        symbols, word_hashes = self.symbols, self._words
        firsts, lasts = self._groups(symbols.names[:-1] == symbols.names[1:])
        # The adjacent word is usually enough to detect a run boundary. Otherwise the adjacent symbol is needed.
        needs_left = word_hashes.take(symbols.starts - 1) == word_hashes.take(
            symbols.stops - 1
        )
        needs_right = word_hashes.take(symbols.stops, mode="clip") == word_hashes.take(
            symbols.starts
        )
        run_lengths = (lasts - firsts + 1).view(np.uint64)
        return self._merge(firsts, lasts, run_lengths, needs_left, needs_right)

    def _compress_pairs(self, round_index: int) -> Symbols:
        names = self.symbols.names
        is_left = mix64(names + np.uint64(round_index)).view(np.int64) < 0
        firsts, lasts = self._groups(is_left[:-1] & ~is_left[1:])
        return self._merge(firsts, lasts, names.take(lasts), ~is_left, is_left)

    def _groups(self, merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last symbol index of each merge group; groups never cross text boundaries."""
        breaks = np.flatnonzero(
            ~(merges_with_next & self._is_inner.take(self.symbols.stops[:-1]))
        )
        return np.append(0, breaks + 1), np.append(breaks, len(merges_with_next))

    def _merge(
        self,
        firsts: np.ndarray,
        lasts: np.ndarray,
        suffix_keys: np.ndarray,
        needs_left: np.ndarray,
        needs_right: np.ndarray,
    ) -> Symbols:
        """Merge each multi-symbol group and return the new symbols.

        A new name hashes the group's first symbol with its suffix key (the run length or right symbol's
        name). A group inherits the context of any neighbour that its boundary depends on.
        """
        previous = self.symbols
        merged_indices = np.flatnonzero(firsts < lasts)
        names = previous.names.take(firsts)
        names[merged_indices] = mix64(
            names.take(merged_indices) * _ODD_MULTIPLIER
            + suffix_keys.take(merged_indices)
        )
        self.symbols = Symbols(
            names,
            previous.starts.take(firsts),
            previous.stops.take(lasts),
            previous.context_starts.take(firsts - needs_left.take(firsts), mode="clip"),
            previous.context_stops.take(lasts + needs_right.take(lasts), mode="clip"),
        )
        return self.symbols.take(merged_indices)


@dataclass(frozen=True)
class Anchoring:
    """All windows in a batch of texts, indexed by first word and grouped into ranges that share an anchor.

    Range ``n`` has ``windows[n]`` windows starting at ``firsts[n]``, and its anchor hash is ``names[n]``.
    Identical windows at different positions fall in different ranges with the same anchor hash.
    ``passages`` holds the offsets of the groups of ranges that start within the same top-level symbol.
    """

    names: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> Anchoring:
        """Anchor each ``width``-word window on its best interior symbol, falling back to its first word."""
        starts = np.flatnonzero(
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
            >= width
        )
        if not len(starts):
            return cls(word_hashes[:0], starts, starts, np.zeros(1, np.int64))
        parse = Parse(word_hashes, offsets)
        steps = parse.rounds(
            math.ceil(math.log(_WINDOWS_PER_PASSAGE * width, _GROWTH_PER_ROUND))
        )
        interior = Symbols.concatenate(
            [
                merged.take(
                    np.flatnonzero(
                        merged.context_stops - merged.context_starts <= width
                    )
                )
                for merged in steps
            ]
        )
        anchors = _select_anchor_symbols(interior, len(word_hashes), width).take(starts)
        anchors = np.where(anchors < 0, len(interior.names) + starts, anchors)
        range_offsets = np.flatnonzero(
            (np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1)
        )
        firsts = starts.take(range_offsets)
        top_level_indices = np.searchsorted(parse.symbols.starts, firsts, "right")
        return cls(
            np.append(interior.names, word_hashes).take(anchors.take(range_offsets)),
            firsts,
            np.diff(range_offsets, append=len(starts)),
            np.flatnonzero(np.diff(top_level_indices, prepend=-1, append=-1)),
        )


def _select_anchor_symbols(symbols: Symbols, num_words: int, width: int) -> np.ndarray:
    """Return the index of the best interior symbol for the window at each word, or -1 if there is none.

    Symbols are ranked by length, capped at a target, then by narrowest context, to cover many windows.
    Ties are broken by name, then by index; identical windows index their symbols in the same order.
    """
    target_length = min(-(-width // _ANCHORS_PER_WINDOW), _MAX_RANKED_WORDS)
    slack = np.minimum(
        width - (symbols.context_stops - symbols.context_starts), _MAX_RANKED_WORDS
    )
    scores = (
        np.minimum(symbols.stops - symbols.starts, target_length) << 7 | slack
    ).astype(np.int64)
    ranks = (
        scores << 48
        | (symbols.names >> 48).view(np.int64) << 32
        | np.arange(len(scores))
    )
    in_bounds = (symbols.context_starts >= 0) & (symbols.context_stops <= num_words)
    first_windows = np.maximum(symbols.context_stops[in_bounds] - width, 0)
    best_ranks = _covering_maxima(
        first_windows,
        symbols.context_starts[in_bounds] + 1,
        ranks[in_bounds],
        num_words,
    )
    return np.where(best_ranks > 0, best_ranks & (2**32 - 1), -1)


def _covering_maxima(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the largest positive value whose range covers each of ``size`` positions, or 0 if none does.

    Each range is split into two overlapping blocks of power-of-two length, which are halved level by level.
    """
    levels = np.frexp(stops - starts)[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        range_indices = np.flatnonzero(levels == level)
        block_size = 2**level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts.take(range_indices), values.take(range_indices))
        np.maximum.at(
            maxima, stops.take(range_indices) - block_size, values.take(range_indices)
        )
    return maxima
