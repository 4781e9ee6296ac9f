"""The gap-weighted subsequence kernel (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002).

Similarity is measured by shared three-character subsequences, each discounted by a factor of ``decay``
per skipped character. This makes the kernel robust to insertions and deletions. One of the three
characters may be a boundary marker for the start or end of the string.

The kernel is normalized. A string with no repeated subsequence has the minimum norm for its length, so
prefix sums shared by a text's sliding windows give an upper bound on each window's score. Exact norms
are computed only for the few windows that could have the text's highest score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa

from linkloom.llm.letter_windows import Windows, iter_windows

NUM_SUBSEQUENCE_FEATURES = 2**20
# Placeholder for a letter that never matches another.
UNKNOWN_LETTER = "?"

_BOUNDARY_MARKER = ord("a") - 1
_BITS_PER_LETTER = 5
_HASH_MULTIPLIERS = np.uint32([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]])
_HASHED_BITS = 17
_HASHED_POSITION_FLAGS = np.uint32([[1], [2], [4]]) << _HASHED_BITS
_MIN_EIGENVALUE = 1e-3
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel that prunes low-weight subsequences skipping more than ``max_gap`` characters (Seewald, 2007)."""

    decay: float
    max_gap: int
    _patterns: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def features(self, string: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and normalized weight of each subsequence occurrence."""
        positions, weights = self._pattern(len(string))
        code_points = np.array(
            [_BOUNDARY_MARKER, *map(ord, string), _BOUNDARY_MARKER], np.uint32
        )
        indices = np.bitwise_xor.reduce(
            np.take_along_axis(_encode_characters(code_points), positions, axis=1)
        )
        norm = np.linalg.norm(
            np.bincount(np.unique(indices, return_inverse=True)[1], weights)
        )
        is_known = (code_points[positions] != ord(UNKNOWN_LETTER)).all(axis=0)
        return indices[is_known], (weights[is_known] / norm).astype(np.float32)

    def worst_windows(
        self, texts: pa.Array, width: int, weights: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return each text's maximum window score and the corresponding window.

        A score is the dot product of a window's features with ``weights``. The result is 0 and None if no
        score is positive, or negative infinity and None if the text has no letters.
        """
        max_scores = np.full(len(texts), -np.inf)
        top_windows = [None] * len(texts)

        @cache
        def score_window(window: str) -> float:
            indices, values = self.features(window)
            return values @ weights.take(indices)

        for windows in iter_windows(texts, width):
            upper_bounds = self._bounds(windows, weights)
            for text_idx, start, stop in windows.by_text():
                lower_bound = max(
                    score_window(
                        windows.spell(start + upper_bounds[start:stop].argmax())
                    ),
                    0,
                )
                candidates = start + np.flatnonzero(
                    upper_bounds[start:stop] > lower_bound * (1 - _ROUNDING_TOLERANCE)
                )
                max_scores[text_idx] = max(max_scores[text_idx], 0)
                for window in map(windows.spell, candidates):
                    if score_window(window) > max_scores[text_idx]:
                        max_scores[text_idx], top_windows[text_idx] = (
                            score_window(window),
                            window,
                        )
        return max_scores, top_windows

    def _bounds(self, windows: Windows, weights: np.ndarray) -> np.ndarray:
        """Bound each window's dot product with ``weights`` by assuming the minimum norm for its length."""
        (first, middle, last), offsets = (
            _encode_characters(windows.letters),
            windows.cuts,
        )
        # Row n holds prefix sums over subsequences spanning at most n steps: the amount to subtract for a
        # window that starts at each offset, and the amount to add for one that ends there.
        start_sums, end_sums = np.zeros((2, self.max_gap + 3, len(offsets)))
        for span in range(2, min(self.max_gap + 2, len(first)) + 1):
            outer_codes = first[:-span] ^ last[span:]
            span_starts = offsets - span
            start_codes = last.take(offsets + span - 1, mode="clip")
            end_codes = first.take(span_starts, mode="clip")
            inner_scores = start_scores = end_scores = 0
            for step in range(1, span):
                inner_scores += weights.take(outer_codes ^ middle[step : step - span])
                start_scores += weights.take(
                    start_codes ^ middle.take(offsets + step - 1, mode="clip")
                )
                end_scores += weights.take(
                    end_codes ^ middle.take(span_starts + step, mode="clip")
                )
            prefix_sums = np.append(0, np.cumsum(inner_scores, dtype=np.float64))
            discount = self.decay ** (span - 2)
            start_sums[span] = start_sums[span - 1] + discount * (
                prefix_sums.take(offsets, mode="clip") - start_scores
            )
            end_sums[span] = end_sums[span - 1] + discount * (
                prefix_sums.take(span_starts, mode="clip") + end_scores
            )
        lengths = windows.stops - windows.starts
        row_starts = np.minimum(lengths, self.max_gap + 2) * len(offsets)
        norms = np.array(
            [
                max(np.linalg.norm(self._pattern(length)[1]), 1)
                for length in range(lengths.max() + 1)
            ]
        )
        return (
            end_sums.take(row_starts + windows.lasts)
            - start_sums.take(row_starts + windows.firsts)
        ) / norms.take(lengths)

    def _pattern(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each subsequence's three positions and weight, for ``length`` letters plus boundary markers."""
        if length not in self._patterns:
            triples = [
                (start, start + step, start + span)
                for span in range(2, min(self.max_gap + 2, length) + 1)
                for step in range(1, span)
                for start in range(length + 2 - span)
            ]
            positions = np.array(triples, np.intp).reshape(-1, 3).T
            self._patterns[length] = positions, self.decay ** (
                positions[2] - positions[0] - 2.0
            )
        return self._patterns[length]


def _encode_characters(code_points: np.ndarray) -> np.ndarray:
    """Return each character's contribution to a feature index in the first, middle and last position.

    Subsequences of the boundary marker and a to z get unique indices; all others use feature hashing.
    """
    ordinals = code_points - np.uint32(_BOUNDARY_MARKER)
    codes = ordinals.astype(np.intp) << np.array(
        [[2 * _BITS_PER_LETTER], [_BITS_PER_LETTER], [0]]
    )
    to_hash = np.flatnonzero(ordinals > ord("z") - _BOUNDARY_MARKER)
    codes[:, to_hash] = (
        code_points.take(to_hash) * _HASH_MULTIPLIERS >> (32 - _HASHED_BITS)
        | _HASHED_POSITION_FLAGS
    )
    return codes


class NystromMap:
    """Nystrom feature map that approximates the kernel in the span of the landmarks (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]) -> None:
        self._kernel = kernel
        features = list(map(kernel.features, landmarks))
        self.landmarks = landmarks
        self._coordinates: dict[str, np.ndarray] = {}
        self._used = np.unique(np.concatenate([indices for indices, _ in features]))
        # Subsequences that appear in no landmark map to an extra row of zeros.
        self._rows = np.full(NUM_SUBSEQUENCE_FEATURES, len(self._used))
        self._rows[self._used] = np.arange(len(self._used))
        self._table = np.zeros((len(self._used) + 1, len(landmarks)), np.float32)
        for column, (indices, weights) in zip(self._table.T, features):
            np.add.at(column, self._rows[indices], weights)
        eigvals, eigvecs = np.linalg.eigh(self.similarities(landmarks))
        self._inverse_root = eigvecs[:, eigvals > _MIN_EIGENVALUE] / np.sqrt(
            eigvals[eigvals > _MIN_EIGENVALUE]
        )

    def similarities(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        features = map(self._kernel.features, strings)
        rows = (
            weights @ self._table[self._rows[indices]] for indices, weights in features
        )
        return np.fromiter(rows, (np.float32, self._table.shape[1:]), len(strings))

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        """Return one embedding row per string, cached because training requests them repeatedly."""
        uncached = [string for string in strings if string not in self._coordinates]
        self._coordinates.update(
            zip(uncached, self.similarities(uncached) @ self._inverse_root)
        )
        return np.array([self._coordinates[string] for string in strings])

    def weights(self, coef: np.ndarray) -> np.ndarray:
        """Convert coefficients in the embedding space to one weight per subsequence."""
        return (self._table @ (self._inverse_root @ coef).astype(np.float32)).take(
            self._rows
        )
