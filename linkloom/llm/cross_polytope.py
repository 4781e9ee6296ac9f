"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is rotated by three rounds of random sign flips and fast Hadamard transforms. Its hash is the nearest
vertex of the cross-polytope: the largest coordinate by magnitude, with its sign. A table combines several hashes.

Each additional hash multiplies the bucket count by twice the dimension. Where that step is too coarse, a table
splits the rotated coordinates across smaller polytopes, so that its size can scale with the number of vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from linkloom.llm.arrays import chunk_by_cost, mix64

_MIN_PADDED_DIM = 64
_ROTATION_ROUNDS = 3
_NEAREST_VERTICES = 3
_BUCKETS_PER_ENTRY = 32
_TRIAL_PAIRS = 1_000
_MIN_TRIAL_COLLISIONS = 200
_MAX_TRIALS = 100
_CHUNK_COORDINATES = 2**17
_COLLISION_PROBABILITY_CACHE: dict[tuple[CrossPolytopeHash, int, float], float] = {}


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with ``tables`` tables, each using ``hashes`` hashes and ``probes`` buckets per vector.

    Each hash uses ``axes`` rotated coordinates, or a full rotation if ``axes`` is None.
    """

    tables: int
    hashes: int
    probes: int
    seed: int
    axes: int | None = None

    @classmethod
    def tuned(
        cls, count: int, dim: int, cosine: float, recall: float, probes: int, seed: int
    ) -> CrossPolytopeHash:
        """Choose enough full rotations to limit random collisions among ``count`` vectors, and tables for ``recall``.

        ``recall`` is the probability that two vectors at exactly ``cosine`` share a bucket; it is higher
        for more similar pairs.
        """
        hasher = replace(
            cls.of_size(_BUCKETS_PER_ENTRY * probes * max(count, 1), dim, probes, seed),
            axes=None,
        )
        return replace(hasher, tables=hasher.tables_for(dim, cosine, recall))

    @classmethod
    def of_size(
        cls, min_buckets: int, dim: int, probes: int, seed: int
    ) -> CrossPolytopeHash:
        """Create a single table with ``min_buckets`` buckets or slightly more, using few equal-sized hashes."""
        hashes = math.ceil(
            max(
                math.log(min_buckets, 2 * _padded_dim(dim)),
                (probes - 1) / (_NEAREST_VERTICES - 1),
            )
        )
        return cls(
            1,
            hashes,
            probes,
            seed,
            max(math.ceil(min_buckets ** (1 / hashes) / 2), _NEAREST_VERTICES),
        )

    def tables_for(self, dim: int, cosine: float, recall: float) -> int:
        """Return the number of tables needed for two vectors at ``cosine`` to collide with probability ``recall``."""
        probability = _estimate_collision_probability(
            replace(self, tables=1, seed=0), _padded_dim(dim), cosine
        )
        return math.ceil(math.log(1 - recall, 1 - probability))

    def buckets(self, vectors: np.ndarray, tables: range | None = None) -> np.ndarray:
        """Return each vector's ``probes`` bucket ids in each of the given tables (all tables by default)."""
        (count, dim), tables = vectors.shape, tables or range(self.tables)
        width = _padded_dim(dim)
        axes = self.axes or width
        rotation_seeds = self._names(tables, math.ceil(self.hashes * axes / width), dim)
        random_bits = mix64(
            rotation_seeds
            + np.arange(_ROTATION_ROUNDS * width, dtype=np.uint64).reshape(
                _ROTATION_ROUNDS, -1, 1
            )
        )
        signs = np.where(random_bits >> 63, np.float32(-1), np.float32(1))[..., None]
        hash_salts = mix64(~self._names(tables, self.hashes, dim))
        bucket_chunks = []
        for chunk in chunk_by_cost(np.full(count, signs[0].size), _CHUNK_COORDINATES):
            rotated = _rotate(vectors[chunk], signs).reshape(
                chunk.stop - chunk.start, len(tables), -1
            )
            subvectors = rotated[..., : self.hashes * axes].reshape(
                -1, len(tables), self.hashes, axes
            )
            bucket_chunks.append(self._probe(subvectors, hash_salts))
        return np.concatenate(bucket_chunks)

    def _names(self, tables: range, per_table: int, dim: int) -> np.ndarray:
        indices = np.arange(
            tables.start * per_table, tables.stop * per_table, dtype=np.uint64
        )
        return mix64(
            indices + mix64(np.uint64([dim << 32]) + np.uint64(self.seed % 2**64))
        )

    def _probe(self, rotated: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Return the primary bucket, then the probe buckets that replace one vertex with a close alternative."""
        magnitudes, nearest = np.abs(rotated), []
        for _ in range(_NEAREST_VERTICES):
            nearest.append(magnitudes.argmax(axis=3, keepdims=True))
            np.put_along_axis(magnitudes, nearest[-1], -1, axis=3)
        axes = np.concatenate(nearest, axis=3)
        values = np.take_along_axis(rotated, axes, axis=3)
        codes = mix64(
            names.reshape(-1, self.hashes, 1)
            + (2 * axes + (values < 0)).astype(np.uint64)
        )
        primary = codes[..., 0].sum(axis=2, keepdims=True)
        flat_shape = (*rotated.shape[:2], -1)
        probe_costs = (np.abs(values[..., :1]) - np.abs(values[..., 1:])).reshape(
            flat_shape
        )
        best_probes = probe_costs.argsort(axis=2, kind="stable")[..., : self.probes - 1]
        deltas = np.take_along_axis(
            (codes[..., 1:] - codes[..., :1]).reshape(flat_shape), best_probes, axis=2
        )
        return (
            np.concatenate([primary, primary + deltas], axis=2)
            .reshape(len(rotated), -1)
            .view(np.int64)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose size must be a power of two."""
    shape = values.shape
    for level in range(shape[0].bit_length() - 1):
        halves = values.reshape(2**level, 2, -1)
        values = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=values[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=values[:, 1])
    return values.reshape(shape)


def _estimate_collision_probability(
    hasher: CrossPolytopeHash, width: int, cosine: float
) -> float:
    """Return a Monte Carlo estimate of the single-table collision probability, reduced by its standard error."""
    if (key := (hasher, width, cosine)) not in _COLLISION_PROBABILITY_CACHE:
        rng = np.random.default_rng(0)
        left, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, width))
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right, collisions, trials = (
            cosine * left + math.sqrt(1 - cosine**2) * orthogonal,
            1,
            0,
        )
        while collisions < _MIN_TRIAL_COLLISIONS and trials < _MAX_TRIALS:
            left_buckets, right_buckets = (
                hasher.buckets(side, range(trials, trials + 1))
                for side in (left, right)
            )
            collisions, trials = (
                collisions
                + (left_buckets[:, :, None] == right_buckets[:, None, :])
                .any(axis=(1, 2))
                .sum(),
                trials + 1,
            )
        probability = collisions / (trials * _TRIAL_PAIRS + 2)
        _COLLISION_PROBABILITY_CACHE[key] = probability / (
            1 + math.sqrt((1 - probability) / collisions)
        )
    return _COLLISION_PROBABILITY_CACHE[key]


def _padded_dim(dim: int) -> int:
    return max(_MIN_PADDED_DIM, 1 << (dim - 1).bit_length())


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every rotation to every row, returning an array of shape ``(rows, rotations, coordinates)``."""
    values = np.zeros((signs.shape[1], 1, len(vectors)), np.float32)
    values[: vectors.shape[1], 0] = vectors.T
    for round_signs in signs:
        values = hadamard_transform(values * round_signs)
    return np.ascontiguousarray(values.T)
