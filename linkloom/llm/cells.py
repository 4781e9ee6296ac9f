"""Data-dependent LSH (after Andoni and Razenshteyn, 2015): partition the sphere into separately hashed cells.

Vectors with a common direction collide in the same buckets, although few of them are near duplicates.
Subtracting their mean spreads them out. A dense spherical cap therefore becomes a cell in which vectors
are centred before hashing. Centring also widens the angle of a matching pair, especially close to the
mean, so the number of tables a vector is hashed into depends on its distance from the mean. The few
vectors closest to the mean are near all the others, and form a single-bucket cell.

A cap's bucket count grows linearly with its vector count, and its table count with about the fourth root.
A cap extends only slightly beyond its cluster, which limits replication from other cells. Nested clusters,
such as topics with a common mean, get their own caps.

A vector's primary (home) cell is the first cell that contains it, and a pair is assigned to the earlier of
its two primary cells. A vector is therefore also replicated to every earlier cell within the linking angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from linkloom.llm.cross_polytope import CrossPolytopeHash, normalize_rows

_CLUSTER_COSINE = 0.45
# Set a cap's boundary slightly beyond a quantile of the sampled angles, so that outliers do not widen it.
_RIM_QUANTILE, _RIM_FACTOR = 0.9, 1.2
_MIN_SAMPLES_PER_CAP = 10
# Table counts are computed at these cosines between centred vectors; below the first, hashing is not worthwhile.
_CENTRED_COSINES = (0.5, 0.6, 0.7, 0.8, 0.9, 0.97)
# Centred vectors need many tables, so a higher load factor is cheaper than finer hashes.
_CENTRED_SPARSITY = 4
_TABLES_PER_BATCH = 16
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cell:
    """The unit vectors within ``angle`` of ``mean``, or the whole sphere if ``mean`` is None.

    A cell without ``hashing`` is a single bucket. ``tables`` holds the number of tables that centred
    pairs need at each of ``_CENTRED_COSINES``.
    """

    mean: np.ndarray | None = None
    angle: float = math.pi
    hashing: CrossPolytopeHash | None = None
    tables: tuple[int, ...] = ()

    @classmethod
    def around(cls, cluster: np.ndarray, min_angle: float) -> Cell:
        """Fit a spherical cap to a sample of a cluster's unit vectors."""
        mean = cluster.mean(axis=0)
        angles = np.arccos(np.clip(cluster @ mean / np.linalg.norm(mean), -1, 1))
        return cls(
            mean,
            max(_RIM_FACTOR * float(np.quantile(angles, _RIM_QUANTILE)), min_angle),
        )

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors if self.mean is None else vectors - self.mean

    def sized_for(self, vector_count: int, recall: float) -> Cell:
        """Return a copy of this hashed cap with enough buckets for ``vector_count`` and tables for ``recall``."""
        dim, probes = len(self.mean), self.hashing.probes
        # Recall is measured for each size, so round to a power of two to let similar caps share the estimate.
        bucket_count = 2 ** round(math.log2(_CENTRED_SPARSITY * probes * vector_count))
        hasher = CrossPolytopeHash.of_size(bucket_count, dim, probes, self.hashing.seed)
        tables = tuple(
            hasher.tables_for(dim, cosine, recall) for cosine in _CENTRED_COSINES
        )
        return replace(self, hashing=hasher, tables=tables)

    def holds(self, vectors: np.ndarray, margin: float = 0.0) -> np.ndarray:
        """Return a mask of the unit vectors that are in the cell, or within the angle ``margin`` of it."""
        if self.mean is None or len(self.mean) != vectors.shape[1]:
            return np.full(len(vectors), self.mean is None)
        # Sum row by row so that a vector's result is identical regardless of batching.
        dot_products = (vectors * self.mean).sum(axis=1)
        return dot_products >= np.linalg.norm(self.mean) * math.cos(
            min(self.angle + margin, math.pi)
        )

    def table_counts(self, vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return the table count each vector needs to find neighbours within ``distance`` that are nearer the mean."""
        if not self.tables:
            return np.full(len(vectors), self.hashing.tables if self.hashing else 1)
        radii = np.maximum(np.linalg.norm(vectors - self.mean, axis=1), distance)
        # Worst case: the neighbour at the widest angle after centring, among those outside the single-bucket cell.
        neighbor_radii = np.maximum(np.sqrt(radii**2 - distance**2), distance)
        cosines = (radii**2 + neighbor_radii**2 - distance**2) / (
            2 * radii * neighbor_radii
        )
        return np.ceil(
            np.exp(np.interp(cosines, _CENTRED_COSINES, np.log(self.tables)))
        ).astype(np.int64)

    def buckets(self, vectors: np.ndarray, tables: range, cell_id: int) -> np.ndarray:
        """Return the bucket ids in cell ``cell_id``, with shape ``(vectors, tables, probes)``."""
        if not self.hashing:
            return np.full((len(vectors), len(tables), 1), cell_id)
        hasher = replace(self.hashing, seed=self.hashing.seed + cell_id)
        return hasher.buckets(self.centred(vectors), tables).reshape(
            len(vectors), len(tables), -1
        )


@dataclass(frozen=True)
class CellIndex:
    """Ordered cells, the last of which covers the whole sphere. ``min_cosine`` is the match threshold."""

    cells: tuple[Cell, ...]
    min_cosine: float

    @property
    def distance(self) -> float:
        """The maximum Euclidean distance between the unit vectors of a matching pair."""
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_TOLERANCE

    @property
    def linking_angle(self) -> float:
        return math.acos(self.min_cosine) + _ROUNDING_TOLERANCE

    @property
    def is_tuned(self) -> bool:
        return all(cell.tables for cell in self.cells[:-1] if cell.hashing)

    def caps_around(self, sample: np.ndarray) -> Iterator[tuple[int, Cell]]:
        """Yield ``(parent cell id, cap)`` for each cluster in a sample of unit vectors.

        Near duplicates are handled first: they would skew a wider cluster's mean towards themselves and
        end up near all of its vectors.
        """
        primary_cells = self.homes(sample)
        for cell_id in np.unique(primary_cells).tolist():
            vectors = sample[primary_cells == cell_id]
            centred = normalize_rows(self.cells[cell_id].centred(vectors))
            is_unassigned = np.ones(len(vectors), bool)
            for adjacency in (
                vectors @ vectors.T >= self.min_cosine,
                centred @ centred.T >= _CLUSTER_COSINE,
            ):
                while (
                    cluster_mask := _find_largest_cluster(adjacency, is_unassigned)
                ) is not None:
                    cap = Cell.around(vectors[cluster_mask], self.linking_angle / 2)
                    is_unassigned &= ~(cluster_mask | cap.holds(vectors))
                    yield cell_id, cap

    def with_caps(self, caps: Sequence[tuple[int, Cell]]) -> CellIndex:
        """Insert each cap before its parent cell, as a single-bucket core and a ring to be sized by :meth:`tuned`."""
        cells = [[cell] for cell in self.cells]
        for cell_id, cap in caps:
            core_cosine = (1 + cap.mean @ cap.mean - self.distance**2) / (
                2 * np.linalg.norm(cap.mean)
            )
            core = replace(cap, angle=math.acos(np.clip(core_cosine, -1, 1)))
            ring = replace(cap, hashing=self.cells[-1].hashing)
            cells[cell_id][-1:-1] = [core, ring] if core.angle < cap.angle else [cap]
        return replace(self, cells=tuple(chain.from_iterable(cells)))

    def tuned(self, cell_sizes: Mapping[int, int], recall: float) -> CellIndex:
        """Size each cap's hash by the number of vectors assigned to it, and drop empty caps."""
        non_empty = (
            (cell, cell_sizes[cell_id])
            for cell_id, cell in enumerate(self.cells[:-1])
            if cell_id in cell_sizes
        )
        cells = (
            cell.sized_for(count, recall) if cell.hashing else cell
            for cell, count in non_empty
        )
        return replace(self, cells=(*cells, self.cells[-1]))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmax([cell.holds(vectors) for cell in self.cells], axis=0)

    def entries(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of index entries as parallel arrays: row, cell, table, bucket and replica flag."""
        primary_cells = self.homes(vectors)
        for cell_id, cell in enumerate(self.cells):
            members = np.flatnonzero(
                (primary_cells >= cell_id) & cell.holds(vectors, self.linking_angle)
            )
            counts = (
                cell.table_counts(vectors[members], self.distance)
                if len(members)
                else members
            )
            for tables in _table_batches(counts.max(initial=0)):
                rows = members[counts > tables.start]
                required_tables = counts[counts > tables.start]
                buckets = cell.buckets(vectors[rows], tables, cell_id)
                row, table, _ = indices = np.nonzero(
                    np.broadcast_to(
                        (required_tables[:, None] > tables)[..., None], buckets.shape
                    )
                )
                rows = rows[row]
                yield rows, np.full(len(rows), cell_id), tables.start + table, buckets[
                    indices
                ], primary_cells[rows] > cell_id

    def first_shared(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray, table_count: int
    ) -> np.ndarray:
        """Return each row pair's smallest shared bucket id, from the first table of its cell where they collide.

        The result is -1 for pairs with no collision in the first ``table_count`` tables.
        """
        primary_cells = self.homes(vectors)
        shared_buckets = np.full(len(left), -1)
        pair_cells = np.minimum(primary_cells[left], primary_cells[right])
        for cell_id in np.unique(pair_cells).tolist():
            pending = np.flatnonzero(pair_cells == cell_id)
            for table_batch in _table_batches(table_count):
                if not len(pending):
                    break
                is_needed = (
                    np.bincount(
                        np.append(left[pending], right[pending]), minlength=len(vectors)
                    )
                    > 0
                )
                compact_indices = np.cumsum(is_needed) - 1
                for table in (
                    self.cells[cell_id]
                    .buckets(vectors[is_needed], table_batch, cell_id)
                    .transpose(1, 0, 2)
                ):
                    left_buckets, right_buckets = (
                        table[compact_indices[left[pending]]],
                        table[compact_indices[right[pending]]],
                    )
                    is_shared = np.logical_or.reduce(
                        [left_buckets == probe[:, None] for probe in right_buckets.T]
                    )
                    collided = is_shared.any(axis=1)
                    shared_buckets[pending[collided]] = left_buckets[collided].min(
                        axis=1,
                        where=is_shared[collided],
                        initial=np.iinfo(np.int64).max,
                    )
                    pending = pending[~collided]
        return shared_buckets


def find_cluster_centroids(vectors: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """Return the centroids of the clusters in a sample of unit vectors, largest cluster first.

    A cluster consists of the vectors with a similarity of at least ``min_cosine`` to one sampled vector.
    """
    adjacency = vectors @ vectors.T >= min_cosine
    is_unassigned = np.ones(len(vectors), bool)
    centroids = []
    while (cluster_mask := _find_largest_cluster(adjacency, is_unassigned)) is not None:
        centroids.append(vectors[cluster_mask].mean(axis=0))
        is_unassigned &= ~cluster_mask
    return centroids


def _find_largest_cluster(
    adjacency: np.ndarray, is_unassigned: np.ndarray
) -> np.ndarray | None:
    """Return a mask of the largest set of unassigned neighbours of any row, or None if it is too small."""
    clusters = adjacency & is_unassigned
    sizes = np.count_nonzero(clusters, axis=1)
    return (
        clusters[sizes.argmax()]
        if sizes.max(initial=0) >= _MIN_SAMPLES_PER_CAP
        else None
    )


def _table_batches(count: int) -> Iterator[range]:
    return (
        range(start, min(start + _TABLES_PER_BATCH, count))
        for start in range(0, count, _TABLES_PER_BATCH)
    )
