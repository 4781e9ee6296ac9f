"""Find near-duplicate embeddings using multiprobe cross-polytope LSH with exact pair verification.

Identical vectors are hashed once. Bucket entries are shuffled without their vectors, which are joined back only
for buckets with multiple members. A pair that collides in several buckets is counted only in the first. A
vector's bucket list can be larger than the vector, so it is recomputed for similar pairs instead of shuffled.

When buckets are found to be dense, for example because embeddings share a mean direction, their vectors are
centred and rehashed in dedicated cells, whose bucket sizes are checked in turn. Pairs are always
verified on the original vectors.

A large cluster of near duplicates would make verification quadratic. By the triangle inequality, vectors
within half the threshold angle of a centre are all linked, so links within such a clique are counted without
pairwise comparison. Centres come from a bounded sample; every vector is still hashed and compared with all its
other candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import chunk_by_size
from linkloom.llm.cells import CellIndex, Cell, find_cluster_centroids
from linkloom.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from linkloom.llm.rows import add_computed_columns, sample_by_lowest_hash, map_batches
from linkloom.llm.tiles import (
    TileBatch,
    compare_in_tiles,
    find_local_components,
    with_cluster_leaders,
)
from linkloom.plans.skew import find_hot_keys, lookup_join, salted_join
from linkloom.plans.workspace import Workspace, materialize_and_count, measure, store
from linkloom.validation import require_integer, require_fraction

MIN_COSINE = 0.95

_BLOCK_ROWS = 512
_CHUNK_COORDINATES = 2**17
_CENTRE_SAMPLE_ROWS = 2_000
_DENSE_BUCKET_ROWS = 16
_CROSS_CELL_MARKER = 2**31 - 1
_ROUNDING_TOLERANCE = 1e-9
_CELL_ASSIGNMENT_SCHEMA = "home int, bucket bigint"
_INDEX_ENTRY_SCHEMA = (
    "id bigint, cell int, table int, bucket bigint, is_visit boolean, clique int"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 0,
    block_rows: int = _BLOCK_ROWS,
    max_caps: int = 500,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``, if any.

    Candidate pairs with cosine similarity of at least ``min_cosine`` are linked. ``recall`` is the probability of
    finding a pair exactly at that threshold. ``component_id`` is the smallest ``vec_id`` in the connected component,
    and ``kept`` is true if it equals the row's id. Up to ``max_caps`` dense spherical caps are rehashed; buckets
    that remain dense are compared exhaustively, in tiles of ``block_rows``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other and get identical results. A null
    ``vec_id`` is used as the component id only if the component has no other id. Other columns are ignored.
    """
    require_fraction("min_cosine", min_cosine)
    if not 0 < recall < 1:
        raise ValueError(f"recall must be above 0 and below 1, not {recall!r}")
    require_integer("probes", probes, minimum=1)
    require_integer("block_rows", block_rows, minimum=1)
    require_integer("max_caps", max_caps)
    # NaN sorts above infinity, so the upper bound rejects it too. The two hashes form a 128-bit fingerprint.
    min_expr = "array_min(embedding)"
    max_expr = "array_max(embedding)"
    keyed = vectors.selectExpr(
        "vec_id",
        "embedding",
        f"""CASE WHEN size(array_compact(embedding)) = size(embedding) AND ({min_expr} != 0 OR {max_expr} != 0)
                AND {min_expr} > double('-inf') AND {max_expr} < double('inf')
            THEN struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b) END AS content""",
    )
    fingerprints, row_count = materialize_and_count(store, keyed.drop("embedding"))
    with Workspace(vectors.sparkSession) as workspace:
        distinct = keyed.filter("content IS NOT NULL").groupBy("content")
        distinct = distinct.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        )
        distinct, distinct_count = materialize_and_count(
            workspace.store, distinct.withColumn("id", F.monotonically_increasing_id())
        )
        sample = _sample(distinct, distinct_count)
        centres = normalize_rows(
            np.reshape(
                find_cluster_centroids(sample, min_cosine), (-1, sample.shape[1])
            )
        )
        hasher = CrossPolytopeHash.tuned(
            distinct_count, sample.shape[1], min_cosine, recall, probes, seed
        )
        atlas = _refine_cell_index(
            distinct,
            CellIndex((Cell(hashing=hasher),), min_cosine),
            recall,
            max_caps,
            workspace,
        )
        build_entries = partial(_build_index_entries, atlas=atlas, centres=centres)
        entries = workspace.store(
            map_batches(
                distinct.select("id", "embedding"), build_entries, _INDEX_ENTRY_SCHEMA
            )
        )
        clique_members = workspace.store(
            entries.filter("table = 0 AND clique > 0").select("id", "clique").distinct()
        )
        verified = compare_in_tiles(
            _select_candidate_entries(entries, workspace),
            partial(_verify_candidates, atlas=atlas, centres=centres),
            "id bigint, root bigint, partners bigint",
            block_rows,
            distinct.select("id", "embedding", "copies"),
        )
        matches = workspace.store(
            verified.unionByName(
                _build_clique_links(clique_members.join(distinct, "id"))
            )
        )
        match_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
        link_counts = distinct.join(match_counts, "id", "left").selectExpr(
            "content", "id", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        valid_rows = fingerprints.filter("content IS NOT NULL")
        [hot_keys] = find_hot_keys(valid_rows, ["content"], rows=row_count)
        members = workspace.store(
            salted_join(valid_rows, link_counts, ["content"], hot=hot_keys).drop(
                "content"
            )
        )
        edges = matches.filter("id != root").selectExpr("id AS src", "root AS dst")
        clustered = with_cluster_leaders(members, edges, "vec_id").selectExpr(
            "vec_id", "n_links", "leader AS component_id"
        )
    invalid_rows = fingerprints.filter("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.unionByName(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, normalize_rows(
            embeddings.take(rows).flatten().to_numpy().reshape(-1, dimension)
        )


def _sample(vectors: DataFrame, count: int) -> np.ndarray:
    """Draw a bounded sample from about ``count`` rows and return its unit vectors of the most common dimension."""
    sample = (
        sample_by_lowest_hash(vectors, "content.a", count, _CENTRE_SAMPLE_ROWS)
        .select("embedding")
        .toArrow()
    )
    groups = (
        unit_vectors
        for _, unit_vectors in _group_by_dimension(sample["embedding"].combine_chunks())
    )
    return max(groups, key=len, default=np.empty((0, 1)))


def _refine_cell_index(
    vectors: DataFrame,
    atlas: CellIndex,
    recall: float,
    max_caps: int,
    workspace: Workspace,
) -> CellIndex:
    """Add cells for dense caps until the pair count, measured on one hash table per cell, stops decreasing."""
    previous_pair_count = math.inf
    while max_caps:
        assignments = workspace.store(
            _assign_cells(vectors, atlas)
            .select("id", "bucket")
            .filter("bucket IS NOT NULL")
        )
        bucket_sizes = (
            assignments.groupBy("bucket")
            .count()
            .filter(f"count >= {_DENSE_BUCKET_ROWS}")
        )
        dense_buckets, metrics = measure(
            workspace.store, bucket_sizes, rows="sum(count)", pairs="sum(pow(count, 2))"
        )
        caps = []
        if 0 < metrics["pairs"] < previous_pair_count:
            members = lookup_join(
                assignments, dense_buckets.select("bucket"), ["bucket"], "left_semi"
            )
            sample = _sample(vectors.join(members, "id", "left_semi"), metrics["rows"])
            caps = list(islice(atlas.caps_around(sample), max_caps))
        workspace.release(assignments)
        if not caps:
            break
        atlas = atlas.with_caps(caps)
        max_caps = max_caps - len(caps)
        previous_pair_count = metrics["pairs"]
        if not atlas.is_tuned:
            atlas = atlas.tuned(
                dict(_assign_cells(vectors, atlas).groupBy("home").count().collect()),
                recall,
            )
    return atlas


def _assign_cells(vectors: DataFrame, atlas: CellIndex) -> DataFrame:
    """Add each vector's cell id (``home``) and its first ``bucket`` in that cell, or null if the cell is not hashed."""

    def assign_batch(embeddings: pa.Array) -> list:
        cell_ids, buckets = np.zeros((2, len(embeddings)), np.int64)
        for rows, unit_vectors in _group_by_dimension(embeddings):
            cell_ids[rows] = group_cell_ids = atlas.homes(unit_vectors)
            for cell_id in np.unique(group_cell_ids).tolist():
                buckets[rows[group_cell_ids == cell_id]] = atlas.cells[cell_id].buckets(
                    unit_vectors[group_cell_ids == cell_id], range(1), cell_id
                )[:, 0, 0]
        is_unhashed = np.array([not cell.hashing for cell in atlas.cells])
        return [cell_ids, pa.array(buckets, mask=is_unhashed[cell_ids])]

    return add_computed_columns(
        vectors,
        F.col("embedding"),
        assign_batch,
        _CELL_ASSIGNMENT_SCHEMA,
        _CHUNK_COORDINATES,
    )


def _assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the 1-based index of each vector's first centre within just under half the threshold angle, or 0."""
    cliques = np.zeros(len(unit_vectors), np.int32)
    if len(centres) and unit_vectors.shape[1] == centres.shape[1]:
        within_radius = (
            unit_vectors @ centres.T
            >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        cliques += within_radius.any(axis=1) * (within_radius.argmax(axis=1) + 1)
    return cliques


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], atlas: CellIndex, centres: np.ndarray
) -> Iterator[list]:
    for batch in batches:
        for chunk in chunk_by_size(batch["embedding"], _CHUNK_COORDINATES):
            for rows, unit_vectors in _group_by_dimension(batch["embedding"][chunk]):
                ids = batch["id"][chunk].to_numpy()[rows]
                cliques = _assign_cliques(unit_vectors, centres, atlas.min_cosine)
                for indices, *entry_columns in atlas.entries(unit_vectors):
                    yield [ids[indices], *entry_columns, cliques[indices]]


def _select_candidate_entries(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket, table, id, clique`` for multi-member buckets, deduplicated by membership within each cell.

    Near duplicates share most buckets. Among identical buckets only the first can be a pair's first collision,
    so the rest need no vectors. Cross-cell entries, like clique members, need not be compared with each other.
    """
    bucket_flags = entries.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND NOT every(is_visit) AS has_pairs")
    )
    candidate_buckets = bucket_flags.filter("has_pairs").select("bucket")
    entries = workspace.replace(
        entries, lookup_join(entries, candidate_buckets, ["bucket"], "left_semi")
    )
    distinct_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("table").alias("table"),
            F.expr("bit_xor(xxhash64(id, cell)) AS members"),
        )
        .groupBy("members")
        .agg(F.expr("min(struct(table, bucket)).bucket AS bucket"))
    )
    candidate_entries = entries.selectExpr(
        "bucket", "table", "id", f"if(is_visit, {_CROSS_CELL_MARKER}, clique) AS clique"
    )
    return workspace.replace(
        entries,
        lookup_join(
            candidate_entries,
            distinct_buckets.select("bucket"),
            ["bucket"],
            "left_semi",
        ),
    )


def _build_clique_links(members: DataFrame) -> DataFrame:
    # Small enough to broadcast: each clique corresponds to several rows of the bounded sample.
    clique_stats = F.broadcast(
        members.groupBy("clique").agg(
            F.min("id").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return members.join(clique_stats, "clique").selectExpr(
        "id", "root", "rows - copies AS partners"
    )


def _verify_candidates(
    tiles: TileBatch, atlas: CellIndex, centres: np.ndarray
) -> list[np.ndarray]:
    """Return each linked vector's id, the smallest id in its local component, and its number of matching rows."""
    first, second = _find_similar_pairs(tiles, atlas.min_cosine)
    is_first = _is_first_collision(tiles, first, second, atlas, centres)
    first = first[is_first]
    second = second[is_first]
    copies = tiles["copies"]
    ids = tiles["id"]
    distinct_ids, roots = find_local_components(ids, first, second)
    match_counts = np.zeros(len(distinct_ids), np.int64)
    id_indices = np.searchsorted(distinct_ids, ids)
    np.add.at(match_counts, id_indices[first], copies[second])
    np.add.at(match_counts, id_indices[second], copies[first])
    return [column[match_counts > 0] for column in (distinct_ids, roots, match_counts)]


def _find_similar_pairs(tiles: TileBatch, min_cosine: float) -> np.ndarray:
    """Return the row pairs in each tile whose double-precision cosine similarity is at least ``min_cosine``."""
    left = tiles.left
    right = tiles.right
    pair_chunks = [np.empty((2, 0), np.int64)]
    for rows, unit_vectors in _group_by_dimension(tiles.rows["embedding"]):
        bounds = np.searchsorted(rows, tiles.bounds)
        for start, stop in zip(bounds, bounds[1:]):
            tile_vectors = unit_vectors[start:stop]
            tile_rows = rows[start:stop]
            left_mask = left[tile_rows]
            right_mask = right[tile_rows]
            first, second = np.nonzero(
                tile_vectors[left_mask] @ tile_vectors[right_mask].T >= min_cosine
            )
            pair_chunks.append(
                np.stack([tile_rows[left_mask][first], tile_rows[right_mask][second]])
            )
    pairs = np.concatenate(pair_chunks, axis=1)
    return pairs[:, pairs[0] < pairs[1]]


def _is_first_collision(
    tiles: TileBatch,
    first: np.ndarray,
    second: np.ndarray,
    atlas: CellIndex,
    centres: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that share no clique and whose first collision is in the current bucket."""
    is_first = np.zeros(len(first), bool)
    paired_rows = np.flatnonzero(np.bincount(np.append(first, second)))
    _, unique_indices, inverse = np.unique(
        tiles["id"][paired_rows], return_index=True, return_inverse=True
    )
    for rows, unit_vectors in _group_by_dimension(
        tiles.rows["embedding"].take(paired_rows[unique_indices])
    ):
        row_to_vector = np.full(len(tiles.rows), -1)
        row_to_vector[paired_rows] = np.where(
            np.isin(inverse, rows), np.searchsorted(rows, inverse), -1
        )
        cliques = _assign_cliques(unit_vectors, centres, atlas.min_cosine)[
            row_to_vector
        ]
        pair_indices = np.flatnonzero(
            (row_to_vector[first] >= 0)
            & ((cliques[first] != cliques[second]) | (cliques[first] == 0))
        )
        first_buckets = atlas.first_shared(
            unit_vectors,
            row_to_vector[first[pair_indices]],
            row_to_vector[second[pair_indices]],
            tiles["table"].max() + 1,
        )
        is_first[pair_indices] = first_buckets == tiles["bucket"][first[pair_indices]]
    return is_first
