"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Scanning these lists counts the matching bytes per
pair; pairs with at least 8 - d matches are verified by computing their Hamming distance.

A single global index would have only 2,048 posting lists, each growing with the corpus. It is therefore
sharded by anchors: small sets of positions, chosen so that any 8 - d positions contain a full anchor. Each
shard indexes the fingerprints that agree on one anchor, and its match counts start from that anchor's bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkloom.llm.arrays import offsets_to_row_indices, concat_ranges, find_run_offsets
from linkloom.llm.rows import (
    add_computed_columns,
    pack_rows,
    document_key,
    text_or_empty,
)
from linkloom.llm.tiles import (
    TileBatch,
    connect_in_tiles,
    find_local_components,
    with_cluster_leaders,
)
from linkloom.plans.skew import lookup_join
from linkloom.plans.workspace import Workspace, materialize_and_count
from linkloom.validation import require_integer

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BYTE_POSITIONS = range(8)
_BLOCK_ROWS = 512
_CHUNK_BYTES = 2**22


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms one shingle; null or blank text has fingerprint 0.
    """
    require_integer("shingle_words", shingle_words, minimum=1)

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = (
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(b"".join(fingerprints), np.int64)]

    return add_computed_columns(
        docs, text_or_empty(), fingerprint_batch, "fingerprint bigint", _CHUNK_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids are null.
    Null and blank texts are duplicates of each other. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows. Long texts are fingerprinted in full, in linear time.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "id AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties between rows with the
    same id are broken by content hash.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    keys_to_drop = grouped.filter("key != leader").select("key").distinct()
    retained = lookup_join(
        pack_rows(docs, key=document_key()), keys_to_drop, ["key"], "left_anti"
    )
    duplicate_keys = (
        grouped.filter("key = leader")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    if duplicate_keys.isEmpty():
        return retained.select("row.*")
    duplicates = lookup_join(retained, duplicate_keys, ["key"], "left_semi")
    deduplicated = duplicates.groupBy("key").agg(
        F.expr("min_by(row, xxhash64(to_json(row))) AS row")
    )
    return (
        lookup_join(retained, duplicate_keys, ["key"], "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def build_fingerprint_links(
    fingerprints: DataFrame,
    count: int,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of ``count`` distinct fingerprints in column ``id``. Anchors
    widen as the count grows to keep shards about one block in size; this does not affect the components.
    In shards skewed by a large near-duplicate cluster, already connected members are not compared again.
    """
    min_matches = _min_matching_bytes(max_distance)
    width = next(
        (
            width
            for width in range(1, min_matches)
            if count <= 256**width * block_rows // 8
        ),
        min_matches,
    )
    anchors = covering_anchors(min_matches, width)
    shard_keys = F.array(
        *(_shard_key(anchor_id, anchor) for anchor_id, anchor in enumerate(anchors))
    )
    postings = fingerprints.select(F.explode(shard_keys).alias("bucket"), "id")
    find_edges = partial(_link_similar_rows, anchors=anchors, max_distance=max_distance)
    return connect_in_tiles(postings, find_edges, block_rows)


def covering_anchors(min_matches: int, width: int) -> list[tuple[int, ...]]:
    """Greedily choose anchors of ``width`` byte positions so that any ``min_matches`` positions contain one."""
    uncovered = [
        set(positions) for positions in combinations(_BYTE_POSITIONS, min_matches)
    ]
    anchors = []
    while uncovered:
        best = max(
            combinations(_BYTE_POSITIONS, width),
            key=lambda a: sum(s.issuperset(a) for s in uncovered),
        )
        anchors.append(best)
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(best)
        ]
    return anchors


def _shard_key(anchor_id: int, anchor: tuple[int, ...]) -> Column:
    """Build a key from a hash of the fingerprint's anchor bytes, with ``anchor_id`` in the low byte."""
    mask = int.from_bytes(
        bytes(255 * (position in anchor) for position in _BYTE_POSITIONS),
        "little",
        signed=True,
    )
    return F.expr(f"shiftleft(xxhash64(id & {mask}L), 8) | {anchor_id}")


def _min_matching_bytes(max_distance: int) -> int:
    if max_distance not in _BYTE_POSITIONS:
        raise ValueError(f"max_distance must be from 0 to 7 bits, not {max_distance!r}")
    return len(_BYTE_POSITIONS) - max_distance


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``id``, and its group's minimum key as ``leader``."""
    _min_matching_bytes(max_distance)
    fingerprinted = with_fingerprints(
        docs.select(document_key().alias("key"), "text"), shingle_words
    )
    with Workspace(docs.sparkSession) as workspace:
        members = workspace.store(fingerprinted.selectExpr("key", "fingerprint AS id"))
        fingerprints, count = materialize_and_count(
            workspace.store, members.select("id").distinct()
        )
        return with_cluster_leaders(
            members, build_fingerprint_links(fingerprints, count, max_distance), "key"
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _link_similar_rows(
    tiles: TileBatch, anchors: Sequence[tuple[int, ...]], max_distance: int
) -> list[np.ndarray]:
    fingerprints = tiles["id"].view(np.uint64)
    first, second, shared_bytes = _count_shared_bytes(
        tiles, anchors, _min_matching_bytes(max_distance)
    )
    is_candidate = shared_bytes >= _min_matching_bytes(max_distance)
    first = first[is_candidate]
    second = second[is_candidate]
    is_match = (
        np.bitwise_count(fingerprints[first] ^ fingerprints[second]) <= max_distance
    )
    ids, roots = find_local_components(tiles["id"], first[is_match], second[is_match])
    return [ids[ids != roots], roots[ids != roots]]


def _count_shared_bytes(
    tiles: TileBatch, anchors: Sequence[tuple[int, ...]], min_matches: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list, and the number of matching bytes per pair."""
    fingerprints = tiles["id"]
    tile_ids = offsets_to_row_indices(tiles.bounds)
    anchor_ids = tiles["bucket"] & 255
    # Anchor bytes are assumed to match, but at least one match must be indexed for a pair to be found.
    assumed_matches = min(len(anchors[0]), min_matches - 1)
    is_left = tiles.left
    is_right = tiles.right
    pair_keys = []
    for position in _BYTE_POSITIONS:
        is_indexed = np.array(
            [position not in anchor[:assumed_matches] for anchor in anchors]
        )
        rows = np.flatnonzero(is_indexed[anchor_ids])
        if len(rows):
            posting_keys = tile_ids[rows] * 256 + (
                (fingerprints[rows] >> (8 * position)) & 255
            )
            order = np.argsort(posting_keys, kind="stable")
            rows = rows[order]
            first, second = _posting_list_pairs(
                posting_keys[order], is_left[rows], is_right[rows]
            )
            pair_keys.append(rows[first] * len(fingerprints) + rows[second])
    unique_pairs, match_counts = np.unique(
        np.concatenate(pair_keys), return_counts=True
    )
    return *np.divmod(unique_pairs, len(fingerprints)), match_counts + assumed_matches


def _posting_list_pairs(
    keys: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each left entry with the later right entries in its posting list; right entries must come last."""
    offsets = find_run_offsets(keys)
    indices = np.arange(len(keys))
    list_ids = offsets_to_row_indices(offsets)
    ends = offsets[1:][list_ids]
    right_counts = np.add.reduceat(is_right, offsets[:-1], dtype=np.int64)[list_ids]
    pair_counts = np.minimum(right_counts, ends - indices - 1) * is_left
    return np.repeat(indices, pair_counts), concat_ranges(
        ends - pair_counts, pair_counts
    )
