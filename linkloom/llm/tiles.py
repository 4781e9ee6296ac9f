"""Compare pairs within hash buckets and cluster the matches into connected components.

Oversized buckets are split into blocks, and each pair of blocks is compared as a separate tile, so no
task holds an entire bucket and no candidate pair is dropped. Tasks emit a spanning forest of the edges
they find instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.graph import Graph
from linkloom.llm.arrays import find_roots, chunk_by_cost, find_run_offsets
from linkloom.llm.rows import map_batches
from linkloom.operators.components import weak_components
from linkloom.plans.skew import lookup_join, shuffle_partitions
from linkloom.plans.workspace import Workspace, measure, store

_TILE_KEY = ["bucket", "low", "high"]
_LINK_SCHEMA = "src bigint, dst bigint"
_PAIRS_PER_BATCH = 2**20
# Up to this many blocks per bucket, comparing all tiles is cheaper than determining which to skip.
_SMALL_BUCKET_BLOCKS = 4
# Sub-blocks connect near-duplicates almost as well as full blocks, with a fraction of the comparisons.
_PARTS_PER_BLOCK = 4


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete, contiguous tiles. Within a tile, each ``left`` row pairs with every later ``right`` row."""

    rows: pa.RecordBatch
    bounds: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    @property
    def left(self) -> np.ndarray:
        return self["block"] == self["low"]

    @property
    def right(self) -> np.ndarray:
        return self["block"] == self["high"]


def compare_in_tiles(
    postings: DataFrame,
    compare: Callable[[TileBatch], Sequence],
    schema: str,
    block_rows: int,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Run ``compare`` on tiles that cover each pair in a bucket exactly once, returning rows with ``schema``.

    ``postings`` holds distinct ``bucket, id, clique`` rows and is read more than once. A bucket may have a
    few cliques, numbered from 1, whose members are already connected and are compared with each other only
    if the bucket is small. ``attributes`` has one row per ``id``, with any extra columns ``compare`` needs.
    """
    bucket_window = Window.partitionBy("bucket")
    oversized = (
        postings.groupBy("bucket", "clique")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"int(ceil(count(*) / {block_rows})) AS own"),
        )
        .withColumn("size", F.sum("size").over(bucket_window))
        .filter(F.col("size") > block_rows)
        .select(
            "bucket",
            "clique",
            "own",
            (F.sum("own").over(bucket_window.orderBy("clique")) - F.col("own"))
            .cast("int")
            .alias("first"),
            F.sum("own").over(bucket_window).cast("int").alias("blocks"),
            F.expr("if(clique > 0, own, 0) AS spared"),
        )
    )
    defaults = {"own": 1, "first": 0, "blocks": 1, "spared": 0}
    members = (
        lookup_join(postings, oversized, ["bucket", "clique"], "left")
        .fillna(defaults)
        .filter("blocks > spared")
    )
    if attributes is not None:
        members = members.join(attributes, "id")
    tiled = (
        members.withColumn("block", F.expr("first + int(pmod(xxhash64(id), own))"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - spared - 1))"))
        .withColumn("other", F.expr("if(other < first, other, other + spared)"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", *defaults)
    )
    return _compare_tiles(tiled, compare, schema)


def connect_in_tiles(
    postings: DataFrame, find_edges: Callable[[TileBatch], Sequence], block_rows: int
) -> DataFrame:
    """Return materialized ``src, dst`` edges with the same components as an all-pairs comparison per bucket.

    ``postings`` holds distinct ``bucket, id`` rows and is read more than once. For oversized buckets,
    ``find_edges`` first runs on small, independent sub-blocks, which takes linear time and connects most of
    a near-duplicate cluster. The tiled comparison then skips pairs within the same large component.
    """
    with Workspace(postings.sparkSession) as workspace:
        bucket_sizes = postings.groupBy("bucket").agg(
            F.expr(f"int(ceil(count(*) / {block_rows})) AS blocks")
        )
        oversized, stats = measure(
            workspace.store, bucket_sizes.filter("blocks > 1"), blocks="max(blocks)"
        )
        if stats["blocks"] <= _SMALL_BUCKET_BLOCKS:
            return store(
                compare_in_tiles(
                    postings.withColumn("clique", F.lit(0)),
                    find_edges,
                    _LINK_SCHEMA,
                    block_rows,
                )
            )
        with_sizes = lookup_join(postings, oversized, ["bucket"], "left")
        sub_block_id = F.expr(
            f"int(pmod(xxhash64(id, bucket), coalesce({_PARTS_PER_BLOCK} * blocks, 1)))"
        )
        sub_blocks = with_sizes.select(
            "bucket", "id", *map(sub_block_id.alias, ("block", "low", "high"))
        )
        local_edges = workspace.store(
            _compare_tiles(sub_blocks, find_edges, _LINK_SCHEMA)
        )
        components = workspace.replace(local_edges, _connected_components(local_edges))
        members = workspace.store(
            with_sizes.filter("blocks > 1").join(components, "id", "left")
        )
        cliques = workspace.replace(members, _number_cliques(members, block_rows))
        remaining_edges = compare_in_tiles(
            cliques, find_edges, _LINK_SCHEMA, block_rows
        )
        return store(
            components.toDF("src", "dst").filter("src != dst").union(remaining_edges)
        )


def find_local_components(
    ids: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``ids`` and the minimum id in each one's connected component.

    ``first`` and ``second`` hold the edge endpoints as indices into ``ids``.
    """
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    first = node_indices[first]
    second = node_indices[second]
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        roots = find_roots(roots)
        first, second = roots[first], roots[second]
        is_unmerged = first != second
        first = first[is_unmerged]
        second = second[is_unmerged]
    return unique_ids, unique_ids[roots]


def with_cluster_leaders(members: DataFrame, edges: DataFrame, rank: str) -> DataFrame:
    """Add ``leader``, the minimum value of the ``rank`` column in each member's connected component.

    Members are connected if they share an ``id`` or if a path in ``edges`` (``src, dst``) joins their ids.
    Both inputs are read more than once, but evaluating the result does not read them again.
    """
    components = _connected_components(edges)
    labeled = store(
        lookup_join(members, components, ["id"], "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    clusters = labeled.groupBy("component").agg(
        F.min(rank).alias("leader"), F.count("*").alias("size")
    )
    with_leaders = lookup_join(
        labeled, clusters.filter("size > 1").drop("size"), ["component"], "left"
    )
    return with_leaders.withColumn("leader", F.coalesce("leader", rank)).drop(
        "component"
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    return weak_components(Graph.from_edges(edges)).selectExpr(
        "id", "component_id AS component"
    )


def _number_cliques(members: DataFrame, block_rows: int) -> DataFrame:
    """Return ``bucket, id, clique``, where a clique is a ``component`` that fills at least one block of its bucket."""
    join_keys = ["bucket", "component"]
    cliques = (
        members.filter("component IS NOT NULL")
        .groupBy(*join_keys)
        .count()
        .filter(F.col("count") >= block_rows)
    )
    clique_id = F.row_number().over(Window.partitionBy("bucket").orderBy("component"))
    numbered = lookup_join(
        members,
        cliques.select(*join_keys, clique_id.alias("clique")),
        join_keys,
        "left",
    )
    return numbered.selectExpr("bucket", "id", "coalesce(clique, 0) AS clique")


def _compare_tiles(
    tiled: DataFrame, compare: Callable[[TileBatch], Sequence], schema: str
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    ordered = tiled.repartition(
        shuffle_partitions(tiled.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "block")
    return map_batches(
        ordered, lambda batches: map(compare, _rebatch_by_tile(batches)), schema
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch sorted rows on tile boundaries, bounding the number of pairs per output batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(rows[name].to_numpy() for name in _TILE_KEY))[:-1]
        for chunk in chunk_by_cost(np.diff(offsets) ** 2, _PAIRS_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield TileBatch(
                rows[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            )
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield TileBatch(rows, np.array([0, len(rows)]))
