"""Assign groups of rows to size-balanced shards using hierarchical Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty part. Groups are hash-partitioned into chunks,
and a task reduces each chunk to a few partial partitions. This repeats until the remainder fits in the
root task, which produces the final partition. Each level's assignments are then joined back to the groups.

Chunks that are already balanced cannot offset an oversized group or correct their residual imbalance.
The root therefore also receives the largest groups and a chunk-sized sample of the rest. If these total
less than the largest group's size times the shard count, more groups are added in bundles of varying size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.differencing import partition_by_differencing
from linkloom.llm.rows import pack_rows, text_or_empty
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import find_hot_keys, salted_join, shuffle_partitions
from linkloom.plans.workspace import Workspace, materialize_and_count, measure
from linkloom.validation import require_integer

CHUNK_GROUPS = 20_000

# Twice the maximum number of partial partitions a chunk can output, so that every level shrinks.
_MIN_CHUNK_SIZE = 128
_MIN_GROUPS_PER_BUNDLE = 16


def build_shard_manifest(
    docs: DataFrame, shards: int, chunk_groups: int = CHUNK_GROUPS
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for each ``doc_id, text`` row.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Identical texts share a shard, and
    null text is treated as empty. Texts are never split, so one above the target shard size gets its own
    shard. Ties between groups of equal size are broken by hash, independently of row order. Slots start
    at 0 in each shard, ordered by ``doc_id`` with nulls first; duplicate rows each get a slot. Other
    columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    metadata = docs.select(
        "doc_id",
        _size_in_bytes(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text"),
    )
    return assign_shards(
        metadata, shards, F.col("text"), F.col("size"), F.col("doc_id"), chunk_groups
    ).drop("text")


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write full rows and their ``slot`` as Parquet to the new directory ``path``, partitioned by ``shard``.

    Every row is written unchanged to the shard and slot assigned by :func:`build_shard_manifest`, even if
    its text is null, empty, very long or duplicated. Empty shards have no ``shard=N`` directory, so empty
    input writes no partitions. Existing ``shard`` and ``slot`` columns are overwritten; others are preserved.
    """
    sharded = assign_shards(
        docs,
        shards,
        F.xxhash64(text_or_empty()),
        _size_in_bytes(text_or_empty()),
        F.col("doc_id"),
    )
    sharded.write.partitionBy("shard").parquet(path)


def assign_shards(
    df: DataFrame,
    shards: int,
    group: Column,
    size: Column,
    order_by: Column,
    chunk_groups: int = CHUNK_GROUPS,
) -> DataFrame:
    """Add ``shard``, balanced by total ``size``, and ``slot``, the row's index in its shard by ``order_by``.

    Rows with the same ``group`` share a shard. Null and negative sizes are treated as 0. Each task
    processes about ``chunk_groups`` groups at a time, and the root task a few times as many.
    """
    require_integer("shards", shards, minimum=1)
    require_integer("chunk_groups", chunk_groups, minimum=1)
    packed = pack_rows(
        df,
        group=F.xxhash64(group),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        rank=order_by,
    )
    with Workspace(df.sparkSession) as workspace:
        packed, row_count = materialize_and_count(workspace.store, packed)
        groups = packed.groupBy("group").agg(F.sum("size").alias("size"))
        assignments = _assign_groups_to_shards(
            groups, shards, max(chunk_groups, _MIN_CHUNK_SIZE, shards), workspace
        )
        [hot_keys] = find_hot_keys(packed, ["group"], rows=row_count)
        sharded = salted_join(packed, assignments, ["group"], hot=hot_keys)
        numbered = number_rows(sharded, ["shard", "rank", "group"], "number")
    # Small enough to broadcast: one row per shard.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("number").alias("start"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("number - start"))
    )
    return (
        numbered.join(shard_offsets, "shard").select(row.alias("row")).select("row.*")
    )


def _size_in_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("bigint") + 1


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, chunk_groups: int, workspace: Workspace
) -> DataFrame:
    """Return a materialized ``group, shard`` assignment for each ``group, size`` row."""
    groups, stats = measure(
        workspace.store,
        groups,
        count="count(*)",
        total="sum(size)",
        largest="max(size)",
    )
    groups = groups.withColumn("node", _root_node_key(stats, shards, chunk_groups))
    root_groups = groups.filter("node IS NOT NULL")
    leaf_groups = groups.filter("node IS NULL")
    partials = leaf_groups.selectExpr("group AS node", "array(size) AS loads")
    levels = []
    node_count = stats["count"]
    chunk_size = chunk_groups
    while node_count > chunk_size:
        level = _difference_chunks(partials, shards, math.ceil(node_count / chunk_size))
        level, level_stats = measure(workspace.store, level, count="count(loads)")
        levels.append(level)
        partials = level.filter("loads IS NOT NULL").select("node", "loads")
        node_count = level_stats["count"]
        chunk_size = max(chunk_groups // shards, _MIN_CHUNK_SIZE)
    root_partials = partials.union(
        root_groups.groupBy("node").agg(F.array(F.sum("size")))
    )
    root = assignments = workspace.store(
        _difference_chunks(root_partials, shards, 1).select("node", "parts")
    )
    for level in reversed(levels):
        with_parents = level.join(assignments.toDF("parent", "shards"), "parent")
        assignments = with_parents.selectExpr(
            "node", "transform(parts, part -> shards[part]) AS parts"
        )
    root_parts = root_groups.join(root, "node").select("group", "parts")
    return workspace.store(
        (root_parts.union(assignments) if levels else root_parts).selectExpr(
            "group", "parts[0] AS shard"
        )
    )


def _root_node_key(
    stats: Mapping[str, float], shards: int, chunk_groups: int
) -> Column:
    """Return the node key for a group sent directly to the root, alone or bundled; null for other groups."""
    uniform_hash = F.col("group") / 2.0**64 + 0.5
    is_singleton = (F.col("size") > stats["total"] / chunk_groups) | (
        uniform_hash * stats["count"] <= chunk_groups
    )
    is_bundled = uniform_hash * stats["total"] < 2.0 * shards * stats["largest"]
    bundle_id = F.floor(F.ln(uniform_hash) * chunk_groups / _MIN_GROUPS_PER_BUNDLE)
    return F.when(is_singleton, F.col("group")).when(
        is_bundled, F.xxhash64(F.lit("bundle"), bundle_id)
    )


def _difference_chunks(partials: DataFrame, shards: int, num_chunks: int) -> DataFrame:
    """Run differencing per chunk, returning each ``node``'s ``parent`` and the ``parts`` assigned to its loads.

    A parent reuses the key of one of its child nodes, and that child's row holds the parent's ``loads``.
    With a single chunk, all nodes merge into one parent.
    """

    def difference_chunk(chunk: pa.Table) -> pa.Table:
        nodes, loads = (
            column.combine_chunks()
            for column in chunk.select(["node", "loads"]).sort_by("node")
        )
        result = partition_by_differencing(
            loads.to_pylist(), shards, finish=num_chunks == 1
        )
        offsets = loads.offsets.to_numpy()
        return pa.table(
            {
                "node": nodes,
                "parent": nodes.take(result.homes[offsets[:-1]]),
                "parts": pa.ListArray.from_arrays(
                    offsets, pa.array(result.parts, pa.int32())
                ),
                "loads": pa.array(
                    map(result.loads.get, range(len(nodes))), pa.list_(pa.int64())
                ),
            }
        )

    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    num_partitions = min(num_chunks, shuffle_partitions(partials.sparkSession))
    chunked = partials.withColumn(
        "chunk", F.pmod("node", F.lit(num_chunks))
    ).repartition(num_partitions, "chunk")
    schema = "node bigint, parent bigint, parts array<int>, loads array<bigint>"
    return chunked.groupBy("chunk").applyInArrow(difference_chunk, schema)
