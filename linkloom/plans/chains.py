"""Path doubling for traversing long chains of edges in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import symmetrize_edges
from linkloom.plans.frames import union_by_name
from linkloom.plans.skew import find_hot_keys, salted_join, tiled_join
from linkloom.plans.workspace import Workspace, materialize_and_count, measure, store


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each ``id, target`` pointer to the end of its chain and return ``id, target, hops``.

    Each ``id`` must have exactly one pointer. If a chain leads into a cycle, ``target`` and ``hops``
    are null. Each iteration doubles the jump distance and rewrites only the unresolved rows.
    """
    with Workspace(pointers.sparkSession) as workspace:
        pending, pending_count = materialize_and_count(
            workspace.store,
            pointers.selectExpr("id", "target", "1L AS hops", "false AS is_done"),
        )
        resolved, previous_count = [], None
        # Every iteration resolves at least one row per pending acyclic chain, so no progress means only cycles remain.
        while pending_count not in (0, previous_count):
            successors = union_by_name([pending, *resolved]).toDF(
                "target", "further", "further_hops", "is_done"
            )
            successors = successors.join(
                pending.select("target").distinct(), "target", "left_semi"
            )
            [hot_keys] = find_hot_keys(pending, ["target"], rows=pending_count)
            updated = salted_join(
                pending.drop("is_done"), successors, ["target"], "left", hot_keys
            ).selectExpr(
                "id",
                "coalesce(further, target) AS target",
                "hops + coalesce(further_hops, 0) AS hops",
                "coalesce(is_done, true) AS is_done",
            )
            updated, metrics = measure(
                workspace.store, updated, going="count_if(NOT is_done)"
            )
            resolved.append(updated.filter("is_done"))
            pending, pending_count, previous_count = (
                updated.filter("NOT is_done"),
                metrics["going"],
                pending_count,
            )
        return store(
            union_by_name([pending.limit(0), *resolved, pending.select("id")]).drop(
                "is_done"
            )
        )


def build_shortcuts(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``src, dst, weight`` shortcuts for paths of 2, 4, 8, ... distinct ``edges``, weighted by path length.

    Shortcuts span vertices with an in-degree or out-degree of at most two, such as calendar pages or
    "next"/"previous" pagination. Each represents a real path, so adding them preserves distances while
    allowing any segment of such a chain to be traversed in a few steps.
    """
    sources = F.expr("array_distinct(array(min(src), max(src))) AS sources")
    level = (
        symmetrize_edges(edges.select("src", "dst").filter("src != dst"), "along")
        .groupBy("along", F.expr("dst AS id"))
        .agg(sources, F.count("*").alias("links"))
        .filter("links <= 2")
        .selectExpr("along", "id", "sources", "array_append(sources, id) AS seen")
    )
    level, row_count = materialize_and_count(workspace.store, level)
    levels = [level.limit(0).withColumn("weight", F.lit(1.0))]
    path_length = 1
    # A simple path of twice the length requires more than path_length rows in the previous level.
    while row_count > path_length:
        level, row_count = materialize_and_count(
            workspace.store, _double_shortcuts(level, row_count)
        )
        path_length *= 2
        levels.append(level.withColumn("weight", F.lit(float(path_length))))
    shortcuts = union_by_name(levels).selectExpr(
        "along", "id", "explode(sources) AS source", "weight"
    )
    return shortcuts.selectExpr(
        "if(along, source, id) AS src", "if(along, id, source) AS dst", "weight"
    ).distinct()


def two_hop_links(edges: DataFrame, max_paths: int) -> DataFrame | None:
    """Return the distinct ``src, dst`` pairs exactly two hops apart. ``edges`` must be materialized and deduplicated.

    Two-hop paths are counted first. If the count exceeds ``max_paths``, return None without enumerating them.
    """
    edges_by_vertex = symmetrize_edges(edges, "along").groupBy("dst")
    path_counts = edges_by_vertex.agg(
        F.expr("double(count_if(along)) * count_if(NOT along) AS paths")
    )
    if (path_counts.agg(F.sum("paths")).first()[0] or 0) > max_paths:
        return None
    hops = edges.selectExpr("src", "dst AS middle"), edges.selectExpr(
        "src AS middle", "dst"
    )
    endpoints = tiled_join(*hops, ["middle"]).filter("src != dst").select("src", "dst")
    return endpoints.distinct().join(edges, ["src", "dst"], "left_anti")


def _double_shortcuts(level: DataFrame, row_count: int) -> DataFrame:
    """Build the next level by expanding each source to its own sources.

    Exclude vertices already ``seen`` at a shorter distance, and keep only rows with one or two sources left.
    """
    midpoints = level.selectExpr("along", "id", "seen", "explode(sources) AS middle")
    [hot_keys] = find_hot_keys(midpoints, ["along", "middle"], rows=2 * row_count)
    return (
        salted_join(
            midpoints,
            level.selectExpr("along", "id AS middle", "sources"),
            ["along", "middle"],
            hot=hot_keys,
        )
        .groupBy("along", "id", "seen")
        .agg(F.expr("array_except(flatten(collect_list(sources)), seen) AS sources"))
        .filter("size(sources) BETWEEN 1 AND 2")
        .selectExpr("along", "id", "sources", "concat(seen, sources) AS seen")
    )
