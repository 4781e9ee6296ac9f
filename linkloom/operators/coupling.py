"""Link embeddedness, computed from the triangles that contain each link.

Vertices are ranked by degree, and each adjacency list holds only higher-ranked neighbours (Schank and
Wagner, 2005). List length is at most the square root of twice the link count, and high-degree vertices have
nearly empty lists, so each triangle is found once by intersecting two short lists. A link carries only the
entries that follow it in its lower endpoint's list, since a triangle's third vertex is its highest-ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import Graph, drop_null_endpoints
from linkloom.operators.structure import triplets
from linkloom.plans.skew import find_hot_keys, salted_join, shuffle_partitions
from linkloom.plans.workspace import Workspace, materialize_and_count, store

# Flags in the ``ways`` direction bitmask of a vertex pair: first links to second, and second links to first.
_ONWARD, _BACK = 1, 2


def link_coupling(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, shared_destinations, shared_sources`` for each distinct link between two vertices.

    An endpoint with a self-loop can itself count as a shared neighbour.
    """
    with Workspace(edges.sparkSession) as workspace:
        return store(_compute_coupling(*_orient_pairs(edges, workspace)))


def _compute_coupling(pairs: DataFrame, rows: int) -> DataFrame:
    # An endpoint with a self-loop acts as the third triangle vertex for its own pair.
    self_loop_masks = (
        f"if(low_loop, {_reverse_direction_expr('ways')}, 0)",
        "if(high_loop, ways, 0)",
    )
    self_loop_counts = pairs.selectExpr(
        "low", "high", "ways", *_shared_neighbor_count_exprs(*self_loop_masks)
    )
    triangle_counts = _triangle_sides(pairs, rows).selectExpr(
        "low", "high", "0 AS ways", *_shared_neighbor_count_exprs("common")
    )
    totals = (
        self_loop_counts.union(triangle_counts)
        .groupBy("low", "high")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("ways", "shared_destinations", "shared_sources")
            )
        )
    )
    directions_expr = (
        f"stack(2, {_ONWARD}, low, high, {_BACK}, high, low) AS (way, src, dst)"
    )
    return (
        totals.selectExpr("*", directions_expr)
        .filter("ways & way != 0")
        .select("src", "dst", "shared_destinations", "shared_sources")
    )


def _orient_pairs(edges: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Orient each adjacent vertex pair from lower to higher degree.

    Return ``low, high, ways, low_loop, high_loop, high_degree`` rows and the undirected pair count.
    """
    undirected, row_count = materialize_and_count(
        workspace.store,
        drop_null_endpoints(edges)
        .selectExpr(
            "least(src, dst)",
            "greatest(src, dst)",
            f"if(src < dst, {_ONWARD}, {_BACK})",
        )
        .toDF("src", "dst", "ways")
        .groupBy("src", "dst")
        .agg(F.expr("bit_or(ways) AS ways")),
    )
    vertices = workspace.store(
        undirected.selectExpr("explode(array(src, dst)) AS id", "src = dst AS loop")
        .groupBy("id")
        .agg(F.expr("count(*) AS degree"), F.expr("bool_or(loop) AS loop"))
    )
    src_is_low = "src_degree <= dst_degree"
    oriented = triplets(
        Graph(vertices, undirected.filter("src != dst")), rows=row_count
    ).selectExpr(
        f"if({src_is_low}, src, dst) AS low",
        f"if({src_is_low}, dst, src) AS high",
        f"if({src_is_low}, ways, {_reverse_direction_expr('ways')}) AS ways",
        f"if({src_is_low}, src_loop, dst_loop) AS low_loop",
        f"if({src_is_low}, dst_loop, src_loop) AS high_loop",
        "greatest(src_degree, dst_degree) AS high_degree",
    )
    return workspace.replace(undirected, oriented), row_count


def _triangle_sides(pairs: DataFrame, rows: int) -> DataFrame:
    """Return ``low, high, common`` for each side of each triangle.

    ``common`` is the bitmask of link directions that both endpoints have to the opposite vertex.
    """
    adjacency = (
        pairs.repartition(shuffle_partitions(pairs.sparkSession), "low")
        .groupBy("low")
        .agg(
            F.expr("sort_array(collect_list(struct(high_degree, high, ways))) AS above")
        )
    )
    low_neighbors = (
        adjacency.selectExpr(
            "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, link)"
        )
        .selectExpr(
            "low",
            "link.high",
            "link.ways",
            "slice(above, place + 2, size(above)) AS later",
        )
        .selectExpr(
            "low", "high", "ways", "later.high AS low_ids", "later.ways AS low_ways"
        )
    )
    high_neighbors = adjacency.selectExpr(
        "low AS high", "above.high AS high_ids", "above.ways AS high_ways"
    )
    [hot_keys] = find_hot_keys(pairs, ["high"], rows=rows)
    low_mask, high_mask = (
        f"{side}_ways[int(array_position({side}_ids, top)) - 1]"
        for side in ("low", "high")
    )
    return (
        salted_join(low_neighbors, high_neighbors, ["high"], hot=hot_keys)
        .withColumn("top", F.explode(F.array_intersect("low_ids", "high_ids")))
        .selectExpr(
            "low",
            "high",
            "top",
            "ways",
            f"{low_mask} AS from_low",
            f"{high_mask} AS from_high",
        )
        .selectExpr(
            f"""stack(3,
                low, high, from_low & from_high,
                low, top, ways & {_reverse_direction_expr("from_high")},
                high, top, {_reverse_direction_expr("ways")} & {_reverse_direction_expr("from_low")}) AS (low, high, common)"""
        )
    )


def _reverse_direction_expr(mask: str) -> str:
    return f"CASE {mask} WHEN {_ONWARD} THEN {_BACK} WHEN {_BACK} THEN {_ONWARD} ELSE {mask} END"


def _shared_neighbor_count_exprs(*common_masks: str) -> list[str]:
    """Build SQL expressions that count shared destinations and sources, given one direction mask per neighbour."""
    return [
        " + ".join(f"int({mask} & {direction} != 0)" for mask in common_masks)
        + f" AS {name}"
        for name, direction in (
            ("shared_destinations", _ONWARD),
            ("shared_sources", _BACK),
        )
    ]
