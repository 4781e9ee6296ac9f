"""Sorted adjacency lists with one entry per edge. Vertices with no matching edges get an empty list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import Graph
from linkloom.plans.ordering import PIECE_SIZE, assign_pieces


def in_neighbors(graph: Graph, piece_size: int | None = PIECE_SIZE) -> DataFrame:
    """Return each vertex's predecessors as ``id, piece_no, neighbors``, in chunks of ``piece_size``.

    With ``piece_size=None`` lists are not chunked, so each one must fit in memory.
    """
    return _build_adjacency_lists(graph, "dst", "src", piece_size)


def out_neighbors(graph: Graph, piece_size: int | None = PIECE_SIZE) -> DataFrame:
    """Return each vertex's successors, in the same format as :func:`in_neighbors`."""
    return _build_adjacency_lists(graph, "src", "dst", piece_size)


def _build_adjacency_lists(
    graph: Graph, vertex_column: str, neighbor_column: str, piece_size: int | None
) -> DataFrame:
    neighbor_pairs = graph.edges.selectExpr(
        f"{vertex_column} AS id", f"{neighbor_column} AS neighbor"
    )
    # Append a null neighbor so vertices without edges still get a row; collect_list ignores nulls.
    entries = neighbor_pairs.union(graph.vertices.selectExpr("id", "NULL"))
    return (
        assign_pieces(
            entries,
            "id",
            F.asc_nulls_last("neighbor"),
            piece_size,
            sized_like=neighbor_pairs,
        )
        .groupBy("id", "piece_no")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
        .filter("piece_no = 0 OR size(neighbors) > 0")
    )
