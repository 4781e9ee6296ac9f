"""Projections, filters, joins and message passing on a property graph."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.graph import ENDPOINT_COLUMNS, Graph
from linkloom.plans.skew import HotKeys, find_hot_keys, is_auto_broadcast, salted_join

Merge = Callable[[str], Column]


def map_vertices(graph: Graph, **columns: Column) -> Graph:
    """Add or replace vertex attributes."""
    return Graph(graph.vertices.withColumns(columns), graph.edges)


def map_edges(graph: Graph, **columns: Column) -> Graph:
    """Add or replace edge attributes."""
    return Graph(graph.vertices, graph.edges.withColumns(columns))


def subgraph(graph: Graph, condition: Column) -> Graph:
    """Return the subgraph induced by the vertices that satisfy ``condition``, including isolated ones."""
    vertices = graph.vertices.filter(condition)
    edges = graph.edges
    for endpoint, hot_keys in zip(
        ENDPOINT_COLUMNS,
        _hot_ends(Graph(vertices.select("id"), edges), ENDPOINT_COLUMNS),
    ):
        edges = salted_join(
            edges,
            vertices.select(F.col("id").alias(endpoint)),
            [endpoint],
            "left_semi",
            hot_keys,
        )
    return Graph(vertices, edges.select(*graph.edges.columns))


def outer_join_vertices(graph: Graph, table: DataFrame) -> Graph:
    """Left join the vertices to a table with one row per ``id``; unmatched vertices get nulls."""
    return Graph(graph.vertices.join(table, "id", "left"), graph.edges)


def join_vertices(graph: Graph, table: DataFrame, **updates: Column) -> Graph:
    """Update attributes of the vertices found in ``table``; unmatched vertices keep their values.

    An update may use the columns of the vertex and of its row in ``table``.
    """
    joined = graph.vertices.join(
        table.withColumn("_matched", F.lit(True)), "id", "left"
    )
    updated_cols = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return Graph(
        joined.withColumns(updated_cols).select(*graph.vertices.columns), graph.edges
    )


def triplets(
    graph: Graph, endpoints: Sequence[str] = ENDPOINT_COLUMNS, rows: int | None = None
) -> DataFrame:
    """Return every edge with the attributes of its ``endpoints``, named ``src_<name>`` and ``dst_<name>``.

    An endpoint that is missing from the vertices has null attributes. ``rows`` is an optional upper
    bound on the edge count, which lets small graphs skip hot key detection.
    """
    if not endpoints:
        return graph.edges
    attributes = [name for name in graph.vertices.columns if name != "id"]
    joined, added_cols = graph.edges, []
    for endpoint, hot_keys in zip(endpoints, _hot_ends(graph, endpoints, rows)):
        prefixed_cols = [f"{endpoint}_{name}" for name in attributes]
        vertices = graph.vertices.select("id", *attributes).toDF(
            endpoint, *prefixed_cols
        )
        joined = salted_join(joined, vertices, [endpoint], "left", hot_keys)
        added_cols += prefixed_cols
    return joined.select(*graph.edges.columns, *added_cols)


def aggregate_to_dst(
    graph: Graph,
    message: Column,
    reads: Sequence[str] = ENDPOINT_COLUMNS,
    **aggregations: Merge,
) -> DataFrame:
    """Send ``message`` along every edge and aggregate by destination, returning only vertices that receive one.

    ``message`` is an expression over :func:`triplets`; null messages are dropped. Listing only the
    endpoints it uses in ``reads`` saves a join. Each ``name=function`` is an aggregate; the default is
    ``message_sum=sum``.
    """
    return _aggregate(graph, "dst", message, reads, aggregations)


def aggregate_to_src(
    graph: Graph,
    message: Column,
    reads: Sequence[str] = ENDPOINT_COLUMNS,
    **aggregations: Merge,
) -> DataFrame:
    """Like :func:`aggregate_to_dst`, but the source of each edge receives the message."""
    return _aggregate(graph, "src", message, reads, aggregations)


def _hot_ends(
    graph: Graph, endpoints: Sequence[str], rows: int | None = None
) -> list[HotKeys]:
    if is_auto_broadcast(graph.vertices):
        return [HotKeys((endpoint,), {}) for endpoint in endpoints]
    return find_hot_keys(
        graph.edges, *([endpoint] for endpoint in endpoints), rows=rows
    )


def _aggregate(
    graph: Graph,
    receiver: str,
    message: Column,
    reads: Sequence[str],
    aggregations: dict[str, Merge],
) -> DataFrame:
    aggregations = aggregations or {"message_sum": F.sum}
    return (
        triplets(graph, reads)
        .select(F.col(receiver).alias("id"), message.alias("message"))
        .filter("message IS NOT NULL")
        .groupBy("id")
        .agg(
            *(
                agg_func("message").alias(name)
                for name, agg_func in aggregations.items()
            )
        )
    )
