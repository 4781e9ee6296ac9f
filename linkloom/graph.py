"""The directed multigraph used by the operators, and common edge transformations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.frames import summary_table
from linkloom.validation import require_columns

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A graph of vertices (one row per ``id``) and edges (``src, dst``), both with optional attribute columns.

    Parallel edges and self-loops are allowed, and ids may be any 64-bit integers. The constructor
    uses the DataFrames as is; :meth:`from_edges` makes them consistent first.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.vertices, "vertices", id="bigint")
        require_columns(self.edges, "edges", src="bigint", dst="bigint")

    @classmethod
    def from_edges(cls, edges: DataFrame, catalogue: DataFrame | None = None) -> Graph:
        """Build a graph from ``edges``, dropping rows with a null endpoint.

        The vertices are the union of the endpoints and the rows of ``catalogue``. If a catalogue is
        provided, ``listed`` flags the vertices it contains and ``linked`` flags those that have an edge.
        """
        edges = drop_null_endpoints(edges)
        if catalogue is None:
            return cls(distinct_vertex_ids(edges), edges)
        require_columns(catalogue, "vertices", id="bigint")
        listed_vertices = catalogue.drop("linked").withColumn("listed", F.lit(True))
        linked_vertices = distinct_vertex_ids(edges).withColumn("linked", F.lit(True))
        return cls(
            listed_vertices.join(linked_vertices, "id", "full").fillna(
                False, ["listed", "linked"]
            ),
            edges,
        )

    @classmethod
    def without_edges(cls, vertices: DataFrame) -> Graph:
        """Build a graph of isolated vertices."""
        return cls(
            vertices, summary_table(vertices.sparkSession, [], "src bigint, dst bigint")
        )


def has_both_endpoints() -> Column:
    """Check whether both ``src`` and ``dst`` are non-null."""
    return F.expr("src IS NOT NULL AND dst IS NOT NULL")


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows with a null ``src`` or ``dst``."""
    require_columns(edges, "edges", src="bigint", dst="bigint")
    return edges.filter(has_both_endpoints())


def distinct_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as an ``id`` column."""
    return (
        drop_null_endpoints(edges)
        .select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id"))
        .distinct()
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs."""
    return drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS).distinct()


def distinct_edges_with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every endpoint and return the distinct ``src, dst`` pairs."""
    self_loops_expr = "inline(array(struct(src, dst), struct(src, src AS dst), struct(dst AS src, dst)))"
    return drop_null_endpoints(edges).selectExpr(self_loops_expr).distinct()


def edge_counts(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Return the adjacency matrix entries: each ``src, dst`` pair with its edge count as ``weight``."""
    return (
        drop_null_endpoints(edges)
        .groupBy(*group_cols, *ENDPOINT_COLUMNS)
        .agg(F.expr("double(count(*)) AS weight"))
    )


def symmetrize_edges(edges: DataFrame, mark: str | None = None) -> DataFrame:
    """Add each edge's reverse with the same attributes. ``mark`` optionally names a column flagging the originals."""
    attribute_cols = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    symmetrized = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, _along)",
        *attribute_cols,
    )
    return (
        symmetrized.withColumnRenamed("_along", mark)
        if mark
        else symmetrized.drop("_along")
    )
