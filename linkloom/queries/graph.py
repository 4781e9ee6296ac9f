"""Property graph queries over the crawl: structure, degrees and message aggregation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import Graph, drop_null_endpoints
from linkloom.jobs.maintenance import write_graph
from linkloom.operators import components, degrees, neighbors, structure
from linkloom.operators.vectors import SCORE_KINDS
from linkloom.plans.workspace import scratch_path
from linkloom.queries.common import (
    ALL_VERTICES,
    DEGREE_THRESHOLD,
    DEGREES,
    EDGES,
    FINITE_SCORES,
    pruned_ctes,
    read_edges,
)
from linkloom.sources.tables import read_table

_MESSAGE_AGGREGATIONS = {
    "message_count": F.count,
    "message_sum": F.sum,
    "message_max": F.max,
}


def _build_graph_with_vertices(
    spark: SparkSession, data_dir: str, vertex_table: str
) -> Graph:
    """Build a graph from the crawled edges and a vertex table, which may be missing some endpoints."""
    return Graph(
        read_table(spark, data_dir, vertex_table),
        drop_null_endpoints(read_edges(spark, data_dir)),
    )


def build_full_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the crawled edges, including all catalogued vertices and all endpoints."""
    return Graph.from_edges(
        read_edges(spark, data_dir), read_table(spark, data_dir, "graph_vertices")
    )


GRAPH_VERTICES_SQL = f"""
WITH {EDGES}, {DEGREES}
SELECT id, graph_vertices.id IS NOT NULL AS listed, degree IS NOT NULL AS linked, site_id, url
FROM graph_vertices FULL JOIN degrees USING (id)"""


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a consistent graph from the edges and the incomplete catalogue, and return its vertices."""
    catalogue = read_table(spark, data_dir, "graph_vertices")
    graph = write_graph(
        read_edges(spark, data_dir), catalogue, scratch_path(spark, "graph")
    )
    return graph.vertices.select("id", "listed", "linked", "site_id", "url")


RESCALED_VERTICES_SQL = f"""
WITH {FINITE_SCORES}
SELECT id, 1::DOUBLE AS start_value, hub / sqrt(count(*) OVER ()) AS hub,
    authority / sqrt(count(*) OVER ()) AS authority
FROM scores"""


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an initial value to each scored vertex and divide its scores by sqrt(vertex count)."""
    graph = Graph.without_edges(read_table(spark, data_dir, "start_scores"))
    sqrt_n = math.sqrt(graph.vertices.count() or 1)
    rescaled = {kind: finite_or_null(kind) / sqrt_n for kind in SCORE_KINDS}
    mapped = structure.map_vertices(graph, start_value=F.lit(1.0), **rescaled)
    return mapped.vertices.select("id", "start_value", *SCORE_KINDS)


EDGE_WEIGHTS_SQL = (
    f"WITH {EDGES} SELECT src, dst, coalesce(attr, 1)::DOUBLE AS weight FROM edges"
)


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each edge's ``attr`` to a floating-point weight, defaulting to 1 when null."""
    graph = Graph.from_edges(read_edges(spark, data_dir))
    weighted = structure.map_edges(graph, weight=F.expr("double(coalesce(attr, 1))"))
    return weighted.edges.select("src", "dst", "weight")


PAGE_EDGES_SQL = f"""
WITH {EDGES}, kept AS (SELECT id FROM graph_vertices WHERE kind = 'page')
SELECT src, dst, attr FROM edges WHERE src IN (FROM kept) AND dst IN (FROM kept)"""


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints are both catalogued as pages."""
    pages = structure.subgraph(
        _build_graph_with_vertices(spark, data_dir, "graph_vertices"),
        F.col("kind") == "page",
    )
    return pages.edges.select("src", "dst", "attr")


PRUNED_VERTICES_SQL = f"""
WITH {EDGES}, {DEGREES}, {pruned_ctes("pruned", DEGREE_THRESHOLD)}
SELECT id, degree, (SELECT count(*) FROM pruned WHERE dst = id) AS kept_in,
    (SELECT count(*) FROM pruned WHERE src = id) AS kept_out
FROM degrees WHERE degree >= {DEGREE_THRESHOLD}"""


def degree_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that meet the degree threshold, with their in- and out-degrees after pruning."""
    pruned = degrees.degree_subgraph(read_edges(spark, data_dir), DEGREE_THRESHOLD)
    pruned_degrees = degrees.degrees(pruned.edges).selectExpr(
        "id", "in_degree AS kept_in", "out_degree AS kept_out"
    )
    return structure.outer_join_vertices(pruned, pruned_degrees).vertices.fillna(
        0, ["kept_in", "kept_out"]
    )


CATALOGUE_DEGREES_SQL = f"""
WITH {EDGES}, {DEGREES}
SELECT id, kind, url, degree FROM graph_vertices LEFT JOIN degrees USING (id)"""


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with each vertex's degree, null for those without edges."""
    graph = _build_graph_with_vertices(spark, data_dir, "graph_vertices")
    joined = structure.outer_join_vertices(graph, degrees.degrees(graph.edges))
    return joined.vertices.select("id", "kind", "url", "degree")


RESEEDED_SCORES_SQL = f"""
WITH {EDGES}, {DEGREES}, {FINITE_SCORES}
SELECT id, coalesce(nullif(out_degree, 0), hub) AS hub,
    coalesce(nullif(in_degree, 0), authority) AS authority
FROM scores LEFT JOIN degrees USING (id)"""


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset hubs to out-degrees and authorities to in-degrees, keeping the input score where that degree is 0."""
    graph = _build_graph_with_vertices(spark, data_dir, "start_scores")
    graph = structure.map_vertices(
        graph, **{kind: finite_or_null(kind) for kind in SCORE_KINDS}
    )
    graph = structure.join_vertices(
        graph, degrees.out_degrees(graph.edges), hub=F.col("out_degree")
    )
    graph = structure.join_vertices(
        graph, degrees.in_degrees(graph.edges), authority=F.col("in_degree")
    )
    return graph.vertices


TRIPLETS_SQL = f"""
WITH {EDGES}
SELECT src, dst, attr, s.site_id AS src_site_id, s.url AS src_url,
    d.site_id AS dst_site_id, d.url AS dst_url
FROM edges LEFT JOIN graph_vertices AS s ON src = s.id LEFT JOIN graph_vertices AS d ON dst = d.id"""


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the site ID and URL of both endpoints."""
    return structure.triplets(
        _build_graph_with_vertices(spark, data_dir, "graph_vertices")
    ).select("src", "dst", "attr", "src_site_id", "src_url", "dst_site_id", "dst_url")


GRAPH_COUNTS_SQL = f"""
WITH {EDGES}, {DEGREES}
SELECT count(*) AS vertex_count, (SELECT count(*) FROM edges) AS edge_count,
    (SELECT count(DISTINCT (src, dst)) FROM edges) AS pair_count,
    (SELECT count(*) FROM edges WHERE src = dst) AS loop_count,
    count(*) FILTER (in_degree = 0) AS no_in_count, count(*) FILTER (out_degree = 0) AS no_out_count,
    (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS skipped_count
FROM degrees"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices, edges, distinct pairs, self-loops, sources, sinks and rows with a null endpoint."""
    return degrees.graph_counts(read_edges(spark, data_dir))


DEGREES_SQL = f"WITH {EDGES}, {DEGREES} SELECT * FROM degrees"


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and total degree of each endpoint."""
    return degrees.degrees(read_edges(spark, data_dir))


def _neighbor_chunks_sql(vertex_col: str, neighbor_col: str) -> str:
    return f"""
WITH {EDGES}, {DEGREES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY {vertex_col} ORDER BY {neighbor_col}) - 1) // 1000 AS piece_no
    FROM edges)
SELECT {vertex_col} AS id, piece_no, list({neighbor_col} ORDER BY {neighbor_col}) AS neighbors
FROM numbered GROUP BY ALL
UNION ALL SELECT id, 0, [] FROM degrees ANTI JOIN edges ON id = {vertex_col}"""


PREDECESSOR_CHUNKS_SQL = _neighbor_chunks_sql("dst", "src")


def in_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's predecessors, split into chunks to limit row size."""
    return neighbors.in_neighbors(Graph.from_edges(read_edges(spark, data_dir)))


SUCCESSOR_CHUNKS_SQL = _neighbor_chunks_sql("src", "dst")


def out_neighbor_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's successors in chunks, for graphs with very high out-degrees."""
    return neighbors.out_neighbors(Graph.from_edges(read_edges(spark, data_dir)))


SUCCESSORS_SQL = f"""
WITH {EDGES}, {DEGREES}, {ALL_VERTICES}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
FROM vertices LEFT JOIN edges ON id = src GROUP BY id"""


def out_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's successors as a single adjacency list."""
    return neighbors.out_neighbors(
        build_full_graph(spark, data_dir), piece_size=None
    ).drop("piece_no")


HUB_MESSAGES_SQL = f"""
WITH {EDGES}, {FINITE_SCORES}
SELECT dst AS id, count(*) AS message_count, sum(hub) AS message_sum, max(hub) AS message_max
FROM edges JOIN scores ON src = id WHERE hub IS NOT NULL GROUP BY dst"""


def aggregate_to_dst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and maximum of the input hub scores sent to each destination."""
    graph = _build_graph_with_vertices(spark, data_dir, "start_scores")
    return structure.aggregate_to_dst(
        graph, finite_or_null("src_hub"), reads=["src"], **_MESSAGE_AGGREGATIONS
    )


WEIGHTED_AUTHORITY_MESSAGES_SQL = f"""
WITH {EDGES}, {FINITE_SCORES}
SELECT src AS id, count(*) AS message_count, sum(attr * authority) AS message_sum,
    max(attr * authority) AS message_max
FROM edges JOIN scores ON dst = id WHERE attr > 0 AND authority IS NOT NULL GROUP BY src"""


def aggregate_to_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edge-weighted input authority scores by source, using only positive-weight edges."""
    graph = _build_graph_with_vertices(spark, data_dir, "start_scores")
    positive_graph = Graph(graph.vertices, graph.edges.filter("attr > 0"))
    message = F.col("attr") * finite_or_null("dst_authority")
    return structure.aggregate_to_src(
        positive_graph, message, reads=["dst"], **_MESSAGE_AGGREGATIONS
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES}, {DEGREES},
levels AS MATERIALIZED (
    SELECT least(s.degree, d.degree) AS level
    FROM edges JOIN degrees AS s ON src = s.id JOIN degrees AS d ON dst = d.id)
SELECT degree, count(*) AS vertex_count,
    (SELECT count(*) FROM degrees AS other WHERE other.degree >= this.degree) AS kept_vertices,
    (SELECT count(*) FROM levels WHERE level >= this.degree) AS kept_edges
FROM degrees AS this GROUP BY degree"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex count per degree and the size of the graph if pruned at that threshold."""
    return degrees.degree_distribution(read_edges(spark, data_dir))


COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {ALL_VERTICES},
adjacent AS MATERIALIZED (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges UNION SELECT id, id FROM vertices),
spread(id, label, fell) AS (
    SELECT id, id, true FROM vertices
    UNION ALL
    SELECT dst, min(label), min(label) < min(label) FILTER (src = dst)
    FROM spread JOIN adjacent ON id = src WHERE (SELECT bool_or(fell) FROM spread) GROUP BY dst)
SELECT id, min(label) AS component_id, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM spread GROUP BY id"""


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components. Scores outside the dominant component converge to zero."""
    return components.weak_components(build_full_graph(spark, data_dir))


DEGREE_CORE_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES},
adjacent AS MATERIALIZED (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
peeling(id, core_degree, fell) AS (
    SELECT id, degree, true FROM degrees
    UNION ALL
    SELECT this.id, count(*) FILTER (other.core_degree >= {DEGREE_THRESHOLD}) AS remaining,
        remaining < any_value(this.core_degree)
    FROM peeling AS this JOIN adjacent ON this.id = src JOIN peeling AS other ON other.id = dst
    WHERE (SELECT bool_or(fell) FROM peeling) GROUP BY this.id)
SELECT id, max(core_degree) AS degree, min(core_degree) AS core_degree
FROM peeling GROUP BY id HAVING min(core_degree) >= {DEGREE_THRESHOLD}"""


def degree_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core by repeating degree pruning until convergence."""
    return degrees.degree_core(read_edges(spark, data_dir), DEGREE_THRESHOLD)
