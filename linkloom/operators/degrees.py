"""Vertex degrees, graph statistics, and degree-based pruning."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    edge_counts,
    has_both_endpoints,
    drop_null_endpoints,
)
from linkloom.operators.structure import outer_join_vertices, subgraph, triplets
from linkloom.plans.frames import full_outer_join
from linkloom.plans.matrix import SparseMatrix, open_matrix
from linkloom.plans.ordering import running_totals
from linkloom.plans.workspace import checkpoint, measure, store
from linkloom.validation import require_integer

_PRUNINGS_PER_CHECKPOINT = 6


def explode_endpoints(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each edge into one row per endpoint ``id``, with ``incoming`` true for the destination."""
    endpoints_expr = "inline(array(struct(src AS id, false AS incoming), struct(dst AS id, true AS incoming)))"
    return drop_null_endpoints(edges).select(F.expr(endpoints_expr), *extra_columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, in_degree, out_degree, degree`` per endpoint. Self-loops count in both directions."""
    return (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr("count_if(incoming) AS in_degree"),
            F.expr("count_if(NOT incoming) AS out_degree"),
            F.expr("count(*) AS degree"),
        )
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, in_degree`` for vertices with at least one incoming edge."""
    return (
        drop_null_endpoints(edges)
        .groupBy(F.expr("dst AS id"))
        .agg(F.expr("count(*) AS in_degree"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, out_degree`` for vertices with at least one outgoing edge."""
    return (
        drop_null_endpoints(edges)
        .groupBy(F.expr("src AS id"))
        .agg(F.expr("count(*) AS out_degree"))
    )


def vertex_count(graph: Graph) -> int:
    """Return the number of distinct vertices."""
    return graph.vertices.select("id").distinct().count()


def graph_counts(raw_edges: DataFrame) -> DataFrame:
    """Return a one-row summary of graph size and special cases that affect scores, in a single scan."""
    # Rows with a null endpoint are grouped as (null, null) and counted under the null vertex id.
    pair_counts = raw_edges.groupBy(
        *(
            F.when(has_both_endpoints(), F.col(endpoint)).alias(endpoint)
            for endpoint in ENDPOINT_COLUMNS
        )
    ).count()
    vertex_stats = (
        pair_counts.selectExpr(
            "posexplode(array(src, dst)) AS (is_dst, id)", "src = dst AS loop", "count"
        )
        .groupBy("id")
        .agg(
            F.expr("sum(is_dst * count) AS incoming"),
            F.expr("sum((1 - is_dst) * count) AS outgoing"),
            F.expr("sum(is_dst) AS pairs"),
            F.expr("sum(if(loop, is_dst * count, 0)) AS loops"),
        )
    )
    return vertex_stats.selectExpr(
        "count(id) AS vertex_count",
        "sum(incoming) FILTER (WHERE id IS NOT NULL) AS edge_count",
        "sum(pairs) FILTER (WHERE id IS NOT NULL) AS pair_count",
        "sum(loops) AS loop_count",
        "count_if(incoming = 0) AS no_in_count",
        "count_if(outgoing = 0) AS no_out_count",
        "sum(incoming) FILTER (WHERE id IS NULL) AS skipped_count",
    ).fillna(0)


def degree_subgraph(
    edges: DataFrame, threshold: int, vertices: DataFrame | None = None
) -> Graph:
    """Return the subgraph induced by vertices whose full-graph ``degree`` is at least ``threshold``.

    Pruning runs once, so a retained vertex may end up isolated. Candidates are the given ``vertices``
    with their attributes, or the edge endpoints by default.
    """
    require_integer("threshold", threshold)
    vertex_degrees = degrees(edges).select("id", "degree")
    if vertices is not None:
        vertex_degrees = outer_join_vertices(
            Graph(vertices.drop("degree"), edges), vertex_degrees
        ).vertices
    retained_vertices = store(
        vertex_degrees.fillna(0, ["degree"]).filter(F.col("degree") >= threshold)
    )
    return subgraph(Graph(retained_vertices, drop_null_endpoints(edges)), F.lit(True))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``vertex_count`` per ``degree``, and how many vertices and edges that threshold retains."""
    vertex_degrees = store(degrees(edges).select("id", "degree"))
    vertex_histogram = vertex_degrees.groupBy("degree").agg(
        F.expr("count(*) AS vertex_count")
    )
    edge_histogram = (
        triplets(
            Graph(vertex_degrees, drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS))
        )
        .groupBy(F.expr("least(src_degree, dst_degree) AS degree"))
        .agg(F.expr("count(*) AS edge_count"))
    )
    counts = checkpoint(
        full_outer_join(["degree"], vertex_histogram, edge_histogram).fillna(0)
    )
    return running_totals(
        counts,
        [F.desc("degree")],
        kept_vertices="vertex_count",
        kept_edges="edge_count",
    ).drop("edge_count")


def degree_core(edges: DataFrame, threshold: int) -> DataFrame:
    """Return ``id, degree, core_degree`` for the k-core, pruning at ``threshold`` until convergence."""
    require_integer("threshold", threshold)
    meets_threshold = f"core_degree >= {threshold}"
    with ExitStack() as stack:
        full_matrix = matrix = stack.enter_context(
            open_matrix(symmetrize_edges(edge_counts(edges)))
        )
        original_totals = row_totals = _row_totals(matrix)
        candidates = row_totals.withColumn("core_degree", F.col("degree"))
        while True:
            # Degrees never increase, so pruned vertices cannot requalify and need not be tracked.
            for _ in range(_PRUNINGS_PER_CHECKPOINT):
                candidates = matrix.to_dst(
                    candidates.filter(meets_threshold), core_degree="weight"
                )
            # The first two metrics match only if every sender in the last pass still meets the threshold.
            candidates, metrics = measure(
                checkpoint,
                candidates.join(matrix.as_join_side(row_totals), "id"),
                sent="sum(core_degree)",
                surviving=f"sum(if({meets_threshold}, degree, 0))",
                cells_left=f"sum(if({meets_threshold}, least(cells, core_degree), 0))",
            )
            if metrics["sent"] == metrics["surviving"]:
                core = (
                    full_matrix.result(candidates)
                    .filter(meets_threshold)
                    .select("id", "core_degree")
                    .join(original_totals, "id")
                )
                return core.selectExpr(
                    "id",
                    "bigint(degree) AS degree",
                    "bigint(core_degree) AS core_degree",
                )
            if metrics["cells_left"] <= matrix.cell_count / 2:
                matrix = stack.enter_context(
                    open_matrix(matrix.cells_among(candidates.filter(meets_threshold)))
                )
                row_totals = _row_totals(matrix)


def _row_totals(matrix: SparseMatrix) -> DataFrame:
    cells_by_row = matrix.to_dst.cells.groupBy("id")
    return checkpoint(
        cells_by_row.agg(F.expr("sum(weight) AS degree"), F.expr("count(*) AS cells"))
    )
