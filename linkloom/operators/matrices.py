"""Sparse matrices in coordinate (COO) format: ``row_id, col_id, val`` with arbitrary 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import Graph, edge_counts, distinct_vertex_ids
from linkloom.operators.structure import triplets
from linkloom.plans.ordering import PIECE_SIZE, assign_pieces, number_rows
from linkloom.plans.skew import tiled_join
from linkloom.plans.workspace import materialize_and_count, store
from linkloom.validation import require_columns


def nonzero_cells(entries: DataFrame) -> DataFrame:
    """Sum the finite entries of each cell and drop cells that sum to 0."""
    require_columns(entries, "entries", row_id="bigint", col_id="bigint", val="double")
    cells = entries.groupBy("row_id", "col_id").agg(
        F.sum(finite_or_null("val")).alias("val")
    )
    return cells.filter("val != 0")


def adjacency_entries(edges: DataFrame) -> DataFrame:
    """Return the adjacency matrix as one entry per distinct ``src, dst`` pair, holding its edge count."""
    return edge_counts(edges).toDF("row_id", "col_id", "val")


def positioned_adjacency_entries(edges: DataFrame) -> DataFrame:
    """Return :func:`adjacency_entries` with consecutive ``row_no`` and ``col_no`` indices in id order."""
    cells, cell_count = materialize_and_count(store, edge_counts(edges))
    vertex_indices = number_rows(distinct_vertex_ids(cells), ["id"], "no")
    return triplets(Graph(vertex_indices, cells), rows=cell_count).selectExpr(
        "src AS row_id",
        "dst AS col_id",
        "src_no AS row_no",
        "dst_no AS col_no",
        "weight AS val",
    )


def sparse_rows(entries: DataFrame, piece_size: int | None = PIECE_SIZE) -> DataFrame:
    """Return non-empty rows as ``row_id, piece_no, col_ids, vals``, in chunks of ``piece_size`` cells.

    With ``piece_size=None`` matrix rows are not chunked, so each one must fit in memory.
    """
    return _assemble_sparse_vectors(entries, "row_id", "col_id", piece_size)


def transposed_rows(
    entries: DataFrame, piece_size: int | None = PIECE_SIZE
) -> DataFrame:
    """Return :func:`sparse_rows` of the transpose as ``col_id, piece_no, row_ids, vals``."""
    return _assemble_sparse_vectors(entries, "col_id", "row_id", piece_size)


def gramian(entries: DataFrame) -> DataFrame:
    """Return the non-zero entries of ``A^T A``, which for a graph is the co-citation matrix.

    Output size is quadratic in the longest row, so no other operator materialises it. Only the upper
    triangle is aggregated and shuffled, and long rows are multiplied with a tiled join.
    """
    cells = store(nonzero_cells(entries))
    left = cells.selectExpr("row_id", "col_id AS a", "val AS a_val")
    right = cells.selectExpr("row_id", "col_id AS b", "val AS b_val")
    upper_triangle = (
        tiled_join(left, right, ["row_id"])
        .filter("a <= b")
        .groupBy("a", "b")
        .agg(F.expr("sum(a_val * b_val) AS val"))
        .filter("val != 0")
    )
    is_mirrored = F.expr("explode(if(a = b, array(false), array(false, true)))")
    return upper_triangle.withColumn("mirrored", is_mirrored).selectExpr(
        "if(mirrored, b, a) AS row_id", "if(mirrored, a, b) AS col_id", "val"
    )


def _assemble_sparse_vectors(
    entries: DataFrame, group_column: str, index_column: str, piece_size: int | None
) -> DataFrame:
    return (
        assign_pieces(
            nonzero_cells(entries),
            group_column,
            index_column,
            piece_size,
            sized_like=entries,
        )
        .groupBy(group_column, "piece_no")
        .agg(F.sort_array(F.collect_list(F.struct(index_column, "val"))).alias("cells"))
        .selectExpr(
            group_column,
            "piece_no",
            f"cells.{index_column} AS {index_column}s",
            "cells.val AS vals",
        )
    )
