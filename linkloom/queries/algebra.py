"""Queries for vectors, sparse matrices and singular values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import decomposition, matrices, sampling, spectrum, vectors
from linkloom.plans.frames import summary_table
from linkloom.queries.common import (
    DEGREE_THRESHOLD,
    DEGREES,
    EDGES,
    FINITE_SCORES,
    pruned_ctes,
    read_edges,
    sigma_ctes,
)
from linkloom.sources.tables import read_table

SWEPT_THRESHOLDS = (1, 5, 15, 30, 50, 100)

_CELLS_CTE = """cells AS MATERIALIZED (
    SELECT row_id, col_id, sum(val) AS val FROM matrix_entries WHERE isfinite(val)
    GROUP BY ALL HAVING sum(val) != 0)"""

# Divide by the largest absolute value before squaring to avoid overflow and underflow.
_NORMS_CTE = f"""{FINITE_SCORES},
norms AS (
    SELECT coalesce(max(h) * sqrt(sum(pow(hub / h, 2))), 0) AS hub_norm,
        coalesce(max(a) * sqrt(sum(pow(authority / a, 2))), 0) AS authority_norm
    FROM (SELECT *, nullif(max(abs(hub)) OVER (), 0) AS h,
        nullif(max(abs(authority)) OVER (), 0) AS a FROM scores))"""


SCORE_NORMS_SQL = f"WITH {_NORMS_CTE} SELECT * FROM norms"


def l2_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norms of the input hub and authority vectors."""
    return vectors.l2_norm(
        read_table(spark, data_dir, "start_scores"), *vectors.SCORE_KINDS
    )


UNIT_SCORES_SQL = f"""
WITH {_NORMS_CTE}
SELECT id, hub / (SELECT if(hub_norm = 0, 1, hub_norm) FROM norms) AS hub,
    authority / (SELECT if(authority_norm = 0, 1, authority_norm) FROM norms) AS authority
FROM scores"""


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the input scores to unit L2 norm so they are comparable across runs."""
    return vectors.l2_normalize(
        read_table(spark, data_dir, "start_scores"), *vectors.SCORE_KINDS
    )


ADJACENCY_SQL = f"""
WITH {EDGES}, {DEGREES},
positions AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS position FROM degrees)
SELECT src AS row_id, dst AS col_id, s.position AS row_no, d.position AS col_no,
    count(*)::DOUBLE AS val
FROM edges JOIN positions AS s ON src = s.id JOIN positions AS d ON dst = d.id GROUP BY ALL"""


def adjacency_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's sparse adjacency matrix, with contiguous indices alongside the vertex IDs."""
    return matrices.positioned_adjacency_entries(read_edges(spark, data_dir))


SPARSE_ROWS_SQL = f"""
WITH {_CELLS_CTE}
SELECT row_id, list(col_id ORDER BY col_id) AS col_ids, list(val ORDER BY col_id) AS vals
FROM cells GROUP BY row_id"""


def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the coordinate (COO) entries into complete sparse rows."""
    entries = read_table(spark, data_dir, "matrix_entries")
    return matrices.sparse_rows(entries, piece_size=None).drop("piece_no")


def _sparse_row_chunks_sql(group_col: str, index_col: str) -> str:
    return f"""
WITH {_CELLS_CTE},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY {group_col} ORDER BY {index_col}) - 1) // 1000 AS piece_no
    FROM cells)
SELECT {group_col}, piece_no, list({index_col} ORDER BY {index_col}) AS {index_col}s,
    list(val ORDER BY {index_col}) AS vals
FROM numbered GROUP BY ALL"""


SPARSE_ROW_CHUNKS_SQL = _sparse_row_chunks_sql("row_id", "col_id")


def sparse_row_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rows in chunks, for matrices with very dense rows."""
    return matrices.sparse_rows(read_table(spark, data_dir, "matrix_entries"))


TRANSPOSED_ROW_CHUNKS_SQL = _sparse_row_chunks_sql("col_id", "row_id")


def transposed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rows of the transpose, chunked because some columns are very dense."""
    return matrices.transposed_rows(read_table(spark, data_dir, "matrix_entries"))


COCITATION_MATRIX_SQL = f"""
WITH {EDGES}, cells AS (SELECT src, dst, count(*)::DOUBLE AS val FROM edges GROUP BY ALL)
SELECT a.dst AS row_id, b.dst AS col_id, sum(a.val * b.val) AS val
FROM cells AS a JOIN cells AS b USING (src) GROUP BY ALL"""


def gramian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-citation matrix: how strongly two destinations are linked from the same sources."""
    return matrices.gramian(matrices.adjacency_entries(read_edges(spark, data_dir)))


MATRIX_SIGMA_SQL = f"""
WITH RECURSIVE {_CELLS_CTE}, entries AS (SELECT row_id AS src, col_id AS dst, val FROM cells),
{sigma_ctes("top", "entries", "val")}
SELECT (SELECT count(*) FROM cells) AS cell_count, sigma FROM top"""


def top_singular_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest singular value of the rectangular matrix."""
    return spectrum.top_singular_value(read_table(spark, data_dir, "matrix_entries"))


COCITATION_EIGENVALUE_SQL = f"""
WITH RECURSIVE {EDGES}, {sigma_ctes("top")} SELECT sigma * sigma AS eigenvalue FROM top"""


def gramian_eigenvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gramian's dominant eigenvalue, the per-iteration growth factor of unnormalized HITS scores."""
    eigenvalue = spectrum.gramian_eigenvalue(read_edges(spark, data_dir))
    return summary_table(spark, [(eigenvalue,)], "eigenvalue double")


PRUNED_SIGMA_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {pruned_ctes("pruned", DEGREE_THRESHOLD)},
{sigma_ctes("top", "pruned")}
SELECT (SELECT count(*) FROM degrees WHERE degree >= {DEGREE_THRESHOLD}) AS vertex_count,
    (SELECT count(*) FROM pruned) AS edge_count, sigma, sigma AS sigma_transpose
FROM top"""


def pruned_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap lower bound on the largest singular value using only high-degree vertices."""
    return spectrum.approx_singular_values(
        read_edges(spark, data_dir), DEGREE_THRESHOLD
    )


_THRESHOLD_SWEEP_CTES = ", ".join(
    f"{pruned_ctes(f'pruned{t}', t)}, {sigma_ctes(f'top{t}', f'pruned{t}')}"
    for t in SWEPT_THRESHOLDS
)
_THRESHOLD_SWEEP_UNION_SQL = " UNION ALL ".join(
    f"""SELECT {t} AS threshold, (SELECT count(*) FROM degrees WHERE degree >= {t}) AS vertex_count,
    (SELECT count(*) FROM pruned{t}) AS edge_count, sigma FROM top{t}"""
    for t in SWEPT_THRESHOLDS
)

SIGMA_BY_THRESHOLD_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {_THRESHOLD_SWEEP_CTES}
SELECT *, sigma / (SELECT nullif(sigma, 0) FROM top1) AS sigma_share FROM ({_THRESHOLD_SWEEP_UNION_SQL})"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare graph size and singular value accuracy across several degree thresholds."""
    return spectrum.threshold_sweep(read_edges(spark, data_dir), SWEPT_THRESHOLDS)


def sampled_singular_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the largest singular value from a 25% sample of the edges."""
    return sampling.sampled_singular_value(read_edges(spark, data_dir))


def leading_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five singular values, whose gaps indicate the convergence rate and stability of rankings."""
    return decomposition.leading_singular_values(read_edges(spark, data_dir))


def spectral_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four hub and four authority coordinates per vertex, capturing structure beyond the first component."""
    return decomposition.spectral_embedding(read_edges(spark, data_dir))
