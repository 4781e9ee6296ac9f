"""Compute the largest singular value of a matrix, or of a graph pruned by degree.

The solver runs the Lanczos method on the Gramian ``A^T A``, which is never materialized. Each iteration
is one Spark job with two matrix-vector products; only a few inner products return to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import hashed_uniform, sql_double
from linkloom.graph import edge_counts
from linkloom.operators.degrees import degree_subgraph
from linkloom.operators.matrices import nonzero_cells
from linkloom.plans.frames import full_outer_join, summary_table
from linkloom.plans.matrix import SparseMatrix, open_matrix
from linkloom.plans.workspace import checkpoint, measure
from linkloom.validation import require_integer

# The tolerance bounds the relative residual; the error of the value is about its square.
TOLERANCE = 1e-6
MAX_ITERATIONS = 300


class AccuracyWarning(RuntimeWarning):
    """An iterative method hit its iteration limit before converging to its tolerance."""


def top_singular_value(
    entries: DataFrame,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return one row of ``cell_count, sigma`` for the matrix given as ``row_id, col_id, val``."""
    with open_matrix(
        nonzero_cells(entries).toDF("src", "dst", "weight"), rescale=True
    ) as matrix:
        sigma = matrix_sigma(matrix, tolerance, max_iterations)
    return summary_table(
        entries.sparkSession,
        [(matrix.cell_count, sigma)],
        "cell_count long, sigma double",
    )


def graph_sigma(
    edges: DataFrame, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> float:
    """The largest singular value of the adjacency matrix; 0 without edges."""
    with open_matrix(edge_counts(edges)) as matrix:
        return matrix_sigma(matrix, tolerance, max_iterations)


def gramian_eigenvalue(
    edges: DataFrame, tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS
) -> float:
    """Return the largest eigenvalue of the co-citation matrix, the scores' growth factor per iteration."""
    return graph_sigma(edges, tolerance, max_iterations) ** 2


def approx_singular_values(edges: DataFrame, threshold: int) -> DataFrame:
    """Return one row with the size and ``sigma`` of the graph pruned at a degree ``threshold``.

    ``sigma`` never exceeds the full graph's value. A matrix and its transpose have the same singular
    values, so one solve also gives ``sigma_transpose``.
    """
    pruned = degree_subgraph(edges, threshold)
    with open_matrix(edge_counts(pruned.edges)) as matrix:
        sigma = matrix_sigma(matrix)
        edge_count = int(matrix.cells.agg(F.sum("weight")).first()[0] or 0)
    return summary_table(
        edges.sparkSession,
        [(pruned.vertices.count(), edge_count, sigma, sigma)],
        "vertex_count long, edge_count long, sigma double, sigma_transpose double",
    )


def threshold_sweep(edges: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the size and ``sigma`` of the pruned graph for each degree threshold.

    ``sigma_share`` is relative to the lowest threshold's ``sigma``. All thresholds share each pass over the edges.
    """
    with open_matrix(edge_counts(edges)) as matrix:
        pruned_graphs = _PrunedGraphs(matrix, thresholds)
        sigmas = _lanczos(
            matrix,
            pruned_graphs.in_degrees(),
            pruned_graphs.restrict,
            TOLERANCE,
            MAX_ITERATIONS,
        )
        vertex_totals = pruned_graphs.totals(pruned_graphs.members)
        edge_totals = pruned_graphs.totals(pruned_graphs.in_degrees())
    baseline_sigma = sigmas[thresholds.index(min(thresholds))]
    sigma_shares = [
        sigma / baseline_sigma if baseline_sigma else None for sigma in sigmas
    ]
    return summary_table(
        edges.sparkSession,
        zip(thresholds, vertex_totals, edge_totals, sigmas, sigma_shares),
        "threshold int, vertex_count long, edge_count long, sigma double, sigma_share double",
    )


def matrix_sigma(
    matrix: SparseMatrix,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    guess: DataFrame | None = None,
) -> float:
    """Return the largest singular value of an open matrix.

    ``guess`` (``id`` and a value for every column of the matrix) is a warm start close to the
    leading singular vector, such as authority scores; it saves most of the iterations.
    """
    if guess is None:
        # Mixed-sign entries could cancel out, so add jitter to the start vector of a signed matrix.
        jitter = hashed_uniform(0, "id") + 0.5 if matrix.signed else F.lit(1.0)
        guess = matrix.to_src.cells.groupBy("id").agg(F.sum(F.abs("weight")) * jitter)
    start = matrix.adopt(guess).toDF("id", "v0")
    [sigma] = _lanczos(
        matrix, start, lambda vector, _: vector, tolerance, max_iterations
    )
    return sigma * matrix.unit


def pruned_sigma(matrix: SparseMatrix, threshold: int) -> float:
    """Return the largest singular value of the subgraph induced by vertices of degree at least ``threshold``.

    The solver reads only that subgraph's cells, so a higher threshold makes it cheaper.
    """
    require_integer("threshold", threshold)
    filtered_vertices = matrix.degrees.filter(
        F.col("in_degree") + F.col("out_degree") >= threshold
    )
    with open_matrix(matrix.cells_among(filtered_vertices)) as pruned:
        return matrix_sigma(pruned)


class _PrunedGraphs:
    """Several pruned graphs, represented as one matrix and one vector column ``v<n>`` per threshold."""

    def __init__(self, matrix: SparseMatrix, thresholds: Sequence[int]) -> None:
        require_integer("the number of thresholds", len(thresholds), minimum=1)
        for threshold in thresholds:
            require_integer("threshold", threshold)
        self._matrix = matrix
        self._thresholds = thresholds
        self._names = [f"v{index}" for index in range(len(thresholds))]
        degrees = matrix.degrees.selectExpr("id", "in_degree + out_degree AS degree")
        self._degrees = degrees.filter(f"degree >= {min(thresholds)}")
        indicators = (
            f"double(degree >= {t}) AS {name}"
            for t, name in zip(thresholds, self._names)
        )
        self.members = self._degrees.selectExpr("id", *indicators)

    def restrict(self, vector: DataFrame, names: Sequence[str]) -> DataFrame:
        """Set each named column to 0 outside its pruned graph."""
        masked_cols = (
            f"if(degree >= {t}, {name}, 0) AS {name}"
            for t, name in zip(self._thresholds, names)
        )
        return vector.join(self._matrix.as_join_side(self._degrees), "id").selectExpr(
            "id", *masked_cols
        )

    def in_degrees(self) -> DataFrame:
        messages = {name: f"weight * {name}" for name in self._names}
        return self.restrict(self._matrix.to_dst(self.members, **messages), self._names)

    def totals(self, vector: DataFrame) -> list[int]:
        return [
            int(total or 0) for total in vector.agg(*map(F.sum, self._names)).first()
        ]


class _LanczosRecurrence:
    """Scalar state of one Lanczos run over the columns ``v`` (current), ``p`` (previous) and ``z`` (``A^T A v``)."""

    def __init__(self, index: int, tolerance: float) -> None:
        self.v, self.p, self.z = (f"{prefix}{index}" for prefix in "vpz")
        self.eigenvalue = 0.0
        self.converged = False
        self._tolerance = tolerance
        self._diagonal: list[float] = []
        self._beside: list[float] = []

    def inner_products(self) -> dict[str, str]:
        pairs = ((self.v, self.v), (self.v, self.z), (self.p, self.z), (self.z, self.z))
        return {a + b: f"sum({a} * {b})" for a, b in pairs}

    def advance(self, metrics: dict[str, float]) -> list[str]:
        """Update the eigenvalue estimate and return SQL for the next ``v`` and ``p``."""
        vv, vz, pz, zz = (metrics[name] for name in self.inner_products())
        if self.converged or vv == 0:
            self.converged = True
            return [f"0D AS {self.v}", f"0D AS {self.p}"]
        norm = math.sqrt(vv)
        alpha, beta = vz / vv, pz / norm
        self._diagonal.append(alpha)
        self._beside.append(beta)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(self._diagonal) + np.diag(self._beside[1:], -1)
        )
        residual = math.sqrt(max(zz / vv - alpha**2 - beta**2, 0.0)) * abs(
            eigenvectors[-1, -1]
        )
        self.eigenvalue = float(eigenvalues[-1])
        self.converged = residual <= self._tolerance * self.eigenvalue
        alpha_sql = sql_double(alpha)
        beta_sql = sql_double(beta)
        norm_sql = sql_double(norm)
        return [
            f"({self.z} - {alpha_sql} * {self.v}) / {norm_sql} - {beta_sql} * {self.p} AS {self.v}",
            f"{self.v} / {norm_sql} AS {self.p}",
        ]


def _lanczos(
    matrix: SparseMatrix,
    start: DataFrame,
    restrict: Callable[[DataFrame, Sequence[str]], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> list[float]:
    """Run one recurrence per value column of ``start``, applying ``restrict`` after each product."""
    require_integer("max_iterations", max_iterations, minimum=1)
    runs = [
        _LanczosRecurrence(index, tolerance) for index in range(len(start.columns) - 1)
    ]
    product_cols = [run.z for run in runs]
    state = start.selectExpr("*", *(f"0D AS {run.p}" for run in runs))
    for _ in range(max_iterations):
        product = restrict(
            matrix.to_src(state, **{r.z: f"weight * {r.v}" for r in runs}), product_cols
        )
        gramian_product = restrict(
            matrix.to_dst(product, **{z: f"weight * {z}" for z in product_cols}),
            product_cols,
        )
        metric_exprs = {
            name: sql for run in runs for name, sql in run.inner_products().items()
        }
        state, metrics = measure(
            checkpoint, full_outer_join(["id"], state, gramian_product), **metric_exprs
        )
        state = state.selectExpr(
            "id", *(sql for run in runs for sql in run.advance(metrics))
        )
        if all(run.converged for run in runs):
            break
    else:
        message = (
            f"singular value not within {tolerance} after {max_iterations} iterations"
        )
        warnings.warn(message, AccuracyWarning, stacklevel=2)
    return [math.sqrt(run.eigenvalue) for run in runs]
