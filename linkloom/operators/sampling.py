"""Estimate the largest singular value from a deterministic sample of the edges.

Sampling and rescaling individual edges would overestimate the value for a star graph by the square root
of the scale factor. Instead, whole rows and columns are sampled and scaled by the inverse square root of
their sampling probability (Frieze, Kannan and Vempala, 2004), which keeps row and column norms unbiased.
The few with the largest norms dominate the result and are always included.

For sparse rows, rescaling still biases the estimate upward by roughly a constant over the sampling rate.
A nested sample at half the rate estimates that constant so the bias can be subtracted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import hashed_uniform
from linkloom.graph import ENDPOINT_COLUMNS, edge_counts
from linkloom.operators.spectrum import matrix_sigma
from linkloom.plans.frames import summary_table
from linkloom.plans.matrix import open_matrix
from linkloom.plans.workspace import Workspace, measure
from linkloom.validation import require_fraction

_ALWAYS_SAMPLED_VERTICES_PER_END = 32
_SOLVER_TOLERANCE = 1e-2


def sampled_singular_value(
    edges: DataFrame, fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the edges and return one row: ``edge_count, sampled_count, sigma_estimate``.

    The estimate is least reliable when small dense blocks in a sparse graph determine the singular value.
    """
    require_fraction("fraction", fraction)
    with Workspace(edges.sparkSession) as workspace:
        cells = workspace.store(edge_counts(edges))
        # Sigma lies between the largest row or column norm and the geometric mean of the maximum degrees.
        lower_bound, upper_bound = 0.0, 1.0
        for endpoint in ENDPOINT_COLUMNS:
            top_vertex_ids, maxima = _top_vertices_by_norm(cells, endpoint, workspace)
            cells = cells.withColumn(
                f"{endpoint}_certain", F.col(endpoint).isin(top_vertex_ids)
            )
            lower_bound, upper_bound = max(
                lower_bound, math.sqrt(maxima["square"])
            ), upper_bound * math.sqrt(maxima["degree"])
        # Cells with many parallel edges skip vertex sampling: a fraction of their edges estimates the weight.
        draw_count = F.expr("int(NOT src_certain) + int(NOT dst_certain)")
        cells = cells.withColumn(
            "draws", F.when(F.col("weight") * fraction >= 2, 0).otherwise(draw_count)
        )
        edges_by_draws = dict(cells.groupBy("draws").sum("weight").collect())
        vertex_rate = _vertex_sampling_rate(
            edges_by_draws.get(1, 0), edges_by_draws.get(2, 0), fraction
        )
        with open_matrix(_draw(cells, fraction, vertex_rate, seed)) as matrix:
            sigma = matrix_sigma(matrix, _SOLVER_TOLERANCE)
            sampled_count = matrix.cells.agg(F.sum("taken")).first()[0] or 0
        with open_matrix(_draw(cells, fraction, vertex_rate / 2, seed)) as matrix:
            bias = max(matrix_sigma(matrix, _SOLVER_TOLERANCE) - sigma, 0.0) * (
                1 - vertex_rate
            )
    estimate = (
        min(max(sigma - bias, lower_bound), upper_bound) if sampled_count else 0.0
    )
    return summary_table(
        edges.sparkSession,
        [(int(sum(edges_by_draws.values())), int(sampled_count), estimate)],
        "edge_count long, sampled_count long, sigma_estimate double",
    )


def _top_vertices_by_norm(
    cells: DataFrame, endpoint: str, workspace: Workspace
) -> tuple[list[int], dict[str, float]]:
    """Return the top ``endpoint`` ids by row or column norm, and the maximum squared norm (``square``) and ``degree``."""
    vertex_stats = cells.groupBy(endpoint).agg(
        F.expr("sum(weight * weight) AS square"), F.expr("sum(weight) AS degree")
    )
    vertex_stats, maxima = measure(
        workspace.store, vertex_stats, square="max(square)", degree="max(degree)"
    )
    return [
        row[endpoint]
        for row in vertex_stats.orderBy(F.desc("square"), endpoint).take(
            _ALWAYS_SAMPLED_VERTICES_PER_END
        )
    ], maxima


def _vertex_sampling_rate(
    one_draw_count: float, two_draw_count: float, fraction: float
) -> float:
    """Solve for the per-vertex probability that samples ``fraction`` of the edges needing one or two draws."""
    target_count = fraction * (one_draw_count + two_draw_count)
    if not target_count:
        return 1.0
    return (
        2
        * target_count
        / (
            one_draw_count
            + math.sqrt(one_draw_count**2 + 4 * two_draw_count * target_count)
        )
    )


def _draw(
    cells: DataFrame, fraction: float, vertex_rate: float, seed: int
) -> DataFrame:
    """Return the sampled cells with their sampled edge count (``taken``) and rescaled ``weight``."""
    src_sampled, dst_sampled = (
        F.col(f"{endpoint}_certain")
        | (hashed_uniform(3 * seed + offset, endpoint) < vertex_rate)
        for offset, endpoint in enumerate(ENDPOINT_COLUMNS)
    )
    uses_edge_sampling = F.col("draws") == 0
    edge_sample_size = F.floor(
        F.col("weight") * fraction + hashed_uniform(3 * seed + 2, *ENDPOINT_COLUMNS)
    )
    sampled_count = F.when(uses_edge_sampling, edge_sample_size).when(
        src_sampled & dst_sampled, F.col("weight")
    )
    scale = F.when(uses_edge_sampling, fraction).otherwise(
        F.pow(F.lit(vertex_rate), F.col("draws") / 2)
    )
    return cells.select(
        *ENDPOINT_COLUMNS,
        sampled_count.alias("taken"),
        (sampled_count / scale).alias("weight"),
    ).filter("taken > 0")
