"""HITS hub and authority rankings (Kleinberg, 1999) with several normalisation schemes.

Each variant takes ``src, dst`` edges, counts duplicates and self-loops, and scores every endpoint.
The variants differ in their initial scores, update order, and the divisor applied to each update.
``sigma`` is the largest singular value of the adjacency matrix restricted to vertices with degree
at least ``threshold``; the iterations always run on the full graph.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import ENDPOINT_COLUMNS, Graph, edge_counts, drop_null_endpoints
from linkloom.operators import power
from linkloom.operators.spectrum import matrix_sigma, pruned_sigma
from linkloom.operators.vectors import SCORE_KINDS, l2_norm, l2_normalize
from linkloom.plans.matrix import SparseMatrix, open_counts, open_matrix
from linkloom.validation import require_columns, require_integer


@dataclass(frozen=True)
class SpectralRanking:
    """``scores`` (``id, hub, authority``) and the ``sigma`` used to scale them."""

    scores: DataFrame
    sigma: float


def hits(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run standard HITS initialised from degrees and return L2-normalised ``id, hub, authority``."""
    _validate_params(iterations)
    with open_counts(edges) as matrix:
        return power.fill_null_scores(
            power.iterate_from_degrees(matrix, iterations).scores
        )


def hits_weighted(edges: DataFrame, weight: Column, iterations: int = 10) -> DataFrame:
    """Run :func:`hits` with a per-edge ``weight``, which must not be negative or null."""
    _validate_params(iterations)
    cells = (
        drop_null_endpoints(edges)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.sum(weight.cast("double")).alias("weight"))
    )
    with open_matrix(cells, rescale=True) as matrix:
        if matrix.signed:
            raise ValueError("edge weights must not be negative")
        return power.fill_null_scores(
            power.iterate(matrix, power.init_degree_scores(matrix), iterations).scores
        )


def hits_warm(
    edges: DataFrame, previous_scores: DataFrame, iterations: int = 3
) -> DataFrame:
    """Warm-start :func:`hits` from ``authority`` in ``previous_scores``, using 0 for missing values."""
    require_integer("iterations", iterations, minimum=1)
    require_columns(previous_scores, "earlier scores", id="bigint", authority="double")
    with open_matrix(edge_counts(edges)) as matrix:
        previous_authorities = previous_scores.select(
            "id", finite_or_null("authority").alias("authority")
        )
        dst_vertices = matrix.degrees.filter("in_degree > 0").select("id")
        initial_scores = matrix.workspace.cache(
            dst_vertices.join(previous_authorities, "id", "left").fillna(
                0.0, ["authority"]
            )
        )
        return power.fill_null_scores(
            power.iterate(
                matrix, l2_normalize(initial_scores, "authority"), iterations
            ).scores
        )


def hits_spectral(
    edges: DataFrame, threshold: int, iterations: int = 10, crossed_start: bool = False
) -> SpectralRanking:
    """Run HITS dividing each update by ``sigma`` instead of a norm, then L2-normalise once at the end.

    By default the scores match :func:`hits`. With ``crossed_start``, hubs are initialised from the
    in-degree and authorities from the out-degree. A vertex that is never updated then keeps a non-zero
    initial score, and ``sigma`` determines its magnitude relative to the updated scores.
    """
    _validate_params(iterations, threshold)
    with open_matrix(edge_counts(edges)) as matrix:
        initial_scores = power.init_degree_scores(matrix, crossed_start)
        sigma = _compute_sigma(matrix, threshold)
        result = power.iterate(matrix, initial_scores, iterations)
    if not crossed_start or not sigma:
        return SpectralRanking(power.fill_null_scores(result.scores), sigma)

    def coalesce_score(kind: str) -> Column:
        log_norm = result.log_length(kind, sigma)
        updated_scale = 10 ** min(log_norm, 0)
        initial_scale = 10 ** -max(log_norm, 0)
        return F.coalesce(
            F.col(kind) * updated_scale, F.col(f"start_{kind}") * initial_scale
        ).alias(kind)

    joined = result.scores.join(
        initial_scores.toDF("id", "start_hub", "start_authority"), "id"
    )
    return SpectralRanking(
        l2_normalize(
            joined.select("id", *map(coalesce_score, SCORE_KINDS)), *SCORE_KINDS
        ),
        sigma,
    )


def hits_spectral_raw(
    edges: DataFrame, threshold: int = 0, iterations: int = 10
) -> SpectralRanking:
    """Run HITS initialised from degrees, dividing each update by ``sigma`` without normalising."""
    _validate_params(iterations, threshold)
    with open_matrix(edge_counts(edges)) as matrix:
        result = power.iterate(matrix, power.init_degree_scores(matrix), iterations)
        sigma = _compute_sigma(matrix, threshold, result)
    log_norms = {kind: result.log_length(kind, sigma or 1.0) for kind in SCORE_KINDS}
    return SpectralRanking(_rescale_scores(result.scores, log_norms), sigma)


def hits_classic(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run HITS initialised from degrees, dividing each updated vector by its previous norm.

    This computes one norm per update, and the result generally does not have unit norm.
    """
    _validate_params(iterations)
    with open_matrix(edge_counts(edges)) as matrix:
        initial_scores = power.init_degree_scores(matrix)
        if not matrix.cell_count or not iterations:
            return matrix.result(initial_scores)
        result = power.iterate(matrix, initial_scores, iterations, checkpoint_every=1)
        hub_log_norm, authority_log_norm = map(
            math.log10, l2_norm(initial_scores, *SCORE_KINDS).first()
        )
    # In log space: new norm = the other vector's norm + growth from this update - previous norm.
    previous_unscaled = authority_log_norm
    for unscaled_hub, unscaled_authority in zip(
        *(result.log_lengths[kind] for kind in SCORE_KINDS)
    ):
        hub_log_norm = (
            authority_log_norm + (unscaled_hub - previous_unscaled) - hub_log_norm
        )
        authority_log_norm = (
            hub_log_norm + (unscaled_authority - unscaled_hub) - authority_log_norm
        )
        previous_unscaled = unscaled_authority
    return _rescale_scores(
        result.scores, {"hub": hub_log_norm, "authority": authority_log_norm}
    )


def hits_sqrt_n(edges: DataFrame, iterations: int = 30) -> DataFrame:
    """Run HITS initialised to 1, updating authorities first and L2-normalising at the end.

    This is equivalent to dividing each update by the square root of the vertex count, which cancels in
    the final normalisation. The edges are scanned repeatedly, so they should be persisted or cheap to read.
    """
    _validate_params(iterations)
    with open_counts(edges, reread=True) as matrix:
        return power.fill_null_scores(
            power.iterate_from_ones(matrix, iterations).scores
        )


def hits_gramian(
    edges: DataFrame, threshold: int = 1, iterations: int = 50
) -> DataFrame:
    """Run HITS initialised to 1, updating authorities first and dividing each update by ``sigma`` squared.

    The scores quickly underflow a double, so they are returned as ``id, log10_hub,
    log10_authority``. A log score is null if the vertex is never updated, and negative infinity
    if its score is roughly 300 or more orders of magnitude below the largest.
    """
    _validate_params(iterations, threshold)
    with open_matrix(edge_counts(edges)) as matrix:
        result = power.iterate_from_ones(matrix, iterations)
        divisor = _compute_sigma(matrix, threshold, result) ** 2 or 1.0

    def to_log_score(kind: str) -> Column:
        normalized_log_score = F.when(F.col(kind) == 0, -math.inf).otherwise(
            F.log10(kind)
        )
        return (normalized_log_score + result.log_length(kind, divisor)).alias(
            f"log10_{kind}"
        )

    return result.scores.select("id", *map(to_log_score, SCORE_KINDS))


def hits_graph(graph: Graph, iterations: int, threshold: int = 0) -> Graph:
    """Return the graph with :func:`hits_gramian` scores on its vertices and edge ``attr`` cast to double.

    Vertices get both log scores, plus ``hub`` and ``authority`` within the range of a double. A
    vertex that is never updated keeps its initial score of 1.
    """
    _validate_params(iterations, threshold)
    if drop_null_endpoints(graph.edges).isEmpty() and not graph.vertices.isEmpty():
        raise ValueError("a graph without edges has no singular value to divide by")
    log_columns = [f"log10_{kind}" for kind in SCORE_KINDS]
    scores = hits_gramian(graph.edges, threshold, iterations)
    vertices = (
        graph.vertices.drop(*log_columns)
        .join(scores, "id", "left")
        .fillna(0.0, log_columns)
    )
    vertices = vertices.withColumns(
        {kind: F.pow(10.0, name) for kind, name in zip(SCORE_KINDS, log_columns)}
    )
    attr = F.col("attr") if "attr" in graph.edges.columns else F.lit(1)
    return Graph(vertices, graph.edges.withColumn("attr", attr.cast("double")))


def _validate_params(iterations: int, threshold: int = 0) -> None:
    require_integer("iterations", iterations)
    require_integer("threshold", threshold)


def _compute_sigma(
    matrix: SparseMatrix,
    threshold: int,
    warm_start: power.PowerIterationResult | None = None,
) -> float:
    """Compute ``sigma``, which is 0 only for an empty graph. An existing ranking can warm-start the solver."""
    if not matrix.cell_count:
        return 0.0
    if threshold <= 1:
        initial_guess = (
            warm_start.scores.select("id", "authority").dropna() if warm_start else None
        )
        return matrix_sigma(matrix, guess=initial_guess)
    sigma = pruned_sigma(matrix, threshold)
    if not sigma:
        raise ValueError(
            f"no edge is left at degree threshold {threshold}; choose a lower one"
        )
    return sigma


def _rescale_scores(scores: DataFrame, log_norms: dict[str, float]) -> DataFrame:
    if max(log_norms.values()) > sys.float_info.max_10_exp:
        raise OverflowError(
            "the scores outgrew a double; lower the threshold or the iterations"
        )
    return power.fill_null_scores(scores).withColumns(
        {kind: F.col(kind) * 10**log_norm for kind, log_norm in log_norms.items()}
    )
