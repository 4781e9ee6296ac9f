"""Power iteration shared by all hub and authority rankings.

A vertex's hub score sums its successors' authority scores, and its authority score sums its
predecessors' hub scores. Both updates are linear, so intermediate scaling only affects the norm of the
result. The loop therefore returns unit vectors and tracks their norms in log space, which avoids
computing norms between checkpoints and prevents overflow for any number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import sql_double
from linkloom.plans.blocks import PackedVectors
from linkloom.plans.frames import full_outer_join
from linkloom.plans.matrix import PRODUCTS_PER_CHECKPOINT, SparseMatrix
from linkloom.plans.skew import lookup_join
from linkloom.plans.workspace import checkpoint, measure
from linkloom.validation import require_integer

HUB_FIRST = ("hub", "authority")
AUTHORITY_FIRST = ("authority", "hub")


@dataclass(frozen=True)
class PowerIterationResult:
    """The result of an unscaled power iteration, stored as unit vectors and log norms.

    ``scores`` holds L2-normalised ``id, hub, authority``, null where a vertex received no update.
    ``log_lengths`` maps each score kind to the base-10 logarithm of its unscaled norm at each checkpoint.
    """

    scores: DataFrame
    log_lengths: dict[str, list[float]]
    updates: tuple[str, ...]

    def log_length(self, kind: str, divisor: float = 1.0) -> float:
        """Return log10 of the final norm, as if every update had been divided by ``divisor``."""
        division_count = max(
            (
                step
                for step, updated_kind in enumerate(self.updates, 1)
                if updated_kind == kind
            ),
            default=0,
        )
        return self.log_lengths[kind][-1] - division_count * math.log10(divisor)


def init_degree_scores(matrix: SparseMatrix, crossed: bool = False) -> DataFrame:
    """Initialise hubs from the out-degree and authorities from the in-degree, or the reverse if ``crossed``."""
    hub_column, authority_column = (
        ("in_degree", "out_degree") if crossed else ("out_degree", "in_degree")
    )
    return (matrix.blocks or matrix).degrees.selectExpr(
        *matrix.key, f"{hub_column} AS hub", f"{authority_column} AS authority"
    )


def init_uniform_scores(matrix: SparseMatrix) -> DataFrame:
    """Initialise both scores to 1 for every endpoint."""
    return (matrix.blocks or matrix).degrees.selectExpr(
        *matrix.key, "1D AS hub", "1D AS authority"
    )


def update(matrix: SparseMatrix, scores: DataFrame, kind: str) -> DataFrame:
    """Compute new ``kind`` scores: hubs from authorities, or authorities from hubs.

    Cells are weighted by ``<kind>_weight`` if the matrix has that column, and by ``weight`` otherwise.
    """
    weight_column = _weight(matrix, kind)
    if kind == "hub":
        return matrix.to_src(scores, hub=f"{weight_column} * authority")
    return matrix.to_dst(scores, authority=f"{weight_column} * hub")


def update_packed(
    matrix: SparseMatrix, scores: PackedVectors, kind: str, keep_other: bool = False
) -> PackedVectors:
    """Apply the equivalent of :func:`update` to packed vectors, using the matrix's blocks."""
    other_kind, product = (
        ("authority", matrix.blocks.to_src)
        if kind == "hub"
        else ("hub", matrix.blocks.to_dst)
    )
    return product(
        scores,
        {kind: (_weight(matrix, kind), other_kind)},
        keep=[other_kind] if keep_other else [],
    )


def unpack_scores(matrix: SparseMatrix, scores: PackedVectors) -> DataFrame:
    """Unpack ``scores`` into ``id, hub, authority``, null where a vertex received no update."""
    return matrix.blocks.unpack(scores, hub="src", authority="dst")


def fill_null_scores(scores: DataFrame) -> DataFrame:
    """Replace null hub and authority scores with 0."""
    return scores.fillna(0.0, list(HUB_FIRST))


def advance(
    matrix: SparseMatrix, scores: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Run one iteration and return L2-normalised hubs and unscaled authorities, joined with ``extra_dfs``."""
    hubs, _ = _checkpoint_and_normalize(update(matrix, scores, "hub"), "hub")
    return fill_null_scores(
        full_outer_join(["id"], hubs, update(matrix, hubs, "authority"), *extra_dfs)
    )


def iterate(
    matrix: SparseMatrix,
    start: DataFrame,
    iterations: int,
    order: tuple[str, str] = HUB_FIRST,
    checkpoint_every: int = PRODUCTS_PER_CHECKPOINT,
) -> PowerIterationResult:
    """Update both score kinds ``iterations`` times, initialised from ``start`` (``id, hub, authority``)."""
    require_integer("iterations", iterations)
    if iterations and matrix.blocks:
        packed_scores = matrix.blocks.pack(matrix.adopt(start).select("id", order[1]))
        return _iterate_packed(
            matrix, packed_scores, order * iterations, checkpoint_every
        )
    log_norms: dict[str, list[float]] = {kind: [] for kind in order}
    log_scale = 0.0

    def rescale(scores: DataFrame, kind: str) -> DataFrame:
        nonlocal log_scale
        scores, norm = _checkpoint_and_normalize(scores, kind)
        log_norms[kind].append(log_scale + (math.log10(norm) if norm else -math.inf))
        log_scale = log_norms[kind][-1] if iterations else 0.0
        return scores

    scores = _run_alternating_updates(
        matrix, start, iterations, order, rescale, checkpoint_every
    )
    return PowerIterationResult(matrix.result(scores), log_norms, order * iterations)


def iterate_from_degrees(matrix: SparseMatrix, iterations: int) -> PowerIterationResult:
    """Run power iteration from :func:`init_degree_scores`, updating hubs first."""
    if iterations and matrix.blocks:
        initial_scores = matrix.blocks.computed(
            lambda block: {"authority": block.array("in_degree")}
        )
        return _iterate_packed(
            matrix, initial_scores, HUB_FIRST * iterations, PRODUCTS_PER_CHECKPOINT
        )
    return iterate(matrix, init_degree_scores(matrix), iterations)


def iterate_from_ones(matrix: SparseMatrix, iterations: int) -> PowerIterationResult:
    """Run power iteration from :func:`init_uniform_scores`, updating authorities first."""
    if iterations and matrix.blocks:
        initial_scores = matrix.blocks.computed(
            lambda block: {"hub": np.ones_like(block.array("out_degree"))}
        )
        return _iterate_packed(
            matrix,
            initial_scores,
            AUTHORITY_FIRST * iterations,
            PRODUCTS_PER_CHECKPOINT,
        )
    return iterate(matrix, init_uniform_scores(matrix), iterations, AUTHORITY_FIRST)


def iterate_groups(
    matrix: SparseMatrix, start: DataFrame, iterations: int
) -> DataFrame:
    """Rank all graphs in a grouped matrix together, L2-normalising each group independently."""

    def rescale(scores: DataFrame, kind: str) -> DataFrame:
        scores = checkpoint(scores)
        group_norms = scores.groupBy(*matrix.by).agg(
            F.expr(f"sqrt(sum({kind} * {kind})) AS _length")
        )
        normalized_score = F.expr(f"{kind} / if(_length > 0, _length, 1)")
        return (
            lookup_join(scores, group_norms, matrix.by)
            .withColumn(kind, normalized_score)
            .drop("_length")
        )

    scores = _run_alternating_updates(
        matrix, start, iterations, HUB_FIRST, rescale, PRODUCTS_PER_CHECKPOINT
    )
    return matrix.result(fill_null_scores(scores))


def _weight(matrix: SparseMatrix, kind: str) -> str:
    return f"{kind}_weight" if f"{kind}_weight" in matrix.cells.columns else "weight"


def _iterate_packed(
    matrix: SparseMatrix,
    scores: PackedVectors,
    updates: tuple[str, ...],
    checkpoint_every: int,
) -> PowerIterationResult:
    log_norms = {kind: [] for kind in updates}
    log_scale = 0.0
    for step, kind in enumerate(updates, start=1):
        scores = update_packed(matrix, scores, kind, keep_other=step == len(updates))
        if step % checkpoint_every == 0 or step >= len(updates) - 1:
            scores, norms = matrix.blocks.to_unit_length(scores)
            log_scale += math.log10(norms[kind]) if norms[kind] else -math.inf
            log_norms[kind].append(log_scale)
    return PowerIterationResult(
        matrix.result(unpack_scores(matrix, scores)), log_norms, updates
    )


def _checkpoint_and_normalize(scores: DataFrame, kind: str) -> tuple[DataFrame, float]:
    """Checkpoint ``scores`` and return them with ``kind`` L2-normalised, along with its original norm."""
    scores, metrics = measure(checkpoint, scores, length=f"sqrt(sum({kind} * {kind}))")
    normalized_score = F.expr(f"{kind} / {sql_double(metrics['length'] or 1.0)}")
    return scores.withColumn(kind, normalized_score), metrics["length"]


def _run_alternating_updates(
    matrix: SparseMatrix,
    scores: DataFrame,
    iterations: int,
    order: tuple[str, str],
    rescale: Callable[[DataFrame, str], DataFrame],
    checkpoint_every: int,
) -> DataFrame:
    require_integer("iterations", iterations)
    scores = matrix.adopt(scores)
    if iterations == 0:
        return rescale(rescale(scores, order[0]), order[1])
    *preceding_kinds, final_kind = order * iterations
    for step, kind in enumerate(preceding_kinds, start=1):
        scores = update(matrix, scores, kind)
        if step % checkpoint_every == 0 or step == len(preceding_kinds):
            scores = rescale(scores, kind)
    combined_scores = full_outer_join(
        matrix.key, scores, update(matrix, scores, final_kind)
    )
    return rescale(combined_scores, final_kind).select(*matrix.key, *HUB_FIRST)
