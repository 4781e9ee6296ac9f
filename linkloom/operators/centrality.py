"""Harmonic centrality using HyperBall (Boldi and Vigna, 2013), with stride doubling for long paths.

A HyperLogLog sketch represents the ball of vertices within a given distance of each vertex. Its growth in
one step estimates the number of vertices at exactly that distance. At large distances, an error of a few
hops barely affects the result, so balls that are still growing after many steps continue over links that
span 2, 4, 8 or more hops. The sketches are identical to those produced by single steps. Vertices added by a
stride are assigned its midpoint distance, which keeps the relative distance error below 1/30.

On large graphs, sending kilobytes along every link is too expensive. Balls are first represented as bitsets
of randomly sampled pivots (Eppstein and Wang, 2001), which is accurate enough for any vertex that is close
to much of the graph. Sketches are then propagated only among the remaining vertices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.sketches import order_independent_estimate
from linkloom.plans.chains import two_hop_links
from linkloom.plans.frames import full_outer_join, union_by_name, summary_table
from linkloom.plans.frontier import TraversalGraph, PropagationRule, open_links
from linkloom.plans.matrix import is_large
from linkloom.plans.skew import salted_join
from linkloom.plans.workspace import Workspace, measure, store

_SINGLE_STEPS = 45
_STEPS_PER_STRIDE = 15
_STEPS_PER_JOB = 3
_MAX_PATHS_PER_CELL = 16
# A dense sketch is a header of this size followed by its registers. The header depends on merge order.
_SKETCH_HEADER_BYTES = 40
_PIVOT_PRECISION = 10
_MAX_SAMPLING_ROUNDS = 4
# Maximum relative standard error at which a vertex's pivot estimate counts as converged.
_PIVOT_ERROR = 0.03
# Keep sampling while more than this fraction of vertices is unconverged but reached by this fraction of pivots.
_RESAMPLE_FRACTION = 0.1


def harmonic_centrality(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate the sum of 1 / distance from all other vertices to each endpoint, as ``id, centrality_estimate``.

    Sketches have ``2**precision`` registers. On chains, rings, trees and ladders, the number of steps is
    logarithmic in the longest distance. One step per hop is needed only when a long path leads *into* a
    large, well-connected subgraph that has too many multi-hop links to materialize.
    """
    spark = edges.sparkSession
    with open_links(edges) as graph, Workspace(spark) as workspace:
        estimator = (
            _estimate_with_pivots
            if is_large(spark, graph.matrix.cell_count)
            else _estimate_with_sketches
        )
        estimates = estimator(graph, precision, workspace)
        return store(
            estimates.selectExpr(
                "id", "greatest(centrality, 0D) AS centrality_estimate"
            )
        )


@dataclass(frozen=True)
class _SketchExpansion:
    """A ball expansion that starts at ``radius`` and grows by ``stride`` per step."""

    precision: int
    radius: int = 0
    stride: int = 1

    totals = ("centrality",)

    def after(self, steps: int) -> _SketchExpansion:
        return replace(self, radius=self.radius + steps * self.stride)

    def distance(self, step: int) -> float:
        return self.after(step).radius - (self.stride - 1) / 2

    @property
    def rule(self) -> PropagationRule:
        own_state = {
            f"own_{c}": f"max(if(id = receiver, {c}, NULL))"
            for c in ("reached", "contents", "centrality")
        }
        aggs = {"sketch": "hll_union_agg(sketch)"} | own_state
        row_bytes = 2**self.precision
        return PropagationRule(
            aggs,
            self._update,
            row_bytes=row_bytes,
            steps_per_job=_STEPS_PER_JOB,
            takes_shortcuts=False,
        )

    def _update(self, rows: DataFrame, step: int) -> DataFrame:
        is_dense = f"length(sketch) = {_SKETCH_HEADER_BYTES + 2**self.precision}"
        fingerprint = F.expr(
            f"if({is_dense}, xxhash64(substring(sketch, {_SKETCH_HEADER_BYTES + 1})), reached)"
        )
        rows = rows.withColumn(
            "reached", order_independent_estimate(F.col("sketch"))
        ).withColumn("contents", fingerprint)
        centrality = f"own_centrality + (reached - own_reached) / {self.distance(step)}D AS centrality"
        return rows.selectExpr(
            "id",
            "sketch",
            "reached",
            "contents",
            centrality,
            "contents != own_contents AS fresh",
        )


class _PivotExpansion(_SketchExpansion):
    """A ball expansion over bitsets of ``2**precision`` pivots. Empty balls have no row."""

    totals = ("centrality", "squares", "reached")

    @property
    def words(self) -> list[str]:
        return [f"word{n}" for n in range(2**self.precision // 64)]

    @property
    def rule(self) -> PropagationRule:
        own_state = {f"own_{c}": f"max(if(id = receiver, {c}, 0))" for c in self.totals}
        aggs = {word: f"bit_or({word})" for word in self.words} | own_state
        row_bytes = 8 * len(aggs)
        return PropagationRule(
            aggs,
            self._update,
            row_bytes=row_bytes,
            steps_per_job=_STEPS_PER_JOB,
            takes_shortcuts=False,
        )

    def _update(self, rows: DataFrame, step: int) -> DataFrame:
        reached = F.expr(" + ".join(f"bit_count({word})" for word in self.words)).cast(
            "bigint"
        )
        return rows.withColumn("reached", reached).selectExpr(
            "id",
            *self.words,
            "reached",
            "reached AS contents",
            f"own_centrality + (reached - own_reached) / {self.distance(step)}D AS centrality",
            f"own_squares + (reached - own_reached) / {self.distance(step) ** 2}D AS squares",
            "reached != own_reached AS fresh",
        )


def _estimate_with_sketches(
    graph: TraversalGraph, precision: int, workspace: Workspace
) -> DataFrame:
    """Return ``id, centrality``, estimated from a HyperLogLog sketch of each vertex's ball."""
    start = graph.degrees.groupBy("id").agg(
        F.hll_sketch_agg("id", precision).alias("sketch")
    )
    return _expand_balls(graph, start, _SketchExpansion(precision), workspace)


def _estimate_with_pivots(
    graph: TraversalGraph, precision: int, workspace: Workspace
) -> DataFrame:
    """Return ``id, centrality``, using pivot estimates where they converge and sketches elsewhere.

    The sketches miss paths through converged vertices. The contribution of those paths is the pivot sum
    over the whole graph minus the pivot sum over the subgraph of unconverged vertices.
    """
    sources = graph.degrees.filter("out_degree > 0").select("id")
    batch_size = 2**_PIVOT_PRECISION
    matrix = graph.matrix
    pivots = [
        row.id
        for row in sources.orderBy(F.xxhash64("id")).take(
            _MAX_SAMPLING_ROUNDS * batch_size
        )
    ]
    if not pivots:
        return _estimate_with_sketches(graph, precision, workspace)
    batches, sums = [], [graph.degrees.select("id")]
    for offset in range(0, len(pivots), batch_size):
        batches.append(pivots[offset : offset + batch_size])
        sums.append(_pivot_sums(graph, batches[-1], workspace))
        sample_size = offset + len(batches[-1])
        resample_expr = f"avg(double(NOT is_settled AND reached > {_RESAMPLE_FRACTION * sample_size}D))"
        totals, metrics = measure(
            workspace.store,
            _with_convergence_flag(union_by_name(sums), sample_size),
            hopeful=resample_expr,
        )
        if metrics["hopeful"] <= _RESAMPLE_FRACTION:
            break
    with open_links(
        matrix.result(matrix.cells_among(matrix.adopt(totals.filter("NOT is_settled"))))
    ) as subgraph:
        sketch_estimates = _estimate_with_sketches(subgraph, precision, workspace).toDF(
            "id", "sketched"
        )
        subgraph_sums = union_by_name(
            _pivot_sums(subgraph, batch, workspace) for batch in batches
        )
        subgraph_sums = subgraph_sums.groupBy("id").agg(
            F.expr("sum(centrality) AS covered")
        )
        joined = workspace.store(
            full_outer_join(["id"], totals, sketch_estimates, subgraph_sums).fillna(
                0.0, ["sketched", "covered"]
            )
        )
    # A vertex reached by fewer pivots than this cannot converge, so no path to it passes through a converged one.
    correction = f"if(reached >= {1 / _PIVOT_ERROR}D, centrality - covered, 0)"
    return joined.selectExpr(
        "id",
        f"sketched + {sources.count() / sample_size}D * {correction} AS centrality",
    )


def _pivot_sums(
    graph: TraversalGraph, pivots: list[int], workspace: Workspace
) -> DataFrame:
    """Count the pivots that reach each ``id``, and sum their inverse distances and squared inverse distances."""
    expansion = _PivotExpansion(_PIVOT_PRECISION)
    words = (
        f"if(place DIV 64 = {n}, shiftleft(1L, place % 64), 0L) AS {word}"
        for n, word in enumerate(expansion.words)
    )
    start = summary_table(
        graph.matrix.caller, enumerate(pivots), "place int, id bigint"
    )
    return _expand_balls(
        graph, start.selectExpr("id", *words, "0D AS squares"), expansion, workspace
    )


def _with_convergence_flag(sums: DataFrame, sample_size: int) -> DataFrame:
    """Aggregate all pivot batches and add ``is_settled``. The variance allows for one unsampled neighbour."""
    totals = sums.groupBy("id").agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in _PivotExpansion.totals
        )
    )
    variance = f"squares - centrality * centrality / {sample_size} + 1"
    return totals.selectExpr(
        "*", f"{variance} <= pow({_PIVOT_ERROR}D * centrality, 2) AS is_settled"
    )


def _expand_balls(
    graph: TraversalGraph,
    start: DataFrame,
    expansion: _SketchExpansion,
    workspace: Workspace,
) -> DataFrame:
    """Expand the single-vertex balls in ``start`` and return ``id`` with the ``expansion.totals`` columns."""
    start = start.selectExpr("*", "1L AS reached", "1L AS contents", "0D AS centrality")
    progress = graph.spread_for(_SINGLE_STEPS, start, expansion.rule)
    balls = (
        _expand_until_converged(
            graph, progress.rows, expansion.after(progress.steps), workspace
        )
        if progress.is_going
        else progress.rows
    )
    return balls.select("id", *expansion.totals)


def _expand_until_converged(
    graph: TraversalGraph,
    balls: DataFrame,
    expansion: _SketchExpansion,
    workspace: Workspace,
) -> DataFrame:
    """Expand ``balls`` to convergence and return the final totals per ``id``.

    A vertex leaves the iteration once it has no link at the current stride.
    """
    links = workspace.store(_links_to_incomplete_sketches(graph, balls, expansion))
    snapshots = [balls.selectExpr("id", *expansion.totals, "0 AS leg")]
    max_steps = _STEPS_PER_STRIDE
    while True:
        with open_links(links) as stride_graph:
            progress = stride_graph.spread_for(max_steps, balls, expansion.rule)
            balls = workspace.replace(balls, progress.rows)
        snapshots.append(
            workspace.store(
                balls.selectExpr("id", *expansion.totals, f"{len(snapshots)} AS leg")
            )
        )
        if not progress.is_going:
            return (
                union_by_name(snapshots)
                .groupBy("id")
                .agg(*(F.max_by(name, "leg").alias(name) for name in expansion.totals))
            )
        expansion = expansion.after(progress.steps)
        next_links = two_hop_links(links, _MAX_PATHS_PER_CELL * graph.matrix.cell_count)
        if next_links is None:
            max_steps = math.inf
        else:
            links, expansion = workspace.replace(links, next_links), replace(
                expansion, stride=2 * expansion.stride
            )


def _links_to_incomplete_sketches(
    graph: TraversalGraph, balls: DataFrame, expansion: _SketchExpansion
) -> DataFrame:
    """Return links to vertices whose sketch is not yet final. No other link can propagate an update.

    Final sketches do not depend on distances, so they can be computed with shortcuts enabled.
    """
    final_state = graph.spread(
        balls, replace(expansion.rule, takes_shortcuts=True)
    ).selectExpr("id", "contents AS final")
    incomplete = full_outer_join(
        ["id"], balls.select("id", "contents"), final_state
    ).filter("NOT contents <=> final")
    return salted_join(
        graph.pairs, incomplete.selectExpr("id AS dst"), ["dst"], "left_semi"
    ).select("src", "dst")
