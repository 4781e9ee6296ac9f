"""Starting scores and single updates, for callers who run their own loop."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    edge_counts,
    distinct_vertex_ids,
    drop_null_endpoints,
)
from linkloom.operators.degrees import degrees
from linkloom.operators.power import init_degree_scores
from linkloom.operators.spectrum import pruned_sigma
from linkloom.operators.structure import aggregate_to_dst, aggregate_to_src
from linkloom.operators.vectors import SCORE_KINDS
from linkloom.plans.matrix import open_matrix
from linkloom.plans.workspace import materialize_and_count, store
from linkloom.validation import require_columns


def degree_seed(edges: DataFrame) -> DataFrame:
    """``id, hub, authority``: every endpoint's out-degree and in-degree."""
    return degrees(edges).selectExpr(
        "id", "double(out_degree) AS hub", "double(in_degree) AS authority"
    )


def scaled_degree_seed(
    edges: DataFrame, threshold: int, crossed: bool = False
) -> DataFrame:
    """:func:`degree_seed` plus ``scaled_hub`` and ``scaled_authority``.

    These are divided by the root of the vertex count and by the singular value of the graph pruned
    at ``threshold``, which equals one free update of a uniform unit vector. They are null if the
    pruned graph has no edge. ``crossed`` exchanges the two degrees.
    """
    with open_matrix(edge_counts(edges)) as matrix:
        sigma = pruned_sigma(matrix, threshold)
        divisor = F.lit(math.sqrt(matrix.vertex_count) * sigma)
        seeds = matrix.result(init_degree_scores(matrix, crossed))
    return seeds.withColumns(
        {f"scaled_{kind}": F.try_divide(kind, divisor) for kind in SCORE_KINDS}
    )


def authority_step(
    edges: DataFrame,
    scores: DataFrame,
    divisor: float | None = None,
    keep_unreached: bool = False,
) -> DataFrame:
    """``id, hub, authority`` of every endpoint after summing the hubs over its in-edges.

    The sum is divided by ``divisor``, by default the root of the vertex count. A vertex without
    in-edges drops to 0 unless ``keep_unreached``. Missing and non-finite scores count as 0.
    """

    def sums(graph: Graph) -> DataFrame:
        return aggregate_to_dst(graph, F.expr("coalesce(src_hub, 0)"), reads=["src"])

    return _step(edges, scores, "authority", sums, divisor, keep_unreached)


def hub_step(
    edges: DataFrame,
    scores: DataFrame,
    divisor: float | None = None,
    keep_unreached: bool = False,
) -> DataFrame:
    """Like :func:`authority_step`, summing the authorities over each vertex's out-edges."""

    def sums(graph: Graph) -> DataFrame:
        return aggregate_to_src(
            graph, F.expr("coalesce(dst_authority, 0)"), reads=["dst"]
        )

    return _step(edges, scores, "hub", sums, divisor, keep_unreached)


def _step(
    edges: DataFrame,
    scores: DataFrame,
    kind: str,
    sums: Callable[[Graph], DataFrame],
    divisor: float | None,
    keep_unreached: bool,
) -> DataFrame:
    require_columns(scores, "scores", id="bigint", hub="double", authority="double")
    if divisor is not None and not divisor > 0:
        raise ValueError(f"divisor must be positive, not {divisor!r}")
    known = scores.select(
        "id", *(finite_or_null(name).alias(name) for name in SCORE_KINDS)
    )
    vertices, count = materialize_and_count(store, distinct_vertex_ids(edges))
    received = F.col("message_sum") / (divisor or math.sqrt(max(count, 1)))
    return (
        vertices.join(known, "id", "left")
        .fillna(0.0, list(SCORE_KINDS))
        .join(
            sums(Graph(known, drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS))),
            "id",
            "left",
        )
        .withColumn(
            kind, F.coalesce(received, F.col(kind) if keep_unreached else F.lit(0.0))
        )
        .drop("message_sum")
    )
