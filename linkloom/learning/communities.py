"""Community detection by maximizing directed modularity (Leicht and Newman, 2008).

Hard assignments converge prematurely, so each vertex has a soft membership in every community. Updates
favor communities where its neighbors' weight exceeds the value expected from the community's size.
Each vertex is finally assigned to the community with its highest membership.

Each update blends the previous membership vector with a sparse target vector (``aim<n>``). The sum of neighbor
memberships (``pull<n>``) is linear in them, so only the targets are propagated, and each vertex blends
their sum with its previous neighbor sum.
"""

from __future__ import annotations

import math
import warnings
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import sql_double
from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    edge_counts,
    drop_null_endpoints,
)
from linkloom.operators.spectrum import AccuracyWarning
from linkloom.operators.structure import triplets
from linkloom.plans.frames import full_outer_join
from linkloom.plans.matrix import SparseMatrix, open_matrix
from linkloom.plans.workspace import checkpoint, measure
from linkloom.validation import require_integer

# Fraction of the previous membership retained per update. This damping stops neighbors from swapping communities.
_INERTIA = 0.2


def detect_communities(
    edges: DataFrame,
    count: int = 8,
    tolerance: float = 0.01,
    max_iterations: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return ``id, community`` for every endpoint, with at most ``count`` communities numbered from 0.

    Iteration stops when the relative change in soft modularity is within ``tolerance``.
    Emits an ``AccuracyWarning`` if it does not converge within ``max_iterations``.
    """
    require_integer("count", count, minimum=1)
    require_integer("max_iterations", max_iterations)
    volume_aggs = {
        f"{direction}{n}": f"sum({direction}_degree * m{n})"
        for direction in ("in", "out")
        for n in range(count)
    }
    with open_matrix(symmetrize_edges(edge_counts(edges), mark="outgoing")) as matrix:
        degrees = matrix.to_dst.cells.groupBy("id").agg(
            F.expr("sum(if(outgoing, weight, 0)) AS out_degree"),
            F.expr("sum(if(outgoing, 0, weight)) AS in_degree"),
        )
        initial_memberships = (
            f"double(pmod(xxhash64({seed:d}, id), {count}) = {n}) AS m{n}"
            for n in range(count)
        )
        state, totals = measure(
            checkpoint,
            degrees.selectExpr("*", *initial_memberships),
            edges="sum(in_degree)",
            **volume_aggs,
        )
        edge_count, previous_objective = totals["edges"], -math.inf
        converged = not edge_count
        state = state.selectExpr(
            "*",
            *(
                sql
                for n in range(count)
                for sql in (f"m{n} AS aim{n}", f"0D AS pull{n}")
            ),
        )
        for iteration in range(0 if converged else max_iterations):
            volume_shares = {name: totals[name] / edge_count for name in volume_aggs}
            neighbor_sums = _sum_neighbor_memberships(
                matrix, state, count, _INERTIA if iteration else 0.0
            )
            checkpoint_fn = partial(_checkpoint_columns, neighbor_sums.columns)
            neighbor_sums, totals = measure(
                checkpoint_fn,
                _update_memberships(neighbor_sums, count, volume_shares),
                fit="sum(fit)",
                **volume_aggs,
            )
            state = _update_memberships(neighbor_sums, count, volume_shares)
            if converged := math.isclose(
                totals["fit"], previous_objective, rel_tol=tolerance
            ):
                break
            previous_objective = totals["fit"]
    if not converged:
        message = (
            f"communities not within {tolerance} after {max_iterations} iterations"
        )
        warnings.warn(message, AccuracyWarning, stacklevel=2)
    memberships = F.array(*(f"m{n}" for n in range(count)))
    best_community = F.array_position(memberships, F.array_max(memberships)) - 1
    return matrix.result(state).select(
        "id", best_community.cast("int").alias("community")
    )


def modularity(edges: DataFrame, communities: DataFrame) -> float:
    """Compute directed modularity: the fraction of intra-community edges minus that expected from the degrees."""
    graph = Graph(
        communities.select("id", "community"),
        drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS),
    )
    endpoints = triplets(graph).selectExpr(
        "posexplode(array(src_community, dst_community)) AS (is_dst, community)",
        "src_community = dst_community AS inside",
    )
    totals = endpoints.groupBy("community").agg(
        F.expr("double(sum(is_dst)) AS incoming"),
        F.expr("double(sum(1 - is_dst)) AS outgoing"),
        F.expr("count_if(inside) / 2 AS inside"),
    )
    modularity_expr = (
        "sum(inside) / sum(incoming) - sum(incoming * outgoing) / pow(sum(incoming), 2)"
    )
    return totals.selectExpr(modularity_expr).first()[0] or 0.0


def _checkpoint_columns(names: list[str], frame: DataFrame) -> DataFrame:
    return checkpoint(frame.select(*names))


def _sum_neighbor_memberships(
    matrix: SparseMatrix, state: DataFrame, count: int, inertia: float
) -> DataFrame:
    """Return each vertex's memberships as ``old<n>`` and the weighted sums of neighbor memberships as ``pull<n>``."""
    community_ids = range(count)
    vertex_cols = ["id", "out_degree", "in_degree"]
    target_sums = matrix.to_dst(
        state,
        where="id != receiver",
        **{f"aimed{n}": f"weight * aim{n}" for n in community_ids},
    )
    previous_state = state.select(
        *vertex_cols,
        *(f"{prefix}{n}" for prefix in ("m", "pull") for n in community_ids),
    )
    sum_exprs = (
        f"{inertia}D * pull{n} + {1 - inertia}D * coalesce(aimed{n}, 0) AS pull{n}"
        for n in community_ids
    )
    return full_outer_join(["id"], previous_state, target_sums).selectExpr(
        *vertex_cols, *(f"m{n} AS old{n}" for n in community_ids), *sum_exprs
    )


def _update_memberships(
    neighbor_sums: DataFrame, count: int, volume_shares: dict[str, float]
) -> DataFrame:
    """Add the target memberships ``aim<n>``, the updated memberships ``m<n>``, and ``fit``.

    ``fit`` is each vertex's contribution to the modularity objective under the previous memberships.
    """
    community_ids = range(count)
    gain_exprs = (
        f"pull{n} - out_degree * {sql_double(volume_shares[f'in{n}'])}"
        f" - in_degree * {sql_double(volume_shares[f'out{n}'])} AS gain{n}"
        for n in community_ids
    )
    squared_norm_expr = " + ".join(
        f"pow(greatest(gain{n}, 0), 2)" for n in community_ids
    )
    target_exprs = (
        f"if(length > 0, greatest(gain{n}, 0) / length, old{n}) AS aim{n}"
        for n in community_ids
    )
    membership_exprs = (
        f"if(length > 0, {_INERTIA}D * old{n} + {1 - _INERTIA}D * greatest(gain{n}, 0) / length, old{n})"
        f" AS m{n}"
        for n in community_ids
    )
    objective_expr = " + ".join(f"gain{n} * old{n}" for n in community_ids)
    return (
        neighbor_sums.selectExpr("*", *gain_exprs)
        .selectExpr("*", f"sqrt({squared_norm_expr}) AS length")
        .selectExpr(
            *neighbor_sums.columns,
            f"{objective_expr} AS fit",
            *target_exprs,
            *membership_exprs,
        )
    )
