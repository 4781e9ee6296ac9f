"""Approximate graph statistics from mergeable sketches, whose size does not depend on the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.dates import month_label, utc_month
from linkloom.graph import distinct_edges_with_self_loops, drop_null_endpoints
from linkloom.operators.degrees import degrees
from linkloom.plans.skew import find_hot_keys, salted_join
from linkloom.plans.workspace import materialize_and_count, store


def approx_graph_counts(edges: DataFrame, precision: int = 16) -> DataFrame:
    """Return ``period, edge_count, vertex_estimate, pair_estimate`` per UTC month of ``seen_at``.

    Undated edges form the period ``unknown``, and ``all`` merges the sketches of every period. The
    estimates come from HyperLogLog sketches of ``2**precision`` registers, so only sketches are shuffled.
    """
    monthly_sketches = (
        drop_null_endpoints(edges)
        .groupBy(utc_month("seen_at").alias("month"))
        .agg(
            F.count("*").alias("edges"),
            F.hll_union(
                *(F.hll_sketch_agg(endpoint, precision) for endpoint in ("src", "dst"))
            ).alias("ends"),
            F.hll_sketch_agg(F.xxhash64("src", "dst"), precision).alias("pairs"),
        )
    )
    periods = F.array(F.coalesce(month_label("month"), F.lit("unknown")), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.expr("sum(edges) AS edge_count"),
            _merged_estimate("ends").alias("vertex_estimate"),
            _merged_estimate("pairs").alias("pair_estimate"),
        )
    )


def approx_degree_quantiles(
    edges: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``kind, percentile, degree`` for in-, out- and total degrees, with a rank error of 1/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    degree_cols = {"in": "in_degree", "out": "out_degree", "total": "degree"}
    return (
        degrees(edges)
        .agg(
            *(
                F.percentile_approx(name, fractions, accuracy).alias(kind)
                for kind, name in degree_cols.items()
            )
        )
        .unpivot([], list(degree_cols), "kind", "degrees")
        .select("kind", F.posexplode("degrees").alias("index", "degree"))
        .select(
            "kind",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "degree",
        )
    )


def approx_supporter_counts(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate how many other vertices reach each vertex within two hops.

    Returns ``id, direct_count, supporter_estimate``. Each vertex sends a sketch of its sources along
    its out-edges (Becchetti et al., 2008), so paths of length two are never enumerated.
    """
    # With a self-loop at every vertex, two hops cover the paths of length 0, 1 and 2.
    edges_with_loops, row_count = materialize_and_count(
        store, distinct_edges_with_self_loops(edges)
    )
    source_sketches = (
        edges_with_loops.groupBy("dst")
        .agg(F.hll_sketch_agg("src", precision))
        .toDF("src", "sketch")
    )
    [hot_keys] = find_hot_keys(edges_with_loops, ["src"], rows=row_count)
    return (
        salted_join(
            edges_with_loops, source_sketches.hint("merge"), ["src"], hot=hot_keys
        )
        .groupBy(F.expr("dst AS id"))
        .agg(
            F.expr("count(*) - 1 AS direct_count"),
            (_merged_estimate("sketch") - 1).alias("estimate"),
        )
        .selectExpr(
            "id",
            "direct_count",
            "greatest(direct_count, estimate) AS supporter_estimate",
        )
    )


def order_independent_estimate(sketch: Column) -> Column:
    """Estimate a sketch's cardinality. The self-union forces a register-based estimate, independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _merged_estimate(sketch_col: str) -> Column:
    return order_independent_estimate(F.hll_union_agg(sketch_col))
