import numpy as np
import pytest

from linkloom.operators import sketches
from tests.comparison import assert_same_rows, connect
from tests.graphs import DenseGraph, make_edge_case_graph, create_edges_df, utc_datetime


def test_approx_graph_counts_ignores_duplicates_and_row_order(spark):
    edges = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "id AS src", "id % 9000 AS dst", "timestamp_seconds(0) AS seen_at"
    )
    baseline, with_duplicates = (
        sorted(sketches.approx_graph_counts(df).drop("edge_count").collect())
        for df in (edges, edges.union(edges).repartition(3))
    )
    assert baseline == with_duplicates


def test_approx_supporter_counts_is_exact_at_low_cardinality(spark, as_if_large):
    pairs = make_edge_case_graph()
    dense = DenseGraph(pairs)
    off_diagonal = ~np.eye(len(dense.ids), dtype=bool)
    one_hop = dense.matrix > 0
    within_two_hops = dense.matrix + dense.matrix @ dense.matrix > 0
    expected = zip(
        dense.ids,
        (one_hop & off_diagonal).sum(0).tolist(),
        (within_two_hops & off_diagonal).sum(0).tolist(),
    )
    assert_same_rows(
        sketches.approx_supporter_counts(create_edges_df(spark, pairs)).collect(),
        expected,
    )
