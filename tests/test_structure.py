import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom import Graph
from linkloom.operators import degrees, matrices, neighbors, structure, vectors
from linkloom.operators.components import weak_components
from tests.comparison import assert_same_rows
from tests.graphs import (
    HIGHEST,
    LOWEST,
    STAR,
    DenseGraph,
    make_edge_case_graph,
    drop_null_edges,
    create_edges_df,
    create_df,
)

ROWS = make_edge_case_graph()
PAIRS = drop_null_edges(ROWS)
DEGREE = Counter(vertex for pair in PAIRS for vertex in pair)
SCORE_SCHEMA = "id bigint, hub double, authority double"


def test_from_edges_validates_schema(spark):
    with pytest.raises(ValueError, match="'dst'"):
        Graph.from_edges(create_df(spark, [], "src bigint"))
    with pytest.raises(TypeError, match="must be bigint"):
        Graph.from_edges(
            create_edges_df(spark, STAR), create_df(spark, [], "id string")
        )


def test_graph_counts(spark):
    dense = DenseGraph(ROWS)
    self_loops = np.trace(dense.matrix)
    sources = sum(dense.in_degree == 0)
    sinks = sum(dense.out_degree == 0)
    expected = (len(DEGREE), len(PAIRS), len(set(PAIRS)), self_loops, sources, sinks, 3)
    assert degrees.graph_counts(create_edges_df(spark, ROWS)).collect() == [expected]
    assert degrees.graph_counts(create_edges_df(spark, [])).collect() == [(0,) * 7]
    assert degrees.vertex_count(Graph.from_edges(create_edges_df(spark, ROWS))) == len(
        DEGREE
    )


def test_join_vertices_applies_updates_including_nulls(spark):
    graph = Graph.without_edges(
        create_df(spark, [(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    )
    updates = create_df(spark, [(1, None), (2, "x"), (4, "y")], "id bigint, new string")
    updated = structure.join_vertices(graph, updates, name=F.col("new"))
    assert_same_rows(updated.vertices.collect(), [(1, None), (2, "x"), (3, "c")])


def test_aggregate_to_dst_reads_src_and_dst_attributes(spark, as_if_large):
    graph = structure.map_vertices(
        Graph.from_edges(create_edges_df(spark, ROWS)), odd=F.pmod("id", F.lit(2))
    )
    expected = Counter()
    for src, dst in PAIRS:
        expected[dst] += src % 2 + 2 * (dst % 2)
    aggregated = structure.aggregate_to_dst(
        graph, F.col("src_odd") + 2 * F.col("dst_odd")
    )
    assert_same_rows(aggregated.collect(), expected.items())


def test_degree_subgraph_keeps_vertices_isolated_by_pruning(spark):
    edges = create_edges_df(spark, STAR)
    pruned = degrees.degree_subgraph(edges, 2)
    assert (pruned.vertices.collect(), pruned.edges.collect()) == ([(1, 4)], [])
    with_isolated = degrees.degree_subgraph(edges, 0, spark.range(1, 7))
    assert (6, 0) in with_isolated.vertices.collect()


def test_degree_distribution(spark, as_if_large):
    expected = [
        (
            degree,
            count,
            sum(vertex_degree >= degree for vertex_degree in DEGREE.values()),
            sum(min(DEGREE[src], DEGREE[dst]) >= degree for src, dst in PAIRS),
        )
        for degree, count in Counter(DEGREE.values()).items()
    ]
    assert_same_rows(
        degrees.degree_distribution(create_edges_df(spark, ROWS)).collect(), expected
    )


def test_degree_core_iteratively_prunes_dangling_path(spark):
    dangling_path = [(n, n + 1) for n in range(3, 18)]
    edges = create_edges_df(spark, [(1, 2), (2, 3), (3, 1), (50, 50), *dangling_path])
    assert_same_rows(
        degrees.degree_core(edges, 2).collect(),
        [(1, 2, 2), (2, 2, 2), (3, 3, 2), (50, 2, 2)],
    )
    assert degrees.degree_core(edges, 3).collect() == []


def test_in_neighbors_returns_full_sorted_chunks_for_high_degree_vertices(
    spark, as_if_large
):
    expected = []
    for vertex in DEGREE:
        sources = sorted(src for src, dst in PAIRS if dst == vertex)
        expected += [
            (vertex, offset // 3, sources[offset : offset + 3])
            for offset in range(0, len(sources) or 1, 3)
        ]
    neighbor_chunks = neighbors.in_neighbors(
        Graph.from_edges(create_edges_df(spark, ROWS)), piece_size=3
    )
    assert_same_rows(neighbor_chunks.collect(), expected)


def test_weak_components_handles_long_path_disconnected_pair_and_singletons(
    spark, as_if_large
):
    path = [(n, n + 1) if n % 2 else (n + 1, n) for n in range(199)]
    edges = create_edges_df(spark, [*path, (HIGHEST, LOWEST), (500, 500), (600, None)])
    components = weak_components(
        Graph.from_edges(edges, create_df(spark, [(700,), (3,)], "id bigint"))
    )
    small_component_rows = [
        (LOWEST, LOWEST, 2),
        (HIGHEST, LOWEST, 2),
        (500, 500, 1),
        (700, 700, 1),
    ]
    assert_same_rows(
        components.collect(), [(n, 0, 200) for n in range(200)] + small_component_rows
    )


def test_adjacency_entries_and_gramian_match_dense_matrix(spark, as_if_large):
    dense = DenseGraph(ROWS)
    edges = create_edges_df(spark, ROWS)
    expected_entries = [
        (s, d, dense.index[s], dense.index[d], float(n))
        for (s, d), n in Counter(PAIRS).items()
    ]
    assert_same_rows(
        matrices.positioned_adjacency_entries(edges).collect(), expected_entries
    )
    product = dense.matrix.T @ dense.matrix
    expected_gramian = [
        (dense.ids[i], dense.ids[j], float(product[i, j]))
        for i, j in zip(*product.nonzero())
    ]
    assert_same_rows(
        matrices.gramian(matrices.adjacency_entries(edges)).collect(), expected_gramian
    )


def test_sparse_rows_sums_duplicates_and_drops_zero_entries(spark):
    rows = [
        (1, 9, 1.0),
        (1, -4, 2.0),
        (1, 9, 0.5),
        (1, 9, math.inf),
        (2, 9, 1.0),
        (2, 9, -1.0),
        (3, 9, None),
    ]
    entries = create_df(spark, rows, "row_id bigint, col_id bigint, val double")
    assert matrices.sparse_rows(entries).collect() == [(1, 0, [-4, 9], [2.0, 1.5])]
    assert_same_rows(
        matrices.transposed_rows(entries).collect(),
        [(-4, 0, [1], [2.0]), (9, 0, [1], [1.5])],
    )


@pytest.mark.parametrize("scale", [1.0, 1e300, 1e-300])
def test_l2_norm_avoids_overflow_and_underflow(spark, scale):
    rows = [(1, 3 * scale, 0.0), (2, -4 * scale, None), (3, math.nan, -math.inf)]
    scores = create_df(spark, rows, SCORE_SCHEMA)
    assert_same_rows(
        vectors.l2_norm(scores, "hub", "authority").collect(), [(5 * scale, 0.0)]
    )
    expected = [(1, 0.6, 0.0), (2, -0.8, None), (3, None, None)]
    assert_same_rows(
        vectors.l2_normalize(scores, "hub", "authority").collect(), expected
    )


def test_l2_normalize_handles_norm_exceeding_max_double(spark):
    scores = create_df(spark, [(n, 1e308, 1.0) for n in range(4)], SCORE_SCHEMA)
    assert_same_rows(
        vectors.l2_normalize(scores, "hub").select("hub").collect(), [(0.5,)] * 4
    )
