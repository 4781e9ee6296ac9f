import random
from collections import defaultdict

import pytest

from linkloom.operators import centrality, paths
from linkloom.plans import frontier
from linkloom.plans.buckets import BUCKET_BYTES_SETTING, BucketedTable
from linkloom.plans.matrix import MatrixVectorProduct
from tests.comparison import assert_same_rows
from tests.graphs import (
    make_edge_case_graph,
    drop_null_edges,
    create_edges_df,
    create_df,
)

# Bow-tie graph with a core (vertices 1-3), in and out regions, a tube, two tendrils, a vertex reachable only
# from a tendril, spider traps and a disconnected component of the same size as the core.
BOW_TIE = [
    (1, 2),
    (2, 3),
    (3, 1),
    (10, 1),
    (11, 10),
    (3, 20),
    (20, 21),
    (21, 20),
    (10, 30),
    (30, 20),
    (11, 40),
]
BOW_TIE += [
    (41, 21),
    (41, 50),
    (50, 50),
    (60, 61),
    (61, 62),
    (62, 60),
    (70, 70),
    (1, 2),
    (None, 80),
]


def make_sparse_graph(vertex_count, edge_count):
    rng = random.Random(vertex_count)
    return [
        (rng.randrange(vertex_count), rng.randrange(vertex_count))
        for _ in range(edge_count)
    ]


def all_distances(pairs, sources=None):
    """Return BFS distances from each of ``sources`` (default: all vertices) to every reachable vertex."""
    successors = defaultdict(set)
    for src, dst in drop_null_edges(pairs):
        successors[src].add(dst)
    distances = {}
    for source in sources or {
        vertex for pair in drop_null_edges(pairs) for vertex in pair
    }:
        distances[source], frontier, depth = {}, {source}, 0
        while frontier:
            distances[source] |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                dst for src in frontier for dst in successors[src]
            } - distances[source].keys(), depth + 1
    return distances


def expected_bow_tie(pairs):
    reachable = all_distances(pairs)
    components = {
        vertex: {other for other in reachable[vertex] if vertex in reachable[other]}
        for vertex in reachable
    }
    pivot = min(
        reachable, key=lambda vertex: (-len(components[vertex]), vertex), default=None
    )
    ancestors = {vertex for vertex in reachable if pivot in reachable[vertex]}
    for vertex, component in components.items():
        connected_sides = any(vertex in reachable[other] for other in ancestors) + bool(
            reachable[vertex].keys() & reachable[pivot].keys()
        )
        regions = {
            "core": pivot in component,
            "in": vertex in ancestors,
            "out": vertex in reachable[pivot],
        }
        region = next(
            (name for name, is_member in regions.items() if is_member),
            ("other", "tendril", "tube")[connected_sides],
        )
        targets = {dst for src, dst in drop_null_edges(pairs) if src in component}
        yield vertex, min(component), len(component), region, bool(
            targets
        ) and targets <= component


def test_strong_components_with_hot_vertices(spark, as_if_large):
    actual = paths.strong_components(create_edges_df(spark, make_edge_case_graph()))
    assert_same_rows(
        actual.collect(), [row[:3] for row in expected_bow_tie(make_edge_case_graph())]
    )


def make_path_graph(start, length):
    return [(n, n + 1) for n in range(start, start + length)]


def assert_distances_from_zero(spark, pairs):
    actual = paths.root_distances(
        create_edges_df(spark, pairs),
        create_df(spark, [("a", 0)], "topic string, id bigint"),
    )
    assert (
        dict(actual.select("id", "distance").collect()) == all_distances(pairs, [0])[0]
    )


@pytest.fixture
def full_scans(monkeypatch):
    scans = []
    original_gather = MatrixVectorProduct.gather

    def spy_gather(*args, **kwargs):
        scans.append(args)
        return original_gather(*args, **kwargs)

    monkeypatch.setattr(MatrixVectorProduct, "gather", spy_gather)
    return scans


def test_root_distances_traverses_long_paths_in_few_scans(spark, full_scans):
    calendar_edges = [
        (0, 1_000),
        *make_path_graph(1_000, 3_000),
        *((n, 0) for n in range(1_000, 4_000)),
        (2_500, 10_000),
    ]
    pagination_edges = [
        pair for edge in make_path_graph(10_000, 1_000) for pair in (edge, edge[::-1])
    ]
    assert_distances_from_zero(
        spark,
        make_sparse_graph(100, 300)
        + calendar_edges
        + pagination_edges
        + [(5, 10_900), (1_100, 3_900)],
    )
    assert len(full_scans) <= 60


def test_late_iterations_read_only_frontier_buckets(
    spark, full_scans, bucket_reads, monkeypatch
):
    monkeypatch.setattr(frontier, "_STEPS_BEFORE_SHORTCUTS", 13)
    assert_distances_from_zero(
        spark,
        make_sparse_graph(5_000, 60_000)
        + [(0, 10_000), *make_path_graph(10_000, 3_000)],
    )
    read_fractions = [
        fraction for columns, fraction in bucket_reads if "receiver" in columns
    ]
    assert (
        len(full_scans) == 10
        and len(read_fractions) <= 16
        and max(read_fractions[:4]) <= 1 / 32
    )


def test_skipping_converged_sketch_writes_preserves_estimates(
    spark, configure, monkeypatch, full_scans
):
    edges = create_edges_df(
        spark, make_sparse_graph(600, 9_000) + [(0, 1_000), *make_path_graph(1_000, 17)]
    )
    baseline = dict(centrality.harmonic_centrality(edges).collect())
    written_row_counts = []
    original_write = BucketedTable.write

    def spy_write(df, *args):
        table = original_write(df, *args)
        written_row_counts.extend(
            [table.read().count()] if "sketch" in df.columns else []
        )
        return table

    full_scans.clear()
    configure(BUCKET_BYTES_SETTING, "16384")
    monkeypatch.setattr(BucketedTable, "write", spy_write)
    assert dict(centrality.harmonic_centrality(edges).collect()) == baseline
    assert (
        len(full_scans) == 6
        and written_row_counts[0] == 618
        and len(written_row_counts) > 15
        and max(written_row_counts[1:]) <= 18
    )


def assert_centralities(spark, pairs, tolerance):
    expected = dict.fromkeys(distances := all_distances(pairs), 0)
    for source_distances in distances.values():
        for vertex, distance in source_distances.items():
            expected[vertex] += distance and 1 / distance
    actual = dict(
        centrality.harmonic_centrality(create_edges_df(spark, pairs)).collect()
    )
    assert actual == pytest.approx(expected, rel=tolerance, abs=0)


def test_harmonic_centrality_needs_few_scans_on_high_diameter_graph(spark, full_scans):
    calendar_edges = [
        (0, 1_000),
        *make_path_graph(1_000, 700),
        *((n, 0) for n in range(1_000, 1_700)),
    ]
    ladder_edges = [
        (5_000 + n, 5_003 + n - n % 3 + offset)
        for n in range(210)
        for offset in range(3)
    ]
    assert_centralities(
        spark,
        make_sparse_graph(200, 1_500)
        + calendar_edges
        + ladder_edges
        + [*make_path_graph(-130, 129), (-1, -130)],
        0.06,
    )
    assert len(full_scans) <= 180


def test_harmonic_centrality_caps_stride_to_limit_shortcut_edges(
    spark, monkeypatch, full_scans
):
    monkeypatch.setattr(centrality, "_SINGLE_STEPS", 3)
    monkeypatch.setattr(centrality, "_STEPS_PER_STRIDE", 3)
    clique = [(src, dst) for src in range(30) for dst in range(30)]
    assert_centralities(spark, [*make_path_graph(-10, 10), *clique], 1e-9)


def test_large_graph_uses_sketches_only_for_vertices_unresolved_by_pivots(
    spark, as_if_many_cells, monkeypatch
):
    sketched_vertex_counts = []
    original_gather = MatrixVectorProduct.gather

    def spy_gather(product, vector, **kwargs):
        sketched_vertex_counts.extend(
            [product._matrix.vertex_count] if "sketch" in vector.columns else []
        )
        return original_gather(product, vector, **kwargs)

    monkeypatch.setattr(MatrixVectorProduct, "gather", spy_gather)
    monkeypatch.setattr(centrality, "_PIVOT_ERROR", 0.012)
    peripheral_edges = [
        (0, 5_000),
        *make_path_graph(5_000, 12),
        (-1, 0),
        (-2, -1),
        (-5, -6),
        (-7, -7),
    ]
    assert_centralities(spark, make_sparse_graph(1_500, 9_000) + peripheral_edges, 0.05)
    assert 0 < max(sketched_vertex_counts) < 50


@pytest.mark.parametrize(
    ("extra", "absorbed"),
    [
        ([(2, 1), (1, 1)], {2, 3}),
        ([(n, 99) for n in range(90, 99)] + [(99, 10)], set()),
    ],
)
def test_large_graph_labels_only_vertices_outside_pivot_component(
    spark, as_if_many_cells, monkeypatch, extra, absorbed
):
    pairs = BOW_TIE + extra
    labelled_vertices = set()
    original_strong_components = paths.strong_components

    def spy_strong_components(edges):
        labelled_vertices.update(vertex for pair in edges.collect() for vertex in pair)
        return original_strong_components(edges)

    monkeypatch.setattr(paths, "strong_components", spy_strong_components)
    assert_same_rows(
        paths.bow_tie(create_edges_df(spark, pairs)).collect(), expected_bow_tie(pairs)
    )
    assert all_distances(pairs).keys() - labelled_vertices == absorbed


def test_topics_share_rows_and_remain_independent_across_panels(spark, full_scans):
    roots = [(None, 5), *((f"topic {n}", n % 4) for n in range(19))]
    actual = paths.root_distances(
        create_edges_df(spark, make_path_graph(0, 6)),
        create_df(spark, roots, "topic string, id bigint"),
    )
    expected = {
        (topic, vertex, vertex - root, root)
        for topic, root in roots
        for vertex in range(root, 7)
    }
    assert (
        actual.count() == len(expected)
        and set(map(tuple, actual.collect())) == expected
    )
    assert full_scans[0][1].count() <= 9
