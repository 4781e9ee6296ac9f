import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from linkloom.operators import cocitation, coupling, similarity
from linkloom.plans.skew import salted_join
from linkloom.plans.workspace import Workspace
from tests.comparison import assert_same_rows
from tests.graphs import make_edge_case_graph, drop_null_edges, create_edges_df

ROWS = (
    make_edge_case_graph()
    + [(40, n) for n in range(10, 45)]
    + [(41, n) for n in range(0, 50, 2)]
)
SOURCES = defaultdict(set)
TARGETS = defaultdict(set)
for source, target in drop_null_edges(ROWS):
    SOURCES[target].add(source)
    TARGETS[source].add(target)
DESTINATIONS = sorted(SOURCES)


def expected_top_matches(adjacency, count):
    """Return the expected ``top_cocited`` rows for a source-by-destination adjacency matrix."""
    cocitations = adjacency.T.astype(np.float32) @ adjacency.astype(np.float32)
    np.fill_diagonal(cocitations, 0)
    top_ids = np.argsort(-cocitations, axis=1, kind="stable")[:, :count].tolist()
    rows = (
        (n, rank, other)
        for n, others in enumerate(top_ids)
        for rank, other in enumerate(others, 1)
    )
    return [
        (n, rank, other, int(cocitations[n, other]))
        for n, rank, other in rows
        if cocitations[n, other]
    ]


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each intermediate table written by ``Workspace.store``."""
    row_counts, original_store = [], Workspace.store

    def spy_store(workspace, df):
        stored = original_store(workspace, df)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(Workspace, "store", spy_store)
    return row_counts


@pytest.mark.parametrize("wide", [0, 10, 1000])
def test_top_cocited_is_exact_for_any_fanout_threshold(spark, as_if_large, wide):
    expected = []
    for vertex in DESTINATIONS:
        cocitations = {
            other: len(SOURCES[vertex] & SOURCES[other])
            for other in DESTINATIONS
            if other != vertex
        }
        top_ids = sorted(
            (other for other in cocitations if cocitations[other]),
            key=lambda o: (-cocitations[o], o),
        )[:3]
        expected += [
            (vertex, rank, other, cocitations[other])
            for rank, other in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        cocitation.top_cocited(create_edges_df(spark, ROWS), 3, wide).collect(),
        expected,
    )


def test_top_cocited_avoids_pair_explosion_for_high_fanout_source(spark):
    star_edges = spark.range(100_000).selectExpr("-1L AS src", "id AS dst")
    matches = cocitation.top_cocited(star_edges, count=2)
    assert_same_rows(
        matches.groupBy("other_id").count().collect(),
        [(0, 99_999), (1, 99_999), (2, 2)],
    )


@pytest.mark.parametrize("destinations", [2_100, 4_200])
def test_overlapping_high_fanout_sources_avoid_quadratic_storage(
    spark, stored_sizes, destinations
):
    adjacency = np.random.default_rng(0).random((16, destinations)) < 0.5
    matches = cocitation.top_cocited(
        create_edges_df(spark, np.argwhere(adjacency).tolist())
    )
    assert_same_rows(matches.collect(), expected_top_matches(adjacency, 5))
    assert max(stored_sizes) <= adjacency.sum()


def test_top_cocited_with_more_high_fanout_sources_than_sketch_bits(spark, monkeypatch):
    monkeypatch.setattr(cocitation, "_MOST_SKETCH_WORDS", 1)
    adjacency = (
        np.random.default_rng(0).random((200, 120))
        < np.linspace(0.01, 0.3, 200)[:, None]
    )
    matches = cocitation.top_cocited(
        create_edges_df(spark, np.argwhere(adjacency).tolist()), wide=8
    )
    assert_same_rows(matches.collect(), expected_top_matches(adjacency, 5))


def test_similar_destinations_deduplicates_identical_source_sets(spark, stored_sizes):
    star_edges = spark.range(2_000).selectExpr("-1L AS src", "id AS dst")
    assert (
        similarity.similar_destinations(star_edges).filter("cosine = 1").count()
        == 1_999_000
    )
    assert max(stored_sizes) <= 2_000


def test_link_coupling(spark, as_if_large):
    expected = [
        (src, dst, len(TARGETS[src] & TARGETS[dst]), len(SOURCES[src] & SOURCES[dst]))
        for src, dst in set(drop_null_edges(ROWS))
        if src != dst
    ]
    assert_same_rows(
        coupling.link_coupling(create_edges_df(spark, ROWS)).collect(), expected
    )


def test_link_coupling_shuffles_each_neighbour_pair_once_per_vertex(spark, monkeypatch):
    shuffled_id_counts = []

    def spy_salted_join(neighbour_lists, *args, **kwargs):
        shuffled_id_counts.append(
            neighbour_lists.selectExpr("sum(size(low_ids))").first()[0]
        )
        return salted_join(neighbour_lists, *args, **kwargs)

    monkeypatch.setattr(coupling, "salted_join", spy_salted_join)
    pairs = list(combinations(range(12), 2))
    actual = coupling.link_coupling(create_edges_df(spark, pairs)).collect()
    assert_same_rows(actual, [(src, dst, 11 - dst, src) for src, dst in pairs])
    assert shuffled_id_counts == [math.comb(12, 3)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_candidate_filters_retain_all_similar_pairs(spark, as_if_large, threshold):
    cosines = [
        (
            a,
            b,
            len(SOURCES[a] & SOURCES[b]) / math.sqrt(len(SOURCES[a]) * len(SOURCES[b])),
        )
        for a, b in combinations(DESTINATIONS, 2)
    ]
    actual = similarity.similar_destinations(create_edges_df(spark, ROWS), threshold)
    assert_same_rows(actual.collect(), [row for row in cosines if row[2] >= threshold])


def test_top_cocited_prunes_tied_candidates_before_sorting(spark, monkeypatch):
    row_counts, original_best = [], cocitation._best
    monkeypatch.setattr(
        cocitation,
        "_best",
        lambda df, count: row_counts.append(df.count()) or original_best(df, count),
    )
    actual = cocitation.top_cocited(
        create_edges_df(spark, [(-1, n) for n in range(100)] + [(-2, 98), (-2, 99)]),
        count=2,
    )
    matches = {
        n: [(other, 1) for other in range(3) if other != n][:2] for n in range(98)
    }
    matches |= {98: [(99, 2), (0, 1)], 99: [(98, 2), (0, 1)]}
    expected = [
        (n, rank, *match)
        for n in matches
        for rank, match in enumerate(matches[n], start=1)
    ]
    assert_same_rows(actual.collect(), expected)
    assert max(row_counts) < 400


def test_high_degree_pairs_with_low_overlap_are_pruned_before_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_count_shared_sources = similarity.count_shared_sources

    def spy_count_shared_sources(candidates, pairs):
        candidate_counts.append(candidates.count())
        return original_count_shared_sources(candidates, pairs)

    monkeypatch.setattr(similarity, "count_shared_sources", spy_count_shared_sources)
    rng = np.random.default_rng(0)
    adjacency = rng.random((4000, 150)) < 0.025
    source_subsets = adjacency[:, :40] & (
        rng.random((4000, 40)) < np.linspace(0.15, 0.6, 40)
    )
    adjacency = np.hstack(
        [
            adjacency,
            source_subsets | (rng.random((4000, 40)) < np.linspace(0, 0.015, 40)),
        ]
    )
    cocitations = adjacency.T.astype(float) @ adjacency
    cosines = np.triu(
        cocitations / np.sqrt(np.outer(np.diag(cocitations), np.diag(cocitations))), 1
    )
    expected = [
        (a, b, float(cosines[a, b])) for a, b in np.argwhere(cosines >= 0.5).tolist()
    ]
    actual = similarity.similar_destinations(
        create_edges_df(spark, np.argwhere(adjacency).tolist())
    )
    assert_same_rows(actual.collect(), expected)
    assert 10 < len(expected) <= sum(candidate_counts) < 300
