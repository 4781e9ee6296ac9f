import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import embeddings, tiles
from linkloom.llm.cells import CellIndex, Cell
from linkloom.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
)
from linkloom.llm.embeddings import find_near_duplicate_vectors
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(directions, cosine, rng):
    orthogonal = rng.standard_normal(directions.shape)
    orthogonal = normalize_rows(
        orthogonal - directions * (orthogonal * directions).sum(axis=1, keepdims=True)
    )
    return cosine * directions + np.sqrt(1 - np.square(cosine)) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize(
    ("count", "length"), [(10**3, 64), (10**10, 64), (10**6, 300), (10**3, 8)]
)
def test_tuning_maintains_recall_across_sizes(count, length):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.standard_normal((1_000, length)))
    lsh = CrossPolytopeHash.tuned(count, length, 0.95, recall=0.999, probes=4, seed=0)
    base_buckets = lsh.buckets(base)
    neighbor_buckets = lsh.buckets(make_vectors_at_cosine(base, 0.95, rng))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(base_buckets, neighbor_buckets)])
        >= 0.99
    )
    assert np.array_equal(lsh.buckets(base[7:8]), base_buckets[7:8])


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((600, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:300], 0.9501, rng),
            make_vectors_at_cosine(base[300:], 0.9499, rng),
        ]
    )
    link_counts = collect_by_id(
        find_near_duplicate_vectors(
            create_df(spark, enumerate(vectors.tolist()), SCHEMA)
        ),
        "n_links",
        "vec_id",
    )
    assert sum(link_counts[n] for n in range(300)) >= 297
    assert not any(link_counts[n] for n in range(300, 600))


def around(axes, pairwise_cosine, rng):
    """Sample a unit vector near each axis. Samples of one axis have a similarity of about ``pairwise_cosine``."""
    noise = rng.standard_normal(axes.shape) / math.sqrt(axes.shape[1])
    return normalize_rows(
        math.sqrt(pairwise_cosine) * axes + math.sqrt(1 - pairwise_cosine) * noise
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of ordered candidate pairs that each search submits for comparison."""
    pair_counts = []

    def spy_compare_in_tiles(postings_df, *args):
        clique_sizes_df = postings_df.groupBy("bucket", "clique").count()
        bucket_sizes_df = clique_sizes_df.groupBy("bucket").agg(
            F.expr("sum(count) AS all"),
            F.expr("sum(if(clique > 0, count * (count - 1), 0)) AS spared"),
        )
        pair_counts.append(
            bucket_sizes_df.selectExpr("sum(all * (all - 1) - spared)").first()[0]
        )
        return tiles.compare_in_tiles(postings_df, *args)

    monkeypatch.setattr(embeddings, "compare_in_tiles", spy_compare_in_tiles)
    return pair_counts


def get_actual_and_expected_links(spark, vectors):
    expected = np.concatenate(
        [
            (chunk @ vectors.T >= 0.95).sum(axis=1) - 1
            for chunk in np.array_split(vectors, 20)
        ]
    )
    link_counts = collect_by_id(
        find_near_duplicate_vectors(
            create_df(spark, enumerate(vectors.tolist()), SCHEMA)
        ),
        "n_links",
        "vec_id",
    )
    return np.array([link_counts[n] for n in range(len(vectors))]), expected


@pytest.mark.parametrize(
    ("count", "clusters", "background"), [(8_000, 1, 0.8), (12_000, 3, 0.7)]
)
def test_clustered_vectors_produce_few_candidate_pairs(
    spark, compared, count, clusters, background
):
    rng = np.random.default_rng(3)
    axes = normalize_rows(rng.standard_normal((clusters, 64)))
    base = around(axes[np.arange(count) % clusters], background, rng)
    # Place pairs near the mean and at every angle where its spherical cap's boundary may lie.
    cosines = np.r_[[0.97] * 3, [0.55] * 97, np.linspace(0.55, 0.9, 200)]
    base[:300] = make_vectors_at_cosine(axes[[0] * 300], cosines[:, None], rng)
    actual, expected = get_actual_and_expected_links(
        spark, np.vstack([base, make_vectors_at_cosine(base[:600], 0.9501, rng)])
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    assert compared[0] < 0.01 * len(actual) ** 2


def test_topic_clusters_with_shared_mean_get_separate_caps(spark, compared):
    rng = np.random.default_rng(4)
    topics = around(normalize_rows(rng.standard_normal((1, 64)))[[0] * 6], 0.6, rng)
    base = around(topics[np.arange(12_000) % 6], 0.8, rng)
    actual, expected = get_actual_and_expected_links(
        spark, np.vstack([base, make_vectors_at_cosine(base[:600], 0.9501, rng)])
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    assert compared[0] < 0.01 * len(actual) ** 2


def test_large_near_duplicate_group_within_cluster_produces_few_candidate_pairs(
    spark, compared
):
    rng = np.random.default_rng(6)
    base = around(normalize_rows(rng.standard_normal((1, 64)))[[0] * 6_000], 0.8, rng)
    vectors = np.vstack(
        [
            around(base[[-1] * 3_000], 0.998, rng),
            base,
            make_vectors_at_cosine(base[:300], 0.9501, rng),
        ]
    )
    actual, expected = get_actual_and_expected_links(spark, vectors)
    assert (actual <= expected).all() and (expected - actual).sum() <= 6
    assert compared[0] < 0.01 * len(actual) ** 2


def test_cap_search_cost_scales_near_linearly_with_vector_count():
    rng = np.random.default_rng(7)
    sample = around(normalize_rows(rng.standard_normal((1, 64)))[[0] * 1_000], 0.8, rng)
    vectors = np.vstack([sample, make_vectors_at_cosine(sample, 0.9501, rng)])
    index = CellIndex(
        (Cell(hashing=CrossPolytopeHash(tables=1, hashes=4, probes=4, seed=0)),), 0.95
    )
    index = index.with_caps(list(index.caps_around(vectors)))
    costs = []
    for count in (10_000, 160_000):
        tuned_index = index.tuned({0: 1, 1: count}, recall=0.999)
        buckets = np.concatenate(
            [
                bucket_ids
                for _, cell, _, bucket_ids, _ in tuned_index.entries(sample)
                if cell[0] == 1
            ]
        )
        bucket_sizes = np.unique(buckets, return_counts=True)[1]
        scale = count / len(sample)
        num_entries = len(buckets) * scale
        num_pairs = (bucket_sizes * (bucket_sizes - 1)).sum() / 2 * scale**2
        buckets_by_row = [set() for _ in vectors]
        for rows, _, _, bucket_ids, _ in tuned_index.entries(vectors):
            for row, bucket in zip(rows.tolist(), bucket_ids.tolist()):
                buckets_by_row[row].add(bucket)
        assert (
            np.mean(
                [
                    bool(a & b)
                    for a, b in zip(buckets_by_row, buckets_by_row[len(sample) :])
                ]
            )
            >= 0.99
        )
        costs.append(num_entries + num_pairs)
    assert math.log(costs[1] / costs[0], 16) < 1.4


def test_dense_clusters_with_border_points_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.standard_normal((40, 32)))
    centroids[1] = make_vectors_at_cosine(centroids[:1], 0.945, rng)
    neighbors = make_vectors_at_cosine(
        centroids[[0] * 150 + [1] * 60], rng.uniform(0.96, 1, (210, 1)) ** 0.7, rng
    )
    vectors = np.vstack(
        [centroids, neighbors * rng.uniform(0.1, 10, (210, 1)), neighbors[[5] * 40]]
    )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    vectors_df = with_conflicting_columns(
        create_df(spark, enumerate(vectors.tolist()), SCHEMA), "n_links"
    )
    assert_same_rows(
        find_near_duplicate_vectors(
            vectors_df, recall=1 - 1e-7, block_rows=16
        ).collect(),
        [
            (n, int(is_similar[n].sum()) - 1, component_id, n == component_id)
            for n, component_id in component_ids.items()
        ],
    )


def test_compares_each_pair_once_and_skips_pairs_within_clique(spark):
    def list_pairs(batch):
        ids = batch["id"].tolist()
        left = batch.left
        right = batch.right
        spans = map(range, batch.bounds, batch.bounds[1:])
        pairs = [
            sorted((ids[a], ids[b]))
            for span in spans
            for a in span
            for b in span
            if a < b and left[a] and right[b]
        ]
        return [pairs]

    cliques = [1] * 30 + [2] * 10 + [0] * 10
    postings_df = create_df(
        spark,
        [(7, *member) for member in enumerate(cliques)],
        "bucket bigint, id bigint, clique int",
    )
    actual = tiles.compare_in_tiles(
        postings_df, list_pairs, "pair array<bigint>", block_rows=4
    ).collect()
    expected = [
        [a, b]
        for a in range(50)
        for b in range(a + 1, 50)
        if not cliques[a] == cliques[b] != 0
    ]
    assert sorted(row.pair for row in actual) == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(create_df(spark, rows, SCHEMA)).collect(),
        [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 30, 31)]
        + [(n, 3, 20, n == 20) for n, _ in valid_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], SCHEMA)).count() == 0
