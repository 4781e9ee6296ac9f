import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom import Graph
from linkloom.operators import hits, steps
from tests.comparison import assert_same_rows
from tests.graphs import (
    CYCLE,
    KARATE,
    STAR,
    DenseGraph,
    make_edge_case_graph,
    create_edges_df,
    create_df,
    unit,
)

EDGE_CASE_GRAPH = make_edge_case_graph()

# Known hub and authority scores of six club members after ten unnormalised iterations.
KARATE_RAW_SCORES = {
    1: (0.0, 7.7914556507),
    2: (1.6100050449, 4.7012098390),
    3: (2.5790463466, 5.3737415888),
    17: (0.1724221687, 0.0),
    33: (8.4300272684, 2.0110970459),
    34: (10.2115331005, 0.0),
}


def test_raw_spectral_scores_of_the_karate_club(spark):
    result = hits.hits_spectral_raw(
        create_edges_df(spark, KARATE), threshold=0, iterations=10
    )
    assert result.sigma == pytest.approx(5.077593406719097, rel=1e-11)
    scores = {row.id: (row.hub, row.authority) for row in result.scores.collect()}
    for member, expected in KARATE_RAW_SCORES.items():
        assert scores[member] == pytest.approx(expected, abs=1e-9)
    assert np.linalg.norm(list(scores.values()), axis=0) == pytest.approx(
        [17.2279351199, 17.1743761837]
    )


@pytest.mark.parametrize("crossed", [False, True])
def test_spectral_follows_its_definition(spark, as_if_large, crossed):
    dense = DenseGraph(EDGE_CASE_GRAPH)
    sigma = dense.sigma(threshold=8)
    hub, authority = (
        (dense.in_degree, dense.out_degree)
        if crossed
        else (dense.out_degree, dense.in_degree)
    )
    for _ in range(3):
        hub = np.where(dense.out_degree > 0, dense.matrix @ authority / sigma, hub)
        authority = np.where(
            dense.in_degree > 0, dense.matrix.T @ hub / sigma, authority
        )
    result = hits.hits_spectral(
        create_edges_df(spark, EDGE_CASE_GRAPH), 8, iterations=3, crossed_start=crossed
    )
    assert result.sigma == pytest.approx(sigma, rel=1e-10)
    dense.assert_columns(result.scores, hub=unit(hub), authority=unit(authority))


def test_crossed_start_on_a_star_leaves_only_the_starting_values(spark):
    scores = hits.hits_spectral(
        create_edges_df(spark, STAR), 0, iterations=2, crossed_start=True
    ).scores
    DenseGraph(STAR).assert_columns(
        scores, hub=[0, 0.5, 0.5, 0.5, 0.5], authority=[1, 0, 0, 0, 0]
    )


def test_pruning_away_every_edge_fails(spark):
    with pytest.raises(ValueError, match="no edge is left"):
        hits.hits_spectral(create_edges_df(spark, KARATE), threshold=13, iterations=1)


def test_classic_divides_by_the_previous_norm(spark):
    dense = DenseGraph(EDGE_CASE_GRAPH)
    hub, authority = dense.out_degree, dense.in_degree
    for _ in range(4):
        hub = dense.matrix @ authority / np.linalg.norm(hub)
        authority = dense.matrix.T @ hub / np.linalg.norm(authority)
    dense.assert_columns(
        hits.hits_classic(create_edges_df(spark, EDGE_CASE_GRAPH), 4),
        hub=hub,
        authority=authority,
    )


def test_uniform_start_updates_authorities_first(spark):
    dense = DenseGraph(KARATE)
    authority = (
        np.linalg.matrix_power(dense.matrix.T @ dense.matrix, 2) @ dense.in_degree
    )
    scores = hits.hits_sqrt_n(create_edges_df(spark, KARATE), iterations=3)
    dense.assert_columns(
        scores, hub=unit(dense.matrix @ authority), authority=unit(authority)
    )


def test_logarithmic_scores_reach_below_the_double_range(spark):
    copies = spark.range(10**7).selectExpr("1L AS src", "2L AS dst")
    scores = hits.hits_gramian(copies, iterations=25)
    DenseGraph([(1, 2)]).assert_columns(
        scores, log10_hub=[-350, np.nan], log10_authority=[np.nan, -343]
    )


def test_scored_graph_keeps_attributes_and_unreached_starting_values(spark):
    catalogue = create_df(
        spark, [(1, "centre"), (9, "alone")], "id bigint, name string"
    )
    scored = hits.hits_graph(
        Graph.from_edges(create_edges_df(spark, STAR), catalogue), iterations=1
    )
    quarter = math.log10(0.25)
    DenseGraph(STAR, isolated=[9]).assert_columns(
        scored.vertices,
        log10_hub=[quarter, 0, 0, 0, 0, 0],
        log10_authority=[0, *[quarter] * 4, 0],
    )
    assert scored.vertices.filter("id = 9").select(
        "name", "hub", "authority"
    ).first() == ("alone", 1, 1)
    assert dict(scored.edges.dtypes)["attr"] == "double"
    assert scored.edges.count() == len(STAR)


def test_vertices_without_any_edge_cannot_be_scored(spark):
    with pytest.raises(ValueError, match="without edges"):
        hits.hits_graph(Graph.without_edges(spark.range(2)), iterations=1)


def test_zero_iterations_give_the_starting_values(spark):
    dense = DenseGraph(STAR)
    scores = hits.hits_spectral_raw(create_edges_df(spark, STAR), iterations=0).scores
    dense.assert_columns(scores, hub=dense.out_degree, authority=dense.in_degree)


@pytest.mark.parametrize("scale", [1e-250, 1e250])
def test_the_scale_of_the_weights_does_not_matter(spark, scale):
    dense = DenseGraph(KARATE)
    hub = dense.matrix @ dense.in_degree
    scores = hits.hits_weighted(
        create_edges_df(spark, KARATE), F.lit(scale), iterations=1
    )
    dense.assert_columns(scores, hub=unit(hub), authority=unit(dense.matrix.T @ hub))


def test_weightless_edges_keep_their_endpoints_at_zero(spark):
    scores = hits.hits_weighted(create_edges_df(spark, CYCLE), F.lit(0), iterations=1)
    DenseGraph(CYCLE).assert_columns(scores, hub=[0] * 3, authority=[0] * 3)


def test_warm_start_uses_only_the_usable_scores_of_destinations(spark):
    earlier = create_df(
        spark,
        [(1, 1e300), (2, 1e-300), (3, math.nan), (99, 1.0)],
        "id bigint, authority double",
    )
    scores = hits.hits_warm(
        create_edges_df(spark, [*STAR, (6, 7)]), earlier, iterations=1
    )
    DenseGraph([*STAR, (6, 7)]).assert_columns(
        scores, hub=[1, *[0] * 6], authority=[0, *[0.5] * 4, 0, 0]
    )


def test_single_steps_zero_or_keep_unreached_vertices(spark, as_if_large):
    edges = create_edges_df(spark, STAR)
    dense = DenseGraph(STAR)
    rows = [(1, 4.0, 7.0), (2, 5.0, math.inf), (3, None, 6.0), (99, 1.0, 1.0)]
    scores = create_df(spark, rows, "id bigint, hub double, authority double")
    zeroed = steps.authority_step(edges, scores, 2.0)
    dense.assert_columns(zeroed, hub=[4, 5, 0, 0, 0], authority=[0, 2, 2, 2, 2])
    kept = steps.hub_step(edges, scores, 2.0, keep_unreached=True)
    dense.assert_columns(kept, hub=[3, 5, 0, 0, 0], authority=[7, 0, 6, 0, 0])


def test_seeds_are_degrees_and_unscalable_without_kept_edges(spark):
    edges = create_edges_df(spark, STAR)
    dense = DenseGraph(STAR)
    dense.assert_columns(
        steps.degree_seed(edges), hub=dense.out_degree, authority=dense.in_degree
    )
    seeds = steps.scaled_degree_seed(edges, threshold=2, crossed=True)
    dense.assert_columns(seeds, hub=dense.in_degree, scaled_hub=[np.nan] * 5)


@pytest.mark.parametrize(
    "arguments", [(-1, 1), (1, -1), (1.5, 1), (1, True), (None, 1)]
)
def test_bad_parameters_are_rejected(spark, arguments):
    with pytest.raises(ValueError, match="whole number"):
        hits.hits_spectral(create_edges_df(spark, STAR), *arguments)


def test_a_large_graph_is_ranked_from_ones_with_several_blocks_per_task(
    spark, only_packed, monkeypatch
):
    monkeypatch.setattr("linkloom.plans.blocks._CELLS_PER_BLOCK", 8)
    dense = DenseGraph(make_edge_case_graph())
    hub = np.ones(len(dense.ids))
    for _ in range(6):
        authority = dense.matrix.T @ hub
        hub = dense.matrix @ authority
    found = hits.hits_sqrt_n(
        create_edges_df(spark, make_edge_case_graph()), iterations=6
    )
    dense.assert_columns(found, hub=unit(hub), authority=unit(authority))


def test_packed_updates_keep_the_true_lengths_and_leave_out_who_receives_nothing(
    spark, as_if_many_cells
):
    found = hits.hits_gramian(create_edges_df(spark, STAR), iterations=2)
    expected = [
        (1, float(np.log10(1 / 16)), None),
        *((n, None, float(np.log10(1 / 16))) for n in range(2, 6)),
    ]
    assert_same_rows(found.collect(), expected)


def test_blocks_count_the_repeats_that_arrive_apart(
    spark, counted_in_blocks, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    monkeypatch.setattr("linkloom.plans.block_arrays._ROWS_PER_DEAL", 5)
    test_a_large_graph_is_ranked_from_ones_with_several_blocks_per_task(
        spark, None, monkeypatch
    )
