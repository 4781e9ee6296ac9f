import numpy as np
import pytest

from linkloom.operators import decomposition, sampling, spectrum
from linkloom.plans.blocks import BlockMatrix
from linkloom.queries import algebra
from tests.graphs import (
    KARATE,
    STAR,
    DenseGraph,
    make_edge_case_graph,
    write_crawl_edges,
    create_edges_df,
    create_df,
    unit,
)

MATRIX_ENTRY_SCHEMA = "row_id bigint, col_id bigint, val double"


@pytest.mark.parametrize("scale", [1.0, 1e200, 1e-200])
def test_signed_entries_that_cancel_against_an_even_start(spark, scale):
    rows = [
        (1, 1, scale),
        (1, 2, -scale),
        (2, 1, -scale),
        (2, 2, scale),
        (3, 3, scale),
        (3, 3, -scale),
    ]
    rows += [(4, 4, None), (1, 1, float("nan"))]
    result = spectrum.top_singular_value(
        create_df(spark, rows, MATRIX_ENTRY_SCHEMA)
    ).first()
    assert result.cell_count == 4
    assert result.sigma / scale == pytest.approx(2.0, rel=1e-10)


def test_no_edges_have_the_value_zero(spark):
    assert spectrum.gramian_eigenvalue(create_edges_df(spark, [])) == 0


def test_thresholds_of_the_karate_club(spark):
    sweep = spectrum.threshold_sweep(
        create_edges_df(spark, KARATE), [0, 3, 6, 10, 13, 18]
    ).collect()
    sizes = [(row.vertex_count, row.edge_count) for row in sweep]
    assert sizes == [(34, 78), (22, 55), (7, 11), (4, 3), (2, 0), (0, 0)]
    expected = [5.0775934067, 4.3470175939, 2.4042724115, 1, 0, 0]
    assert [row.sigma for row in sweep] == pytest.approx(expected, abs=1e-9)


def test_solvers_warn_when_they_run_out_of_iterations(spark):
    edges = create_edges_df(spark, KARATE)
    with pytest.warns(spectrum.AccuracyWarning):
        assert spectrum.graph_sigma(edges, max_iterations=1) < 5.0775
    with pytest.warns(spectrum.AccuracyWarning):
        decomposition.leading_singular_values(edges, max_iterations=1)


def test_repeated_singular_values_are_all_listed(spark):
    stars = [
        (src + shift, dst + shift) for src, dst in STAR for shift in (0, 10, 20)
    ] + [(50, 51)]
    rows = decomposition.leading_singular_values(
        create_edges_df(spark, stars)
    ).collect()
    assert [row.place for row in rows] == [1, 2, 3, 4]
    assert [row.sigma for row in rows] == pytest.approx([2, 2, 2, 1])


def test_small_singular_values_beside_a_huge_one(spark, tmp_path):
    pairs = make_edge_case_graph(size=60) + [(2, 3)] * 3000
    expected = np.linalg.svd(DenseGraph(pairs).matrix, compute_uv=False)[:5]
    rows = algebra.leading_singular_values(
        spark, write_crawl_edges(spark, tmp_path, pairs)
    ).collect()
    assert [row.sigma for row in rows] == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    ("pairs", "rank"), [(make_edge_case_graph(), 4), (STAR + [(7, 8)], 2)]
)
def test_embedding_holds_orthonormal_singular_vectors(spark, tmp_path, pairs, rank):
    dense = DenseGraph(pairs)
    embedding = algebra.spectral_embedding(
        spark, write_crawl_edges(spark, tmp_path, pairs)
    )
    hubs, authorities = dense.columns(embedding, "hub_vector", "authority_vector")
    sigmas = np.linalg.svd(dense.matrix, compute_uv=False)[:4]
    for vectors in (hubs, authorities):
        np.testing.assert_allclose(
            vectors.T @ vectors, np.diag(np.arange(4) < rank), atol=1e-6
        )
    for image, vectors in (
        (dense.matrix @ authorities, hubs),
        (dense.matrix.T @ hubs, authorities),
    ):
        assert (np.linalg.norm(image - vectors * sigmas, axis=0) <= 0.01 * sigmas).all()


@pytest.mark.parametrize("hot", ["nothing", "src", "dst", "src and dst"])
def test_a_sample_estimates_sigma_whatever_is_hot(spark, tmp_path, hot):
    draw = np.random.default_rng(0)
    src, dst = draw.integers(1, 1500, (2, 30_000))
    for name, ends in (("src", src), ("dst", dst)):
        if name in hot:
            ends[:10_000] = 0
    pairs = list(zip(src.tolist(), dst.tolist()))
    result = algebra.sampled_singular_value(
        spark, write_crawl_edges(spark, tmp_path, [*pairs, (None, 0)])
    ).first()
    assert result.edge_count == 30_000
    assert 0.2 < result.sampled_count / 30_000 < 0.3
    assert result.sigma_estimate == pytest.approx(DenseGraph(pairs).sigma(), rel=0.15)


def test_a_sample_estimates_sigma_of_a_sparse_graph(spark):
    src, dst = np.random.default_rng(0).integers(0, 12_000, (2, 36_000))
    authorities = np.ones(12_000)
    for _ in range(200):
        hubs = np.bincount(src, unit(authorities)[dst])
        authorities = np.bincount(dst, hubs[src])
    result = sampling.sampled_singular_value(
        create_edges_df(spark, zip(src.tolist(), dst.tolist()))
    ).first()
    assert 0.2 < result.sampled_count / 36_000 < 0.3
    assert result.sigma_estimate == pytest.approx(np.linalg.norm(hubs), rel=0.15)


@pytest.fixture
def saved_widths(monkeypatch):
    """The numbers per vertex that each iteration of the block solver saves."""
    widths, save = [], decomposition._with_image

    def watched(*given):
        piece = save(*given)
        widths.append(sum(map(len, piece.drop("id").first())))
        return piece

    monkeypatch.setattr(decomposition, "_with_image", watched)
    return widths


def test_settled_singular_values_take_no_more_products(
    spark, saved_widths, monkeypatch
):
    monkeypatch.setattr(decomposition, "_MOST_PIECES", 4)
    pairs = make_edge_case_graph(size=60) + [(2, 3)] * 300
    rows = decomposition.leading_singular_values(
        create_edges_df(spark, pairs)
    ).collect()
    expected = np.linalg.svd(DenseGraph(pairs).matrix, compute_uv=False)[:5]
    assert [row.sigma for row in rows] == pytest.approx(expected, rel=1e-7)
    assert len(saved_widths) > 4 and saved_widths[-1] < saved_widths[0] == 16


def test_an_iteration_of_the_embedding_saves_only_its_new_columns(
    spark, tmp_path, saved_widths
):
    test_embedding_holds_orthonormal_singular_vectors(spark, tmp_path, KARATE, 4)
    assert len(saved_widths) > 1 and set(saved_widths) == {14}


@pytest.mark.parametrize(
    ("pairs", "rank", "image_type"),
    [
        (make_edge_case_graph(), 4, "<f4"),
        (make_edge_case_graph() + [(2, 3)] * 3000, 4, "<f8"),
        (STAR + [(7, 8)], 2, "<f8"),
    ],
)
def test_a_large_graph_is_embedded_in_blocks_with_just_the_precision_it_needs(
    spark, tmp_path, only_packed, monkeypatch, pairs, rank, image_type
):
    pieces, save = [], BlockMatrix.save
    monkeypatch.setattr(
        BlockMatrix, "save", lambda *given: pieces.append(save(*given)) or pieces[-1]
    )
    test_embedding_holds_orthonormal_singular_vectors(spark, tmp_path, pairs, rank)
    assert {row.dtype for row in pieces[-1].parcels.collect()} == {"<f2", image_type}


def test_packed_singular_values_stay_exact_across_restarts(
    spark, tmp_path, only_packed, monkeypatch
):
    monkeypatch.setattr(decomposition, "_MOST_PIECES", 3)
    test_small_singular_values_beside_a_huge_one(spark, tmp_path)
