import math

import numpy as np
import pytest

from linkloom.llm.eigen import Tridiagonal, leading_eigenpairs
from linkloom.llm.whitening import fit_whitening, vector_moments, whiten
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def make_tridiagonal_matrix(diagonal, off_diagonal):
    return np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-1, 3, 40)),
    "all equal": make_matrix_with_eigenvalues(np.ones(30)),
    "nearly equal": make_matrix_with_eigenvalues(
        np.r_[1 + 1e-14 * np.arange(12), np.zeros(20)]
    ),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(30)),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(9.0)),
    "tiny": 1e-200 * make_matrix_with_eigenvalues(np.arange(9.0)),
    "diagonal": np.diag([2.0, 5.0, 5.0, 0.0, 5.0]),
    "close pairs": make_tridiagonal_matrix(np.abs(np.arange(-10.0, 11)), np.ones(20)),
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 25)
    tolerance = 1e-13 * np.abs(matrix).max()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:25], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_sturm_counts_handle_zero_pivot():
    diagonal = np.zeros(6)
    off_diagonal = np.full(5, 0.5)
    shifts = np.linspace(-1, 1, 21)
    expected = np.searchsorted(
        np.linalg.eigvalsh(make_tridiagonal_matrix(diagonal, off_diagonal)), shifts
    )
    assert (
        Tridiagonal(diagonal, off_diagonal).count_below(shifts).tolist()
        == expected.tolist()
    )


def test_whitening_matches_numpy_for_vectors_with_large_mean(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(1)
    vectors = 1e7 + rng.standard_normal((600, 100)) @ rng.standard_normal((100, 100))
    df = create_df(spark, enumerate(vectors.tolist()), SCHEMA).repartition(5)
    model = fit_whitening(df, 6)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-7:-1
    ]
    actual = np.array(
        [
            row
            for _, row in sorted(
                collect_by_id(whiten(df, model), "whitened", "vec_id").items()
            )
        ]
    )
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-7
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues[:-7:-1] / eigenvalues.sum(), rtol=1e-10
    )
    assert vector_moments(whiten(df, model), "whitened").identity_error < 1e-12


def test_whitening_skips_invalid_vectors_and_handles_tied_variances(spark):
    valid_rows = [
        (1, [1.0, 0.0, 7.0]),
        (None, [-1.0, 0.0, 7.0]),
        (2, [0.0, 1.0, 7.0]),
        (2, [0.0, -1.0, 7.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [-math.inf, 1.0, 0.0],
        [1.0] * 100_000,
    ]
    df = with_conflicting_columns(
        create_df(spark, [*valid_rows, *enumerate(invalid_vectors, start=10)], SCHEMA),
        "whitened",
    )
    model = fit_whitening(df, 4)
    assert (model.moments.count, model.variances.tolist()) == (
        8,
        pytest.approx([0.5, 0.5]),
    )
    whitened_df = whiten(df, model)
    norms = [
        row.whitened and math.hypot(*row.whitened) for row in whitened_df.collect()
    ]
    assert norms == pytest.approx(
        [math.sqrt(2)] * len(valid_rows) + [None] * len(invalid_vectors)
    )
    assert vector_moments(whitened_df, "whitened").identity_error < 1e-14
    assert_conflicting_columns_preserved(whitened_df)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], {}), ([(1, [])], {1: None}), ([(1, [3.0, 4.0])] * 2, {1: []})],
)
def test_zero_variance_yields_no_components(spark, rows, expected):
    df = create_df(spark, rows, SCHEMA)
    assert (
        collect_by_id(whiten(df, fit_whitening(df, 2)), "whitened", "vec_id")
        == expected
    )


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(create_df(spark, [(1, [0.0] * 9)], SCHEMA), 2, max_dimensions=8)
