"""Truncated singular value decomposition (SVD) of the adjacency matrix.

The solver is a restarted block Krylov method. It stores a distributed basis along with its image under
``A.T @ A``, solves the small projected eigenproblem, and extends the basis with the residuals. Iterating on
a block recovers repeated singular values with their multiplicity.

Each iteration materializes only the columns it adds. The basis is a linear combination of the stored
columns, so a restart updates a small coefficient matrix and moves no data. For large graphs, the columns
are stored in packed blocks.
"""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import hashed_uniform, sql_double
from linkloom.operators.spectrum import AccuracyWarning
from linkloom.plans import dense
from linkloom.plans.block_columns import BlockColumns
from linkloom.plans.blocks import PackedVectors
from linkloom.plans.frames import full_outer_join, summary_table
from linkloom.plans.matrix import SparseMatrix, open_counts
from linkloom.plans.workspace import checkpoint
from linkloom.validation import require_integer

_OVERSAMPLING_COLUMNS = 3
_RESTART_BLOCKS = 2
_MOST_PIECES = 8
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10
_INNER_PRODUCT_ERROR = 1e-12
# Singular values below this fraction of the largest are indistinguishable from 0 in double precision.
_RELATIVE_ZERO_TOLERANCE = 1e-6
# Try single-precision images at or above this tolerance, limiting rounding error to the given fraction of it.
_LOOSE_TOLERANCE = 1e-3
_ROUNDING_ERROR_FRACTION = 0.05


def leading_singular_values(
    edges: DataFrame,
    count: int = 5,
    smallest_share: float = 1e-3,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the top ``count`` singular values as ``place, sigma, sigma_share``.

    Values below ``smallest_share`` times the largest are omitted. ``tolerance`` bounds the relative
    residuals; the error in each value is roughly ``tolerance`` squared.
    """
    require_integer("count", count, minimum=1)
    with open_counts(edges) as matrix:
        sigmas, _ = _solve(
            matrix, count, smallest_share, tolerance, max_iterations, settled=tolerance
        )
    rows = [
        (rank, sigma, sigma / sigmas[0]) for rank, sigma in enumerate(sigmas, start=1)
    ]
    return summary_table(
        edges.sparkSession, rows, "place int, sigma double, sigma_share double"
    )


def spectral_embedding(
    edges: DataFrame,
    dimensions: int = 4,
    tolerance: float = 5e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each endpoint's entries in the leading singular vectors as ``id, hub_vector, authority_vector``.

    Dimensions beyond the rank of the matrix are padded with 0.
    """
    require_integer("dimensions", dimensions, minimum=1)
    with open_counts(edges) as matrix:
        # On small graphs, extra basis columns are cheap and improve the accuracy of the vectors.
        locking_tolerance = tolerance if matrix.blocks else 0.0
        sigmas, authorities = _solve(
            matrix,
            dimensions,
            _RELATIVE_ZERO_TOLERANCE,
            tolerance,
            max_iterations,
            locking_tolerance,
        )
        coordinates = matrix.result(_with_hubs(matrix, authorities, sigmas))

    def build_vector_expr(kind: str) -> str:
        entries = [f"coalesce({kind}{n}, 0D)" for n in range(len(sigmas))]
        return f"array({', '.join(entries + ['0D'] * (dimensions - len(entries)))}) AS {kind}_vector"

    return coordinates.selectExpr(
        "id", build_vector_expr("hub"), build_vector_expr("authority")
    )


class _RowColumns:
    """Row-based, double-precision equivalent of :class:`BlockColumns` for matrices without blocks."""

    def __init__(self, matrix: SparseMatrix) -> None:
        self.pieces: list[DataFrame] = []
        self._matrix = matrix

    def start(self, width: int) -> None:
        random_columns = (
            (hashed_uniform(n, "id") - 0.5) * F.sqrt("in_degree") for n in range(width)
        )
        initial_block = self._matrix.degrees.filter("in_degree > 0").select(
            "id", F.array(*random_columns).alias("block")
        )
        self.pieces.append(_with_image(self._matrix, initial_block, width))

    def extend(self, fresh: DataFrame, lengths: np.ndarray) -> None:
        columns = fresh.select("id", F.array(*fresh.columns[1:]).alias("block"))
        self.pieces.append(_with_image(self._matrix, columns, len(lengths)))

    def restart(self, coeffs: np.ndarray) -> None:
        self.pieces = [_merge_pieces(self._matrix, self.pieces, coeffs)]

    def times(self, coeffs: np.ndarray, names: list[str]) -> DataFrame:
        columns = (f"block[{n}] AS {name}" for n, name in enumerate(names))
        return dense.times(_join_pieces(self.pieces), coeffs).selectExpr("id", *columns)

    def inner_products(self, coeffs: np.ndarray) -> np.ndarray:
        return dense.inner_products(_join_pieces(self.pieces), coeffs)


def _solve(
    matrix: SparseMatrix,
    count: int,
    smallest_share: float,
    tolerance: float,
    max_iterations: int,
    settled: float,
    may_round: bool = True,
) -> tuple[list[float], DataFrame | PackedVectors]:
    """Compute the leading singular values and their right singular vectors, named ``authority<n>``.

    Estimates whose relative residual is guaranteed to be below ``settled`` do not extend the basis. If the
    values span too wide a range for single-precision images, the solver reruns in double precision.
    """
    require_integer("max_iterations", max_iterations, minimum=1)
    if not matrix.cell_count:
        return [], matrix.degrees.select("id")
    width = count + _OVERSAMPLING_COLUMNS
    use_float32 = may_round and matrix.blocks and tolerance >= _LOOSE_TOLERANCE
    columns = (
        BlockColumns(matrix.blocks, np.float32 if use_float32 else np.float64)
        if matrix.blocks
        else _RowColumns(matrix)
    )
    columns.start(width)
    ritz_coeffs, active_indices, previous_values, rounding_error = (
        np.zeros((0, 0)),
        np.arange(width),
        None,
        np.zeros((0, 0)),
    )
    for iterations_left in reversed(range(max_iterations)):
        basis = _diagonal(ritz_coeffs, np.eye(len(active_indices)))
        basis_size = basis.shape[1]
        basis_with_images = _diagonal(basis, basis)
        gram = columns.inner_products(basis_with_images)
        # The most recently added columns are the residuals of the previous estimates.
        new_norms, new_image_norms = np.sqrt(np.diag(gram)).reshape(2, basis_size)[
            :, basis_size - len(active_indices) :
        ]
        residual_norms = new_norms[active_indices < count]
        ritz_values, coeffs = _projected_eigenpairs(
            gram[:basis_size], _RESTART_BLOCKS * width
        )
        ritz_coeffs = basis @ coeffs
        cutoff = smallest_share**2 * ritz_values[0]
        if use_float32:
            rounding_error = (
                _diagonal(
                    rounding_error,
                    np.diag(new_image_norms * np.finfo(np.float32).epsneg),
                )
                @ coeffs
            )
            if np.any(
                (
                    np.linalg.norm(rounding_error, axis=0)
                    > _ROUNDING_ERROR_FRACTION * tolerance * ritz_values
                )[:count]
            ):
                return _solve(
                    matrix,
                    count,
                    smallest_share,
                    tolerance,
                    max_iterations,
                    settled,
                    may_round=False,
                )
        if previous_values is not None and np.all(
            (residual_norms <= tolerance * previous_values)
            | (previous_values + residual_norms < cutoff)
        ):
            break
        residual_coeffs = np.vstack([-coeffs * ritz_values, coeffs])[:, :width]
        residual_bounds = _norm_upper_bounds(gram, residual_coeffs)
        active_indices = np.flatnonzero(
            residual_bounds >= settled * ritz_values[:width]
        )
        previous_values = ritz_values[active_indices[active_indices < count]]
        if not len(previous_values):
            break
        residuals = columns.times(
            basis_with_images @ residual_coeffs[:, active_indices],
            [f"residual{n}" for n in active_indices],
        )
        if len(columns.pieces) == _MOST_PIECES:
            columns.restart(_diagonal(ritz_coeffs, ritz_coeffs))
            ritz_coeffs = np.eye(ritz_coeffs.shape[1])
        if iterations_left:
            columns.extend(residuals, residual_bounds[active_indices])
    else:
        message = (
            f"singular values not within {tolerance} after {max_iterations} iterations"
        )
        warnings.warn(message, AccuracyWarning, stacklevel=3)
    rank = int(np.sum(ritz_values[:count] >= cutoff))
    vectors = columns.times(
        np.vstack([ritz_coeffs, np.zeros_like(ritz_coeffs)])[:, :rank],
        [f"authority{n}" for n in range(rank)],
    )
    return np.sqrt(ritz_values[:rank]).tolist(), vectors


def _with_hubs(
    matrix: SparseMatrix, authorities: DataFrame | PackedVectors, sigmas: list[float]
) -> DataFrame:
    """Compute the left singular vectors as ``hub<n>`` and materialize them as rows with the right ones."""
    if not sigmas:
        return checkpoint(authorities)
    if not matrix.blocks:
        messages = {
            f"hub{n}": f"weight * authority{n} / {sql_double(s)}"
            for n, s in enumerate(sigmas)
        }
        return checkpoint(
            full_outer_join(["id"], authorities, matrix.to_src(authorities, **messages))
        )
    sums = {f"hub{n}": ("weight", f"authority{n}") for n in range(len(sigmas))}
    names = [name for _, name in sums.values()]
    divisors = dict(zip(sums, sigmas))
    vectors = matrix.blocks.to_src(authorities, sums, keep=names)
    vectors = vectors.map(
        lambda values, _: {
            name: array / divisors.get(name, 1.0) for name, array in values.items()
        }
    )
    return matrix.blocks.unpack(vectors, **dict.fromkeys([*names, *sums]))


def _with_image(matrix: SparseMatrix, fresh: DataFrame, width: int) -> DataFrame:
    """Checkpoint the new columns in ``fresh`` with their images under ``A.T @ A``, as ``id, block, image``."""
    names = [f"x{n}" for n in range(width)]
    messages = {name: f"weight * {name}" for name in names}
    # A converged residual is rounding noise, so cache it to compute its image from exactly the same values.
    fresh = matrix.workspace.cache(fresh)
    columns = fresh.selectExpr(
        "id", *(f"block[{n}] AS {name}" for n, name in enumerate(names))
    )
    image = matrix.to_dst(matrix.to_src(columns, **messages), **messages)
    image = image.selectExpr("id", f"array({', '.join(names)}) AS image")
    piece = checkpoint(fresh.join(image.hint("merge"), "id"))
    fresh.unpersist()
    return piece


def _join_pieces(pieces: list[DataFrame]) -> DataFrame:
    """Join the pieces into ``id, block``, where ``block`` holds all columns followed by all images.

    The pieces are co-partitioned and identically sorted, so the joins need no shuffle.
    """
    renamed = (
        piece.toDF("id", f"block{n}", f"image{n}") for n, piece in enumerate(pieces)
    )
    joined = reduce(lambda left, right: left.join(right.hint("merge"), "id"), renamed)
    arrays = (f"{name}{n}" for name in ("block", "image") for n in range(len(pieces)))
    return joined.select("id", F.concat(*arrays).alias("block"))


def _merge_pieces(
    matrix: SparseMatrix, pieces: list[DataFrame], coeffs: np.ndarray
) -> DataFrame:
    """Compact the pieces into one that holds only the linear combinations given by ``coeffs``.

    Materializing it resets the plan's size estimates, which every join multiplies.
    """
    stored = matrix.workspace.store(dense.times(_join_pieces(pieces), coeffs))
    width = coeffs.shape[1] // 2
    slices = F.slice("block", 1, width).alias("block"), F.slice(
        "block", width + 1, width
    ).alias("image")
    piece = checkpoint(
        stored.select("id", *slices).repartition("id").sortWithinPartitions("id")
    )
    matrix.workspace.release(stored)
    return piece


def _diagonal(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    block_diagonal = np.pad(first, [(0, extent) for extent in second.shape])
    block_diagonal[len(first) :, first.shape[1] :] = second
    return block_diagonal


def _norm_upper_bounds(gram: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
    """Bound the norms of linear combinations of columns from their Gram matrix, allowing for cancellation error."""
    squared_norms = np.maximum(np.sum(coeffs * (gram @ coeffs), axis=0), 0)
    return np.sqrt(
        squared_norms
        + _INNER_PRODUCT_ERROR * (np.sqrt(np.diag(gram)) @ np.abs(coeffs)) ** 2
    )


def _projected_eigenpairs(
    inner_products: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of the projected problem and each eigenvector's basis coefficients."""
    gram, projected = np.hsplit(inner_products, 2)
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
    gram_values, gram_vectors = np.linalg.eigh(scale * gram * scale.T)
    is_independent = gram_values > _LINEAR_DEPENDENCE_TOLERANCE * gram_values[-1]
    orthonormal = (
        scale * gram_vectors[:, is_independent] / np.sqrt(gram_values[is_independent])
    )
    values, vectors = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    return values[::-1][:limit], (orthonormal @ vectors)[:, ::-1][:, :limit]
