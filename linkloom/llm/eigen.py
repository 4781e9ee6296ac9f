"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds only the
requested eigenvalues, and inverse iteration finds their eigenvectors, each in time linear in the dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_BISECTIONS = 100
_INVERSE_ITERATIONS = 4
# Eigenvectors need explicit reorthogonalisation when their eigenvalues are this close, relative to the norm.
_CLUSTER_GAP = 1e-2


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an orthonormal eigenspace basis.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        tails = vectors[:, -len(reflector) :]
        tails -= 2 * np.outer(tails @ reflector, reflector)
    return scale * values, vectors * np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(1, keepdims=True), 1)
    )


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix similar to ``matrix`` (norm at most 1), and the unit Householder vectors.

    A Householder vector of length ``k`` acts on the last ``k`` coordinates.
    """
    work, reflectors = matrix.astype(np.float64), []
    for step in range(1, len(work) - 1):
        column = work[step:, step - 1]
        submatrix = work[step:, step:]
        if np.linalg.norm(column[1:]) <= _EPSILON**2:
            continue
        # Choose the sign opposite to the leading entry to avoid cancellation in the Householder vector.
        alpha = -np.copysign(np.linalg.norm(column), column[0])
        reflector = np.append(column[0] - alpha, column[1:])
        reflector /= np.linalg.norm(reflector)
        update = 2 * (submatrix @ reflector)
        update -= (update @ reflector) * reflector
        submatrix -= np.column_stack([reflector, update]) @ np.vstack(
            [update, reflector]
        )
        column[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix of norm at most 1."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, using the negative pivots of its Sturm sequence."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for entry, off_diagonal_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = _EPSILON**4
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorised bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2.0)
        high = np.full(count, 2.0)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > ranks
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return low

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows for the descending ``values``, orthogonalised within each cluster."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(values), len(self.diagonal))
        )
        for i, value in enumerate(values):
            cluster = vectors[:i][values[:i] - value <= _CLUSTER_GAP]
            # Offset the shift so all directions of a repeated eigenvalue grow equally and none dominates.
            shift = value + 10 * _EPSILON
            for _ in range(_INVERSE_ITERATIONS):
                vector = self.solve(shift, vectors[i])
                for _ in range(2):
                    vector -= (cluster @ vector) @ cluster
                vectors[i] = vector / np.linalg.norm(vector)
        return vectors

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting, perturbing near-zero pivots."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each row holds three entries starting at the pivot column, followed by its right-hand side.
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        upper_rows = []
        for next_row in zip(
            off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:].tolist()
        ):
            pivot, other = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            factor = other[0] / pivot[0] if pivot[0] else 0.0
            row = (
                other[1] - factor * pivot[1],
                other[2] - factor * pivot[2],
                0.0,
                other[3] - factor * pivot[3],
            )
            upper_rows.append(pivot)
        solution = [0.0, 0.0]
        for pivot, second, third, row_rhs in reversed([*upper_rows, row]):
            remainder = row_rhs - second * solution[-1] - third * solution[-2]
            solution.append(remainder / (pivot if abs(pivot) > _EPSILON else _EPSILON))
        return np.array(solution[:1:-1])
