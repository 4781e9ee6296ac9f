"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The first pass sums the vectors. The second sums outer products of the centred vectors, which avoids losing
precision when the mean is large. Tasks emit only partial sums. The covariance matrix, whose size depends
only on the dimension, is decomposed locally, and the components are broadcast so projection needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_offsets, chunk_by_size
from linkloom.llm.eigen import leading_eigenpairs
from linkloom.llm.rows import add_computed_columns
from linkloom.llm.totals import aggregate_to_array
from linkloom.validation import require_integer

MAX_DIMENSIONS = 4_096

_BATCH_COORDINATES = 2**20
# Variance below this fraction of the total is indistinguishable from rounding error.
_MIN_EXPLAINED_VARIANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The vector count, per-dimension sums and population covariance (divisor ``count``)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity; 0 if perfectly whitened."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model. Rows of ``axes`` are the covariance's unit eigenvectors, by descending ``variances``."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def is_finite_vector(column: str = "embedding") -> Column:
    """Check that a column holds a vector without null, NaN or infinite entries. The result is never null."""
    # Unlike a lambda, array_contains supports codegen. It returns null if nothing matches and any entry is null.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(F.col(column).cast("array<double>"), value)
        for value in (np.nan, np.inf, -np.inf)
    )
    return F.coalesce(~(has_nan | has_pos_inf | has_neg_inf), F.lit(False))


def vector_moments(
    vectors: DataFrame, column: str = "embedding", max_dimensions: int = MAX_DIMENSIONS
) -> Moments:
    """Compute the moments of all finite vectors of the most common length, breaking ties by shortest length.

    Null and empty vectors are skipped, and duplicate rows are all counted. If no vectors remain, the result
    has zero dimensions. A length above ``max_dimensions`` is rejected, since the covariance grows quadratically.
    """
    require_integer("max_dimensions", max_dimensions, minimum=1)
    finite_vectors = vectors.select(
        F.col(column).cast("array<double>").alias("embedding")
    ).filter(is_finite_vector())
    length_counts = (
        finite_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    dim, count = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    if dim > max_dimensions:
        raise ValueError(
            f"vectors of {dim} dimensions exceed max_dimensions={max_dimensions}"
        )
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))

    def accumulate_sums(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += _matrix(batch[0], dim).sum(axis=0)

    def accumulate_outer_products(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_by_size(batch[0], _BATCH_COORDINATES):
            centred = _matrix(batch[0][chunk], dim) - sums / count
            acc += centred.T @ centred

    valid_vectors = finite_vectors.filter(F.size("embedding") == dim)
    sums = aggregate_to_array(valid_vectors, accumulate_sums, dim)
    covariance = (
        aggregate_to_array(valid_vectors, accumulate_outer_products, dim, dim) / count
    )
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "the covariance is beyond double precision; scale the vectors down"
        )
    return Moments(count, sums, covariance)


def fit_whitening(
    vectors: DataFrame, components: int, max_dimensions: int = MAX_DIMENSIONS
) -> WhiteningModel:
    """Fit the leading principal ``components`` of the ``embedding`` values that :func:`vector_moments` accepts.

    Zero-variance directions cannot be whitened, so rank-deficient data may yield fewer components and an
    empty table yields none. Tied variances get orthonormal axes. Other columns are ignored.
    """
    require_integer("components", components, minimum=1)
    moments = vector_moments(vectors, max_dimensions=max_dimensions)
    variances, axes = leading_eigenpairs(moments.covariance, components)
    has_variance = variances > _MIN_EXPLAINED_VARIANCE * moments.covariance.trace()
    return WhiteningModel(moments, axes[has_variance], variances[has_variance])


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: each ``embedding`` centred, projected onto the components and scaled to unit variance.

    The result is null if the vector is null or empty, has a null or non-finite entry, or does not match the
    fitted dimension. All rows are preserved, including duplicates, and empty input gives empty output. An
    existing ``whitened`` column is replaced; other columns are preserved.
    """
    dim = len(model.moments.sums)
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.axes.T / np.sqrt(model.variances))
    )

    def project(embeddings: pa.Array) -> list[pa.Array]:
        mean, projection = broadcast_params.value
        whitened = (_matrix(embeddings.drop_null(), dim) - mean) @ projection
        offsets = (
            lengths_to_offsets(embeddings.is_valid().to_numpy(zero_copy_only=False))
            * projection.shape[1]
        )
        return [
            pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=embeddings.is_null()
            )
        ]

    is_valid = is_finite_vector() & (F.size("embedding") == dim) & F.lit(dim > 0)
    valid_embedding = F.when(is_valid, F.col("embedding").cast("array<double>"))
    return add_computed_columns(
        vectors, valid_embedding, project, "whitened array<double>", _BATCH_COORDINATES
    )


def _matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), dim)
