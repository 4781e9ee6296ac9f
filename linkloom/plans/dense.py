"""Linear algebra on a tall-and-skinny dense matrix stored as rows of ``id, block array<double>``.

Each Arrow batch is processed with NumPy on the executors. The UDFs are self-contained, so
executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def times(df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Multiply the matrix by a small matrix of ``coefficients``."""
    width_in, width_out = coefficients.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = (
                batch["block"].flatten().to_numpy().reshape(-1, width_in) @ coefficients
            )
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * width_out
            block = pa.ListArray.from_arrays(offsets, product.ravel())
            yield pa.record_batch([batch["id"], block], names=["id", "block"])

    return df.select("id", "block").mapInArrow(
        multiply, "id bigint, block array<double>"
    )


def inner_products(df: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Multiply the matrix by ``coefficients`` and return the Gram matrix of the resulting columns."""
    width_in, width_out = coefficients.shape

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width_out, width_out))
        for batch in batches:
            block = (
                batch["block"].flatten().to_numpy().reshape(-1, width_in) @ coefficients
            )
            total += block.T @ block
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], names=["index", "value"]
        )

    partial_sums = df.select("block").mapInArrow(
        accumulate, "index bigint, value double"
    )
    products = np.zeros(width_out * width_out)
    for index, value in partial_sums.groupBy("index").agg(F.sum("value")).collect():
        products[index] = value
    return products.reshape(width_out, width_out)
