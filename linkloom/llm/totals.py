"""Sum a fixed-size array across all partitions of a DataFrame."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.rows import map_batches

_BLOCK_CELLS = 2**13
_BLOCK_SCHEMA = "block int, cells array<double>"


def aggregate_to_array(
    df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized array by calling ``add_batch(array, batch)`` on each batch.

    Each task accumulates its own array. These are summed block by block on the executors, so the driver
    collects exactly one array regardless of the task count. Integer sums below 2**53 are exact.
    """
    size = math.prod(shape)
    blocked_shape = -(-size // _BLOCK_CELLS), _BLOCK_CELLS

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        blocks = np.zeros(blocked_shape)
        for batch in batches:
            add_batch(blocks.ravel()[:size].reshape(shape), batch)
        for block_id in np.flatnonzero(blocks.any(axis=1)):
            yield [[block_id], [blocks[block_id]]]

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        blocks = defaultdict(float)
        for batch in batches:
            for block_id, cells in _iter_blocks(batch):
                blocks[block_id] += cells
        for block_id, cells in blocks.items():
            yield [[block_id], [cells]]

    totals = np.zeros(blocked_shape)
    merged = map_batches(
        map_batches(df, aggregate_partition, _BLOCK_SCHEMA).repartition("block"),
        merge_blocks,
        _BLOCK_SCHEMA,
    )
    for batch in merged.toArrow().to_batches():
        for block_id, cells in _iter_blocks(batch):
            totals[block_id] = cells
    return totals.ravel()[:size].reshape(shape)


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        batch["block"].to_pylist(),
        batch["cells"].flatten().to_numpy().reshape(-1, _BLOCK_CELLS),
    )
