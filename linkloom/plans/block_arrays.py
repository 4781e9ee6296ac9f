"""Executor-side operations on a packed block matrix; see :mod:`linkloom.plans.blocks`.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "block bigint, peer bigint, name string, dtype string, data binary"
BUNDLE_SCHEMA = "block bigint, data binary"
CELLS = "cells/"
VALUES = "values/"
FIGURES = "figures/"

_ROWS_PER_DEAL = 500_000
_MATMUL_BATCH_ROWS = 4096

# (receiving block, peer block the array refers to, array name, array)
BlockMessage = tuple[int, int, str, np.ndarray]
Values = dict[str, np.ndarray]
# Maps each output of a product to the names of its cell weight and its input vector.
Sums = Mapping[str, tuple[str, str]]


def to_table(messages: Iterable[BlockMessage]) -> pa.Table:
    types = {
        "block": pa.int64(),
        "peer": pa.int64(),
        "name": pa.string(),
        "dtype": pa.string(),
        "data": pa.binary(),
    }
    schema = pa.schema(types)
    rows = (
        [[block], [peer], [name], [array.dtype.str], _to_binary_array(array)]
        for block, peer, name, array in messages
    )
    return pa.Table.from_batches(
        [pa.record_batch(row, schema=schema) for row in rows], schema
    )


def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a task's rows into a few bundles per ``block`` to avoid shuffling and sorting individual rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= _ROWS_PER_DEAL:
            yield from _serialize_by_block(pa.concat_batches(buffered))
            buffered, row_count = [], 0
    if row_count:
        yield from _serialize_by_block(pa.concat_batches(buffered))


def split_into_tiles(
    label: int, bundles: pa.Table, weights: list[str]
) -> Iterator[BlockMessage]:
    """Partition a block's cells into one tile per peer, and send each peer its tile's target vertex ids.

    If ``weights`` is empty, the rows are edges and each cell's weight is its edge count.
    """
    cells = pa.concat_tables(
        pa.ipc.open_stream(data.as_py()).read_all() for data in bundles["data"]
    )
    sources, rows = np.unique(cells["src"].to_numpy(), return_inverse=True)
    targets, columns = np.unique(cells["dst"].to_numpy(), return_inverse=True)
    peers, positions = np.empty((2, len(targets)), np.int64)
    peers[columns] = cells["peer"].to_numpy()
    peer_order = np.argsort(_downcast(peers), kind="stable")
    positions[peer_order] = np.arange(len(targets))
    targets = targets[peer_order]
    peers = peers[peer_order]
    keys = positions[columns] * len(sources) + rows
    if weights:
        order = np.argsort(keys)
        keys = keys[order]
        values = {name: cells[name].to_numpy()[order] for name in weights}
    else:
        keys, counts = np.unique(keys, return_counts=True)
        values = {"weight": counts.astype(float)}
    columns, rows = np.divmod(keys, len(sources))
    offsets = np.append(_run_starts(columns), len(keys))
    yield label, label, "sources", sources
    for start, end in pairwise([*_run_starts(peers), len(peers)]):
        peer = int(peers[start])
        tile = slice(offsets[start], offsets[end])
        yield peer, label, "targets", targets[start:end]
        totals = np.add.reduceat(
            values["weight"][tile], offsets[start:end] - tile.start
        )
        yield peer, label, "target_weights", _downcast(totals)
        yield label, peer, CELLS + "rows", rows[tile].astype(np.int32)
        yield label, peer, CELLS + "runs", _downcast(np.diff(offsets[start : end + 1]))
        for name, array in values.items():
            yield label, peer, CELLS + name, _downcast(array[tile])


def multiply_in_batches(
    values: Values, names: list[str], coefficients: np.ndarray
) -> Iterator[np.ndarray]:
    """Multiply the named columns by ``coefficients`` in double precision, one batch of rows at a time."""
    for start in range(0, len(values[names[0]]), _MATMUL_BATCH_ROWS):
        yield np.array(
            [values[name][start : start + _MATMUL_BATCH_ROWS] for name in names], float
        ).T @ coefficients


class Block:
    """The arrays sent to one block. Vertex values are ordered by vertex id."""

    def __init__(self, key: tuple[pa.Scalar], *message_tables: pa.Table) -> None:
        self.label = key[0].as_py()
        self._arrays = defaultdict(dict)
        for table in message_tables:
            metadata = (table[name].to_pylist() for name in ("peer", "name", "dtype"))
            for peer, name, dtype, data in zip(*metadata, table["data"]):
                self._arrays[name][peer] = dtype, data

    def array(self, name: str, peer: int | None = None) -> np.ndarray:
        """Return the named array for ``peer`` (this block by default), or an empty array if there is none."""
        entry = self._arrays[name].get(self.label if peer is None else peer)
        if not entry:
            return np.empty(0, np.int64)
        return np.require(
            np.frombuffer(entry[1].as_buffer(), entry[0]), requirements="A"
        )

    def keep(self, values: Values, prefix: str = VALUES) -> list[BlockMessage]:
        return [
            (self.label, self.label, prefix + name, array)
            for name, array in values.items()
        ]

    def kept(self) -> Values:
        return {
            name.removeprefix(VALUES): self.array(name)
            for name in self._arrays
            if name.startswith(VALUES)
        }

    def number_vertices(self) -> Iterator[BlockMessage]:
        """Yield the tiles with sources mapped to block-local indices, and each peer's target indices (``route``)."""
        peers = self._peers("targets")
        id_arrays = [
            self.array("sources"),
            *(self.array("targets", peer) for peer in peers),
        ]
        ids, indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
        sources, *routes = np.split(
            indices.astype(np.int32), np.cumsum([len(part) for part in id_arrays])[:-1]
        )
        (is_src, is_dst), (out_degree, in_degree) = np.zeros(
            (2, len(ids)), bool
        ), np.zeros((2, len(ids)))
        is_src[sources] = True
        for peer, route in zip(peers, routes):
            is_dst[route] = True
            in_degree[route] += self.array("target_weights", peer)
            yield self.label, peer, "route", route
        for peer in self._peers(CELLS + "rows"):
            tile = {
                name: self.array(name, peer)
                for name in self._arrays
                if name.startswith(CELLS)
            }
            tile[CELLS + "rows"] = sources[tile[CELLS + "rows"]]
            np.add.at(
                out_degree, tile[CELLS + "rows"], tile[CELLS + "weight"].astype(float)
            )
            yield from ((self.label, peer, name, array) for name, array in tile.items())
        attributes = {
            "ids": ids,
            "is_src": is_src,
            "is_dst": is_dst,
            "out_degree": out_degree,
            "in_degree": in_degree,
        }
        yield from self.keep(attributes, prefix="")

    def send_sums(
        self, values: Values, sums: Sums, precision: type[np.floating]
    ) -> Iterator[BlockMessage]:
        """Send each tile's partial sum per target (first phase of a source-to-destination product)."""
        for peer, rows, run_lengths in self._tiles():
            starts = np.cumsum(run_lengths) - run_lengths
            for name, (weight, value) in sums.items():
                products = self.array(CELLS + weight, peer) * values[value][rows]
                yield peer, self.label, f"sent/{name}", np.add.reduceat(
                    products, starts
                ).astype(precision, copy=False)

    def receive_sums(self, sums: Sums) -> Values:
        totals = self._zeros(sums)
        for peer in self._peers("route"):
            route = self.array("route", peer).astype(np.intp)
            for name in sums:
                totals[name][route] += self.array(f"sent/{name}", peer)
        return totals

    def send_values(self, values: Values, sums: Sums) -> Iterator[BlockMessage]:
        """Send each target's value once per block linking to it (first phase of a destination-to-source product)."""
        for peer in self._peers("route"):
            route = self.array("route", peer)
            for name, (_, value) in sums.items():
                yield peer, self.label, f"sent/{name}", values[value][route]

    def receive_values(self, sums: Sums) -> Values:
        totals = self._zeros(sums)
        for peer, rows, run_lengths in self._tiles():
            for name, (weight, _) in sums.items():
                products = np.repeat(
                    self.array(f"sent/{name}", peer).astype(float, copy=False),
                    run_lengths,
                )
                products *= self.array(CELLS + weight, peer)
                np.add.at(totals[name], rows, products)
        return totals

    def _peers(self, name: str) -> list[int]:
        return sorted(self._arrays[name])

    def _tiles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for peer in self._peers(CELLS + "rows"):
            yield peer, *(
                self.array(CELLS + name, peer).astype(np.intp)
                for name in ("rows", "runs")
            )

    def _zeros(self, sums: Sums) -> Values:
        return dict(zip(sums, np.zeros((len(sums), len(self.array("is_src"))))))


def _serialize_by_block(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = rows.take(np.argsort(_downcast(rows["block"].to_numpy()), kind="stable"))
    labels = rows["block"].to_numpy()
    rows = rows.drop_columns("block")
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in pairwise([*_run_starts(labels), len(labels)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows[start:end])
        yield pa.record_batch(
            {"block": [int(labels[start])], "data": [sink.getvalue().to_pybytes()]}
        )


def _to_binary_array(array: np.ndarray) -> pa.Array:
    """Wrap the array as a single Arrow binary value, without copying if it is contiguous."""
    buffers = pa.array([0, array.nbytes], pa.int32()).buffers()[1], pa.py_buffer(
        np.ascontiguousarray(array)
    )
    return pa.Array.from_buffers(pa.binary(), 1, [None, *buffers])


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )


def _downcast(array: np.ndarray) -> np.ndarray:
    """Cast to the narrowest of uint8, uint16 and float32 that is lossless, or return the array unchanged."""
    with np.errstate(all="ignore"):
        candidates = (
            array.astype(dtype) for dtype in (np.uint8, np.uint16, np.float32)
        )
        return next(
            (candidate for candidate in candidates if np.array_equal(candidate, array)),
            array,
        )
