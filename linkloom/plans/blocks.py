"""Matrix-vector products for a large matrix whose cells and vectors are packed into arrays by vertex block.

Vertices are hash-partitioned into blocks, and each block holds the cells of its source vertices. For a product,
Spark shuffles one array per pair of blocks and cogroups it with the receiver's cached arrays. Both sides know
each array's vertex order, so only values are shuffled and ids are never hashed or compared again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans import block_arrays
from linkloom.plans.block_arrays import (
    BUNDLE_SCHEMA,
    CELLS,
    FIGURES,
    MESSAGE_SCHEMA,
    Block,
    BlockMessage,
    Sums,
    Values,
    bundle,
    split_into_tiles,
    to_table,
)
from linkloom.plans.frames import union_by_name, summary_table
from linkloom.plans.ordering import top_per_group
from linkloom.plans.workspace import Workspace, checkpoint

cloudpickle.register_pickle_by_value(block_arrays)

_CELLS_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class PackedVectors:
    """Named vectors over all vertices. Tasks call ``read`` to decode them from their block's rows in ``parcels``."""

    parcels: DataFrame
    read: Callable[[Block], Values]
    reads_cells: bool = False

    def map(self, transform: Callable[[Values, Block], Values]) -> PackedVectors:
        """Apply ``transform`` lazily when the values are next read, avoiding an extra pass."""
        read = self.read
        return replace(self, read=lambda block: transform(read(block), block))


class BlockMatrix:
    """A block-partitioned matrix of ``cells`` (``src, dst, weight`` and any ``<name>_weight``) without hot sources.

    Rows with only ``src, dst`` are treated as edges and may contain duplicates, which are counted per block.
    """

    def __init__(
        self,
        cells: DataFrame,
        cell_count: int,
        num_partitions: int,
        workspace: Workspace,
    ) -> None:
        blocks_per_partition = (
            math.ceil(cell_count / (num_partitions * _CELLS_PER_BLOCK)) or 1
        )
        # With so few blocks, consecutive labels would hash unevenly, overloading some partitions and leaving others empty.
        labels = cells.sparkSession.range(
            32 * blocks_per_partition * num_partitions
        ).withColumn("home", F.pmod(F.hash("id"), num_partitions))
        self._labels = sorted(
            row.id
            for row in top_per_group(
                labels, ["home"], ["id"], blocks_per_partition
            ).collect()
        )
        weight_cols = [name for name in cells.columns if name.endswith("weight")]
        filled_cells = cells.select(
            "src",
            "dst",
            *(
                F.expr(f"coalesce(double({name}), 0D) AS {name}")
                for name in weight_cols
            ),
        )
        arrays = (
            filled_cells.withColumns(
                {"block": self._block_of("src"), "peer": self._block_of("dst")}
            )
            .mapInArrow(bundle, BUNDLE_SCHEMA)
            .groupBy("block")
            .applyInArrow(
                lambda key, rows: to_table(
                    split_into_tiles(key[0].as_py(), rows, weight_cols)
                ),
                MESSAGE_SCHEMA,
            )
            .groupBy("block")
            .applyInArrow(
                lambda key, tiles: to_table(Block(key, tiles).number_vertices()),
                MESSAGE_SCHEMA,
            )
        )
        self._arrays = workspace.cache(_repartition_by_block(arrays))
        self._vertex_arrays = self._arrays.filter(~F.col("name").startswith(CELLS))

    @cached_property
    def degrees(self) -> DataFrame:
        """The weighted ``in_degree`` and ``out_degree`` of every edge endpoint."""

        def build_degree_table(key, messages):
            block = Block(key, messages)
            degrees = {name: block.array(name) for name in ("in_degree", "out_degree")}
            return pa.table({"id": block.array("ids")} | degrees)

        schema = "id bigint, in_degree double, out_degree double"
        return checkpoint(
            self._vertex_arrays.groupBy("block").applyInArrow(
                build_degree_table, schema
            )
        )

    def computed(self, read: Callable[[Block], Values]) -> PackedVectors:
        """Return vectors that each block computes locally, for example from its degrees."""
        return PackedVectors(
            summary_table(self._arrays.sparkSession, [], MESSAGE_SCHEMA), read
        )

    def pack(self, vector: DataFrame) -> PackedVectors:
        """Pack the value columns of rows with unique ids. Missing values become 0; ids not in the matrix are ignored."""
        value_cols = [name for name in vector.columns if name != "id"]

        def pack_block(key, messages, rows):
            block = Block(key, messages)
            ids = block.array("ids")
            _, vertex_indices, row_indices = np.intersect1d(
                ids, rows["id"].to_numpy(), assume_unique=True, return_indices=True
            )
            values = {name: np.zeros(len(ids)) for name in value_cols}
            for name in value_cols:
                values[name][vertex_indices] = rows[name].to_numpy()[row_indices]
            return to_table(block.keep(values))

        keyed_df = (
            vector.filter("id IS NOT NULL")
            .fillna(0.0, value_cols)
            .withColumn("block", self._block_of("id"))
        )
        return PackedVectors(
            _cogroup_by_block(
                self._vertex_arrays, keyed_df, pack_block, MESSAGE_SCHEMA
            ),
            Block.kept,
        )

    def unpack(self, vector: PackedVectors, **endpoints: str | None) -> DataFrame:
        """Unpack the vectors into a checkpointed DataFrame of ``id`` and each named value.

        A value is null if the vertex never appears as the endpoint (``src`` or ``dst``) given for that column.
        """
        read = vector.read

        def unpack_block(block: Block) -> pa.Table:
            values = read(block)
            columns = {"id": block.array("ids")}
            for name, endpoint in endpoints.items():
                columns[name] = pa.array(
                    values[name],
                    mask=block.array(f"is_{endpoint}") == 0 if endpoint else None,
                )
            return pa.table(columns)

        schema = ", ".join(["id bigint", *(f"{name} double" for name in endpoints)])
        return checkpoint(self._apply(vector, unpack_block, schema, reads_ids=True))

    def to_dst(
        self,
        vector: PackedVectors,
        sums: Sums,
        keep: Sequence[str] = (),
        precision: type[np.floating] = np.float64,
    ) -> PackedVectors:
        """Send values along the edges and sum them per destination. Vectors in ``keep`` pass through unchanged.

        Partial sums are shuffled in the given ``precision``.
        """
        messages = self._send(
            replace(vector, reads_cells=True),
            partial(Block.send_sums, precision=precision),
            sums,
            keep,
        )
        return PackedVectors(
            messages, lambda block: block.kept() | block.receive_sums(sums)
        )

    def to_src(
        self, vector: PackedVectors, sums: Sums, keep: Sequence[str] = ()
    ) -> PackedVectors:
        """Like :meth:`to_dst`, but send values from destinations to sources."""
        messages = self._send(vector, Block.send_values, sums, keep)
        return PackedVectors(
            messages,
            lambda block: block.kept() | block.receive_values(sums),
            reads_cells=True,
        )

    def save(self, vector: PackedVectors) -> PackedVectors:
        """Checkpoint the vectors."""
        read = vector.read
        messages = self._apply(vector, lambda block: to_table(block.keep(read(block))))
        return PackedVectors(checkpoint(_repartition_by_block(messages)), Block.kept)

    def total(
        self, vector: PackedVectors, compute_metrics: Callable[[Values], np.ndarray]
    ) -> np.ndarray:
        """Return the flattened sum of the small arrays that ``compute_metrics`` produces for each block."""
        read = vector.read

        def build_metrics_table(block: Block) -> pa.Table:
            metrics = compute_metrics(read(block)).ravel()
            return pa.table({"place": np.arange(len(metrics)), "figure": metrics})

        sums = (
            self._apply(vector, build_metrics_table, "place bigint, figure double")
            .groupBy("place")
            .sum("figure")
        )
        return np.array([value for _, value in sorted(sums.collect())])

    def measure(
        self, vector: PackedVectors, figure: Callable[[np.ndarray], float]
    ) -> tuple[PackedVectors, dict[str, float]]:
        """Checkpoint the vectors and, for each one, sum the metric computed by ``figure`` over all blocks."""
        read = vector.read

        def build_messages(block: Block) -> pa.Table:
            values = read(block)
            metrics = {
                name: np.array([figure(array)], float) for name, array in values.items()
            }
            return to_table(block.keep(values) + block.keep(metrics, FIGURES))

        checkpointed = checkpoint(
            _repartition_by_block(self._apply(vector, build_messages))
        )
        totals = {}
        for row in checkpointed.filter(F.col("name").startswith(FIGURES)).collect():
            name = row.name.removeprefix(FIGURES)
            totals[name] = (
                totals.get(name, 0.0) + np.frombuffer(row.data, row.dtype).item()
            )
        return PackedVectors(checkpointed, Block.kept), totals

    def to_unit_length(
        self, vector: PackedVectors
    ) -> tuple[PackedVectors, dict[str, float]]:
        """Checkpoint the vectors and return them L2-normalized, along with their original norms."""
        checkpointed, squared_norms = self.measure(
            vector, lambda array: np.square(array).sum()
        )
        norms = {name: math.sqrt(total) for name, total in squared_norms.items()}
        return (
            checkpointed.map(
                lambda values, _: {
                    name: values[name] / (norms[name] or 1.0) for name in values
                }
            ),
            norms,
        )

    def _send(
        self,
        vector: PackedVectors,
        send: Callable[[Block, Values, Sums], Iterable[BlockMessage]],
        sums: Sums,
        keep: Sequence[str],
    ) -> DataFrame:
        read = vector.read

        def build_messages(block: Block) -> pa.Table:
            values = read(block)
            return to_table(
                chain(
                    send(block, values, sums),
                    block.keep({name: values[name] for name in keep}),
                )
            )

        return self._apply(vector, build_messages)

    def _apply(
        self,
        vector: PackedVectors,
        func: Callable[[Block], pa.Table],
        schema: str = MESSAGE_SCHEMA,
        reads_ids: bool = False,
    ) -> DataFrame:
        arrays = self._arrays if vector.reads_cells else self._vertex_arrays
        arrays = arrays if reads_ids else arrays.filter("name != 'ids'")
        return _cogroup_by_block(
            arrays,
            vector.parcels,
            lambda key, cached, messages: func(Block(key, cached, messages)),
            schema,
        )

    def _block_of(self, vertex_col: str) -> Column:
        labels = ", ".join(f"{label}L" for label in self._labels)
        return F.expr(
            f"array({labels})[int(pmod(xxhash64({vertex_col}), {len(self._labels)}))]"
        )


def merge_checkpoints(checkpoints: Iterable[PackedVectors]) -> PackedVectors:
    """Combine checkpoints with distinct vector names. They are co-partitioned, so no shuffle is needed."""
    return PackedVectors(
        union_by_name(vector.parcels for vector in checkpoints), Block.kept
    )


def l2_distances(first: PackedVectors, second: PackedVectors) -> dict[str, float]:
    """Return the Euclidean distances between the vectors of two checkpoints, matched by name."""
    read_first, read_second = first.read, second.read

    def compute_squared_distances(key, left, right):
        left_values = read_first(Block(key, left))
        right_values = read_second(Block(key, right))
        return pa.table(
            {
                "name": list(left_values),
                "squares": [
                    np.square(left_values[name] - right_values[name]).sum()
                    for name in left_values
                ],
            }
        )

    partial_sums = _cogroup_by_block(
        first.parcels,
        second.parcels,
        compute_squared_distances,
        "name string, squares double",
    )
    return dict(partial_sums.groupBy("name").agg(F.sqrt(F.sum("squares"))).collect())


def _repartition_by_block(messages: DataFrame) -> DataFrame:
    return messages.repartition("block").sortWithinPartitions("block")


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    return (
        left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(func, schema)
    )
