"""A sparse matrix partitioned for repeated multiplication with distributed vectors.

The cells are written once to the shared directory and cached, hash-partitioned by sender vertex.
Each multiplication joins the vector to the cells and sums by receiver, so the result is already
partitioned for the next multiplication. Only partial sums are shuffled, never the cells.
For a hot sender, the cells are salted across shards and its vector row is replicated to each
shard, which costs an extra shuffle of the vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.graph import ENDPOINT_COLUMNS, edge_counts, drop_null_endpoints
from linkloom.plans.blocks import BlockMatrix
from linkloom.plans.frames import full_outer_join
from linkloom.plans.sessions import in_session, clone_session
from linkloom.plans.skew import (
    SHARD_COL,
    HotKeys,
    find_hot_keys,
    salted_join,
    shuffle_partitions,
)
from linkloom.plans.workspace import (
    Workspace,
    checkpoint,
    materialize_and_count,
    measure,
)

PRODUCTS_PER_CHECKPOINT = 10
LARGE_CELLS_SETTING = "spark.linkloom.largeMatrixCells"

_DEFAULT_LARGE_CELLS = 1_000_000
_MIN_CELLS_PER_TASK = 10_000
_USUAL_CELLS_PER_TASK = 8_000_000
_MAX_TASKS_PER_CORE = 4


class MatrixVectorProduct:
    """Matrix-vector multiplication in one direction, aggregating sender values at each receiver."""

    def __init__(
        self, matrix: SparseMatrix, sender: str, receiver: str, hot: HotKeys
    ) -> None:
        self._matrix = matrix
        self._hot = hot.on(*matrix.key)
        self._on = [*matrix.key, SHARD_COL] if hot else matrix.key
        self._ends = {"id": sender, "receiver": receiver}
        value_cols = [
            name for name in matrix.cells.columns if name not in (sender, receiver)
        ]
        cells = matrix.cells.selectExpr(
            f"{sender} AS id", f"{receiver} AS receiver", *value_cols
        )
        cells = self._hot.spread(cells, ["receiver"]) if hot else cells
        self.cells = matrix.workspace.cache(
            cells.repartition(*self._on).sortWithinPartitions(*self._on)
        )

    def __call__(
        self,
        vector: DataFrame,
        *,
        where: str | None = None,
        per: Sequence[str] = (),
        **messages: str,
    ) -> DataFrame:
        """Sum each ``name=SQL`` message by receiver, omitting vertices that receive no messages.

        Messages and the optional ``where`` filter may reference columns of the cell and of the
        sender's row in ``vector``. ``per`` lists additional vector columns to group by.
        """
        return self.gather(
            vector,
            where=where,
            per=per,
            **{name: f"sum({sql})" for name, sql in messages.items()},
        )

    def gather(
        self,
        vector: DataFrame,
        *,
        where: str | None = None,
        per: Sequence[str] = (),
        bulky: bool = False,
        **aggregates: str,
    ) -> DataFrame:
        """Like :meth:`__call__`, with arbitrary ``name=SQL`` aggregates. ``bulky`` forces a sort-merge join."""
        joined_df = self._join(
            vector.hint("merge") if per or bulky else self._matrix.as_join_side(vector),
            "inner",
        )
        joined_df = joined_df.filter(where) if where else joined_df
        agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        return joined_df.groupBy(*self._matrix.by, *per, F.expr("receiver AS id")).agg(
            *agg_exprs
        )

    def cells_of(self, senders: DataFrame) -> DataFrame:
        """Return the cells of the given senders, using the matrix's original column names."""
        matched_df = self._join(
            self._matrix.as_join_side(senders.select(*self._matrix.key)), "left_semi"
        )
        return matched_df.withColumnsRenamed(self._ends).select(
            *self._matrix.cells.columns
        )

    def _join(self, vector: DataFrame, how: str) -> DataFrame:
        return self.cells.join(
            self._hot.replicate(vector) if self._hot else vector, self._on, how
        )


@dataclass(eq=False)
class SparseMatrix:
    """A sparse matrix with ``weight`` in cell (``src``, ``dst``); see :func:`open_matrix`.

    Vectors are DataFrames with the ``key`` columns and any number of value columns. They are bound to
    the matrix's own session, ``spark``; :meth:`result` rebinds a vector to the ``caller`` session.
    """

    cells: DataFrame
    by: list[str]
    workspace: Workspace
    cell_count: int
    partitions: int
    unit: float
    signed: bool
    caller: SparkSession

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def key(self) -> list[str]:
        return [*self.by, "id"]

    @cached_property
    def to_dst(self) -> MatrixVectorProduct:
        """Multiply the transposed matrix by a vector, propagating values from ``src`` to ``dst``."""
        return MatrixVectorProduct(self, "src", "dst", self._hot_ends[0])

    @cached_property
    def to_src(self) -> MatrixVectorProduct:
        """Multiply the matrix by a vector, propagating values from ``dst`` to ``src``."""
        return MatrixVectorProduct(self, "dst", "src", self._hot_ends[1])

    @cached_property
    def blocks(self) -> BlockMatrix | None:
        """The block representation of a large, ungrouped matrix, or None for any other matrix.

        Also None if there is a hot source, since all of its cells would end up in one block.
        """
        if self.by or not is_large(self.caller, self.cell_count) or self._hot_ends[0]:
            return None
        return BlockMatrix(self.cells, self.cell_count, self.partitions, self.workspace)

    @property
    def degrees(self) -> DataFrame:
        """The weighted ``in_degree`` and ``out_degree`` of every endpoint."""
        return self._counted_degrees[0]

    @property
    def vertex_count(self) -> int:
        return self._counted_degrees[1]

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rebind a DataFrame from the caller's session to the iteration session."""
        return in_session(df, self.spark)

    def result(self, df: DataFrame) -> DataFrame:
        """Rebind a DataFrame from the iteration session to the caller's session."""
        return in_session(df, self.caller)

    def as_join_side(self, vector: DataFrame) -> DataFrame:
        """Hint a shuffle hash join if partitions are known to be small, otherwise a sort-merge join.

        A hash join cannot spill to disk.
        """
        fits_in_memory = self.cell_count <= self.partitions * _USUAL_CELLS_PER_TASK
        return vector.hint("shuffle_hash" if fits_in_memory else "merge")

    def cells_among(self, vertices: DataFrame) -> DataFrame:
        """Return the cells with both endpoints in ``vertices``, for building a submatrix."""
        dst_vertices = self.as_join_side(vertices.selectExpr(*self.by, "id AS dst"))
        return salted_join(
            self.to_dst.cells_of(vertices),
            dst_vertices,
            dst_vertices.columns,
            "left_semi",
            self._hot_ends[1],
        )

    @cached_property
    def _counted_degrees(self) -> tuple[DataFrame, int]:
        degree_dfs = [
            product.cells.groupBy(*self.key).agg(F.sum("weight").alias(name))
            for name, product in (
                ("in_degree", self.to_src),
                ("out_degree", self.to_dst),
            )
        ]
        degrees = full_outer_join(self.key, *degree_dfs).fillna(
            0.0, ["in_degree", "out_degree"]
        )
        return materialize_and_count(checkpoint, degrees)

    @cached_property
    def _hot_ends(self) -> list[HotKeys]:
        return find_hot_keys(
            self.cells, [*self.by, "src"], [*self.by, "dst"], rows=self.cell_count
        )


@contextmanager
def open_matrix(
    cells: DataFrame, by: Sequence[str] = (), rescale: bool = False
) -> Iterator[SparseMatrix]:
    """Prepare ``cells`` (``src, dst, weight``) for multiplication within a ``with`` block.

    Each group of the ``by`` columns is a separate matrix. With ``rescale``, weights are divided by
    ``matrix.unit``, a power of two, so products of extreme weights do not overflow or underflow.
    The cells are released when the block exits, so results must be checkpointed inside it.
    """
    spark = cells.sparkSession
    with Workspace(spark) as workspace:
        cells, metrics = measure(
            workspace.store,
            cells,
            rows="count(*)",
            low="min(weight)",
            peak="max(abs(weight))",
        )
        if not math.isfinite(metrics["peak"]):
            raise ValueError("the weights of a matrix must be finite")
        cell_count = int(metrics["rows"])
        num_partitions, scale = partition_count(spark, cell_count), 1.0
        if rescale:
            scale = math.ldexp(0.5, math.frexp(metrics["peak"])[1])
            cells = cells.withColumn("weight", F.col("weight") / scale)
        cells = in_session(cells, _create_iteration_session(spark, num_partitions))
        yield SparseMatrix(
            cells,
            list(by),
            workspace,
            cell_count,
            num_partitions,
            scale,
            metrics["low"] < 0,
            spark,
        )


@contextmanager
def open_counts(edges: DataFrame, reread: bool = False) -> Iterator[SparseMatrix]:
    """Like :func:`open_matrix` on the edge counts, for callers that use ``blocks`` when available.

    For a large graph, blocks are built directly from the edges without first aggregating by
    (``src``, ``dst``), and ``cell_count`` is then an upper bound. The edges are materialized once,
    unless ``reread`` indicates that they are cheap to scan again.
    """
    spark = edges.sparkSession
    endpoints = drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS)
    with Workspace(spark) as workspace:
        endpoints, num_edges = (
            (endpoints, endpoints.count())
            if reread
            else materialize_and_count(workspace.store, endpoints)
        )
        if not is_large(spark, num_edges) or any(
            find_hot_keys(endpoints, ["src"], rows=num_edges)
        ):
            with open_matrix(edge_counts(endpoints)) as matrix:
                workspace.release(endpoints)
                yield matrix
            return
        num_partitions = partition_count(spark, num_edges)
        endpoints = in_session(
            endpoints, _create_iteration_session(spark, num_partitions)
        )
        matrix = SparseMatrix(
            edge_counts(endpoints),
            [],
            workspace,
            num_edges,
            num_partitions,
            1.0,
            False,
            spark,
        )
        matrix.blocks = BlockMatrix(endpoints, num_edges, num_partitions, workspace)
        yield matrix


def is_large(spark: SparkSession, cell_count: int) -> bool:
    """Return whether a matrix is large enough to justify extra setup jobs for less work per cell."""
    return cell_count >= int(
        spark.conf.get(LARGE_CELLS_SETTING, str(_DEFAULT_LARGE_CELLS))
    )


def partition_count(spark: SparkSession, cell_count: int) -> int:
    """Choose a partition count: one per core given enough data, and more for a large matrix.

    The number of shuffle blocks grows quadratically with this count, so it is capped at a few tasks
    per core, or at the session's shuffle partition count if that is higher.
    """
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(_MAX_TASKS_PER_CORE * cores, shuffle_partitions(spark))
    usable_cores = min(cores, cell_count // _MIN_CELLS_PER_TASK)
    return max(
        2,
        usable_cores,
        min(max_partitions, math.ceil(cell_count / _USUAL_CELLS_PER_TASK)),
    )


def _create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session that keeps vectors and cells co-partitioned and reuses generated code across iterations."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    return clone_session(spark, conf_overrides)
