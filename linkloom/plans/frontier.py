"""Value propagation along edges until convergence, at a cost that scales with the frontier of changed values.

While the frontier is large, steps scan the whole cached matrix, several per job; a self-loop on each vertex
carries its own value forward. Once the frontier is small, the cells and current values are written to bucketed
tables. Each step then reads only the frontier's buckets and writes only changed rows. Long-running searches
also add shortcut edges along chains, provided the result does not depend on the number of steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.filesystem import OwnedFolder
from linkloom.graph import distinct_edges_with_self_loops
from linkloom.plans.buckets import (
    BucketedTable,
    LookupKeys,
    bucket_bytes,
    first_layer_to_compact,
    merge_layers,
)
from linkloom.plans.chains import build_shortcuts
from linkloom.plans.frames import union_by_name
from linkloom.plans.matrix import PRODUCTS_PER_CHECKPOINT, SparseMatrix, open_matrix
from linkloom.plans.skew import broadcast_bytes, find_hot_keys, salted_join
from linkloom.plans.workspace import Workspace, measure

_STEPS_BEFORE_SHORTCUTS = 30
_SETTLED_TO_FRESH_RATIO = 8
_BYTES_PER_CELL = 16
_MAX_HASHED_BYTES_PER_TASK = 64 * 2**20
# Scanning this many buckets is faster than launching the jobs needed to prune them.
_SMALL_TABLE_BUCKETS = 4
# For rows this large, avoiding rewrites pays off even when the frontier touches every bucket.
_LARGE_ROW_BYTES = 1024


@dataclass(frozen=True)
class PropagationRule:
    """Defines one step over rows of ``per, id``, value columns of about ``row_bytes``, and a ``fresh`` flag.

    ``gathered`` holds the aggregates over each ``receiver``'s messages: the row of every ``fresh`` sender, with
    the edge length as ``weight``, and the receiver's own row, where ``id = receiver``. ``update`` takes those
    aggregates and the step number and returns the new rows, with ``fresh`` marking the ones that changed.
    """

    gathered: Mapping[str, str]
    update: Callable[[DataFrame, int], DataFrame]
    per: Sequence[str] = ()
    row_bytes: int = 32
    steps_per_job: int = PRODUCTS_PER_CHECKPOINT
    takes_shortcuts: bool = True


@dataclass(frozen=True)
class SearchState:
    """A search's current ``rows``, the number of ``steps`` taken, and whether the last step changed any row."""

    rows: DataFrame
    steps: int
    is_going: bool


class TraversalGraph:
    """A graph's distinct edges, prepared for :meth:`spread`; see :func:`open_links`."""

    def __init__(self, matrix: SparseMatrix, resources: ExitStack) -> None:
        self.matrix = matrix
        self._resources = resources
        self._by_sender: dict[bool, BucketedTable] = {}
        self._is_deep = False

    @property
    def degrees(self) -> DataFrame:
        """``id, in_degree, out_degree`` of every endpoint, excluding self-loops and duplicate edges."""
        return self.matrix.result(self.matrix.degrees)

    @property
    def pairs(self) -> DataFrame:
        """The distinct ``src, dst`` pairs, excluding self-loops."""
        return (
            self.matrix.result(self.matrix.cells)
            .filter("src != dst")
            .select("src", "dst")
        )

    def spread(
        self, start: DataFrame, rule: PropagationRule, backward: bool = False
    ) -> DataFrame:
        """Propagate values from ``start`` until convergence. The result is readable until the graph is closed."""
        return self.spread_for(math.inf, start, rule, backward).rows

    def spread_for(
        self,
        max_steps: float,
        start: DataFrame,
        rule: PropagationRule,
        backward: bool = False,
    ) -> SearchState:
        """Like :meth:`spread`, but stop no later than the end of the job that reaches ``max_steps``."""
        search = _FullScanSearch(start.withColumn("fresh", F.lit(True)), rule, backward)
        while search.is_going and search.steps < max_steps:
            search = search.advance(
                self._shortened if self._is_deep and rule.takes_shortcuts else self
            )
            self._is_deep |= search.is_going and search.steps >= _STEPS_BEFORE_SHORTCUTS
        return SearchState(
            self.matrix.result(search.rows).drop("fresh"), search.steps, search.is_going
        )

    def cells_of(self, senders: LookupKeys, backward: bool) -> DataFrame:
        """Return ``id, receiver, weight`` for the edges traversed from ``senders``, reading only their buckets."""
        if backward not in self._by_sender:
            endpoint_exprs = (
                ("dst AS id", "src AS receiver")
                if backward
                else ("src AS id", "dst AS receiver")
            )
            cells = (
                self.matrix.result(self.matrix.cells)
                .filter("src != dst")
                .selectExpr(*endpoint_exprs, "weight")
            )
            self._by_sender[backward] = BucketedTable.write(
                cells, f"{self.matrix.workspace.folder()}/rows", ["id"]
            )
        return senders.select_from(self._by_sender[backward].read(senders))

    @cached_property
    def _shortened(self) -> TraversalGraph:
        cells = self.matrix.result(self.matrix.cells)
        with Workspace(cells.sparkSession) as workspace:
            matrix = self._resources.enter_context(
                open_matrix(cells.unionByName(build_shortcuts(cells, workspace)))
            )
        return TraversalGraph(matrix, self._resources)


@contextmanager
def open_links(edges: DataFrame) -> Iterator[TraversalGraph]:
    """Prepare the edges for traversal within a ``with`` block. Results must be materialized before it exits."""
    cells = distinct_edges_with_self_loops(edges).selectExpr(
        "*", "double(src != dst) AS weight"
    )
    with ExitStack() as resources:
        yield TraversalGraph(resources.enter_context(open_matrix(cells)), resources)


@dataclass
class _FullScanSearch:
    """A search that processes all rows on every step."""

    rows: DataFrame
    rule: PropagationRule
    backward: bool
    steps: int = 0
    is_going: bool = True

    def advance(self, graph: TraversalGraph) -> _FullScanSearch | _FrontierSearch:
        matrix, rule = graph.matrix, self.rule
        rows = matrix.adopt(self.rows)
        product = matrix.to_src if self.backward else matrix.to_dst
        exceeds_hash_limit = (
            matrix.vertex_count * rule.row_bytes
            > matrix.partitions * _MAX_HASHED_BYTES_PER_TASK
        )
        for _ in range(rule.steps_per_job):
            self.steps += 1
            aggregated = product.gather(
                rows,
                where="fresh OR id = receiver",
                per=rule.per,
                bulky=exceeds_hash_limit,
                **rule.gathered,
            )
            rows = rule.update(aggregated, self.steps)
        rows, metrics = measure(
            matrix.workspace.store, rows, rows="count(*)", fresh="count_if(fresh)"
        )
        matrix.workspace.release(self.rows)
        self.rows, self.is_going = rows, metrics["fresh"] > 0
        estimated_buckets = (
            metrics["rows"] * rule.row_bytes + matrix.cell_count * _BYTES_PER_CELL
        ) / bucket_bytes(matrix.caller)
        is_frontier_small = (
            0
            < metrics["fresh"] * _SETTLED_TO_FRESH_RATIO
            <= max(metrics["rows"], matrix.vertex_count)
        )
        reduces_io = (
            metrics["fresh"] <= estimated_buckets or rule.row_bytes >= _LARGE_ROW_BYTES
        )
        return (
            _FrontierSearch(self, matrix)
            if is_frontier_small
            and reduces_io
            and estimated_buckets > _SMALL_TABLE_BUCKETS
            else self
        )


class _FrontierSearch:
    """A search that stores its state in a bucketed table and appends each step's changed rows as a layer."""

    def __init__(self, full_scan: _FullScanSearch, matrix: SparseMatrix) -> None:
        self.steps = full_scan.steps
        self._rule = full_scan.rule
        self._backward = full_scan.backward
        self._workspace = matrix.workspace
        self._key = [*full_scan.rule.per, "id"]
        self._settled = BucketedTable.write(
            matrix.result(full_scan.rows), f"{self._workspace.folder()}/rows", ["id"]
        )
        self._changes: dict[OwnedFolder, BucketedTable] = {}
        self._fresh = LookupKeys.of(
            matrix.result(full_scan.rows).filter("fresh"), ["id"], self._add_changes
        )
        self._workspace.release(full_scan.rows)

    @property
    def is_going(self) -> bool:
        return self._fresh.count > 0

    @property
    def rows(self) -> DataFrame:
        return merge_layers([self._settled, *self._changes.values()], self._key)

    def advance(self, graph: TraversalGraph) -> _FrontierSearch:
        rule, self.steps = self._rule, self.steps + 1
        frontier_edges = LookupKeys.of(
            graph.cells_of(self._fresh, self._backward),
            ["receiver"],
            self._workspace.store,
        )
        receiver_state = merge_layers(
            [self._settled, *self._changes.values()],
            self._key,
            frontier_edges.named("id"),
        )
        messages = union_by_name(
            [
                self._send_along(frontier_edges),
                receiver_state.withColumn("receiver", F.col("id")),
            ]
        )
        aggregates = (F.expr(sql).alias(name) for name, sql in rule.gathered.items())
        aggregated = messages.groupBy(*rule.per, F.expr("receiver AS id")).agg(
            *aggregates
        )
        obsolete_dirs = self._merge_changes()
        self._fresh = LookupKeys.of(
            rule.update(aggregated, self.steps).filter("fresh"),
            ["id"],
            self._add_changes,
        )
        self._workspace.release(frontier_edges.rows)
        for directory in obsolete_dirs:
            directory.remove()
        return self

    def _send_along(self, crossed: LookupKeys) -> DataFrame:
        frontier = self._fresh.rows
        # Sketches compress so well on disk that Spark's size estimate is unsafe for deciding whether to broadcast.
        if self._fresh.count * self._rule.row_bytes <= broadcast_bytes(
            frontier.sparkSession
        ):
            return crossed.rows.join(F.broadcast(frontier), "id")
        [hot_keys] = find_hot_keys(crossed.rows, ["id"], rows=crossed.count)
        return salted_join(crossed.rows, frontier.hint("merge"), ["id"], hot=hot_keys)

    def _add_changes(self, rows: DataFrame) -> DataFrame:
        directory = self._workspace.folder()
        self._changes[directory] = BucketedTable.write(
            rows, f"{directory}/rows", ["id"]
        )
        return self._changes[directory].read()

    def _merge_changes(self) -> list[OwnedFolder]:
        """Compact the newest layers if there are too many, and return the directories that become obsolete."""
        if (start := first_layer_to_compact(list(self._changes.values()))) is None:
            return []
        obsolete_dirs = list(self._changes)[start:]
        self._add_changes(
            merge_layers(
                [self._changes.pop(directory) for directory in obsolete_dirs], self._key
            )
        )
        return obsolete_dirs
