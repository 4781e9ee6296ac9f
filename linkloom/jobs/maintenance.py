"""Write graphs to storage and merge updates into stored edge and score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.filesystem import require_new_paths
from linkloom.graph import Graph, has_both_endpoints
from linkloom.operators.changes import apply_changes, invalid_changes, latest_changes
from linkloom.operators.vectors import SCORE_KINDS
from linkloom.plans.workspace import Workspace, store
from linkloom.sources.quarantine import set_aside
from linkloom.sources.versioned import VersionedTable
from linkloom.validation import require_columns


def write_graph(edges: DataFrame, catalogue: DataFrame, folder: str) -> Graph:
    """Write a consistent graph to ``<folder>/vertices`` and ``<folder>/edges``, and read it back.

    Edges with a null endpoint are written to ``<folder>/quarantine``.
    """
    graph = Graph.from_edges(edges, catalogue)
    require_new_paths(edges.sparkSession, folder=folder)
    set_aside(
        edges.filter(~has_both_endpoints()),
        f"{folder}/quarantine",
        "edge has a null end",
    )
    return Graph(
        store(graph.vertices, f"{folder}/vertices"),
        store(graph.edges, f"{folder}/edges"),
    )


def merge_edge_changes(
    table: VersionedTable, changes: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Apply a change feed to the edge table, then publish and return the new version.

    Invalid changes are written to ``quarantine_path`` if it is set; otherwise they fail the merge.
    """
    set_aside(invalid_changes(changes), quarantine_path, "change is invalid")
    with Workspace(table.spark) as workspace:
        table.publish(
            apply_changes(table.read(), workspace.store(latest_changes(changes)))
        )
    return table.read()


def merge_scores(table: VersionedTable, scores: DataFrame) -> DataFrame:
    """Upsert ``id, hub, authority`` into a table keyed by ``id``.

    Returns the merged table with each row's ``outcome``: updated, inserted or kept.
    """
    require_columns(scores, "scores", id="bigint", hub="double", authority="double")
    existing_ids = table.read().selectExpr("id", "true AS was_stored")
    table.upsert(scores)
    incoming_ids = scores.selectExpr("id", "true AS was_given")
    outcome_expr = "CASE WHEN was_given IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
    return (
        table.read()
        .join(existing_ids, "id", "left")
        .join(incoming_ids, "id", "left")
        .select("id", *SCORE_KINDS, F.expr(outcome_expr).alias("outcome"))
    )
