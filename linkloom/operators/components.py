"""Weakly connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each vertex is labelled with the minimum hash within two hops, and vertices with the same label are merged.
The graph shrinks geometrically, so even a long path needs only a logarithmic number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    drop_null_endpoints,
)
from linkloom.plans.frames import summary_table
from linkloom.plans.skew import find_hot_keys, salted_join
from linkloom.plans.workspace import Workspace, materialize_and_count, store

# A component is identified by the level at which it contracted to a single vertex, and that vertex's label.
_COMPONENT_KEY = ["level", "root"]


def weak_components(graph: Graph) -> DataFrame:
    """Return ``id, component_id, component_size`` per vertex. A component's id is its minimum vertex id."""
    spark = graph.edges.sparkSession
    with Workspace(spark) as workspace:
        roots = summary_table(spark, [], "id bigint, level int, root bigint")
        levels = _contract(graph.edges, workspace)
        for level, (labels, row_count) in reversed(list(enumerate(levels, start=1))):
            [hot_keys] = find_hot_keys(labels, ["label"], rows=row_count)
            parent_roots = roots.withColumnRenamed("id", "label")
            roots = _fill_missing_component(
                salted_join(labels, parent_roots, ["label"], "left", hot_keys),
                level,
                "label",
            )
        all_vertices = graph.vertices.select("id").join(roots, "id", "left")
        members, row_count = materialize_and_count(
            store, _fill_missing_component(all_vertices, 0, "id")
        )
    summaries = members.groupBy(*_COMPONENT_KEY).agg(
        F.expr("min(id) AS component_id"), F.expr("count(*) AS component_size")
    )
    [hot_keys] = find_hot_keys(members, _COMPONENT_KEY, rows=row_count)
    return salted_join(members, summaries, _COMPONENT_KEY, hot=hot_keys).drop(
        *_COMPONENT_KEY
    )


def _contract(edges: DataFrame, workspace: Workspace) -> list[tuple[DataFrame, int]]:
    """Contract the graph and return, per level, the ``id, label`` rows of non-isolated vertices and their count."""
    levels = []
    edges = drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS)
    while True:
        adjacency, row_count = materialize_and_count(
            workspace.store, symmetrize_edges(edges.filter("src != dst")).distinct()
        )
        if not row_count:
            return levels
        [hot_keys] = find_hot_keys(adjacency, ["src"], rows=row_count)
        # xxhash64 is one-to-one on 64-bit integers, so hash collisions cannot merge unrelated vertices.
        min_hashes = adjacency.groupBy("src").agg(
            F.expr("min(least(xxhash64(src), xxhash64(dst))) AS low")
        )
        messages = salted_join(adjacency, min_hashes, ["src"], hot=hot_keys).groupBy(
            F.expr("dst AS id")
        )
        labels, vertex_count = materialize_and_count(
            workspace.store, messages.agg(F.expr("min(low) AS label"))
        )
        levels.append((labels, vertex_count))
        edges = adjacency.filter("src < dst")
        for endpoint in ENDPOINT_COLUMNS:
            edges = salted_join(
                edges,
                labels.toDF(endpoint, f"{endpoint}_label"),
                [endpoint],
                hot=hot_keys.on(endpoint),
            )
        edges = edges.selectExpr("src_label AS src", "dst_label AS dst")


def _fill_missing_component(
    joined: DataFrame, level: int, default_root_col: str
) -> DataFrame:
    return joined.selectExpr(
        "id",
        f"coalesce(level, {level}) AS level",
        f"coalesce(root, {default_root_col}) AS root",
    )
