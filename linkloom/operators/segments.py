"""HITS rankings of derived graphs: per topic, per month, site-level and bipartite.

All use the standard power iteration of :func:`linkloom.operators.hits.hits`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.dates import month_label, utc_month
from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    edge_counts,
    distinct_edges,
    drop_null_endpoints,
)
from linkloom.operators import power
from linkloom.operators.structure import triplets
from linkloom.operators.vectors import unpivot_scores
from linkloom.plans.frames import union_by_name
from linkloom.plans.matrix import is_large, open_matrix
from linkloom.plans.skew import find_hot_keys, salted_join
from linkloom.plans.workspace import Workspace, materialize_and_count, store
from linkloom.validation import require_columns

_MAX_SEQUENTIAL_GROUPS = 16


def hits_by_group(
    cells: DataFrame, group_cols: Sequence[str], iterations: int = 10
) -> DataFrame:
    """Run HITS on each group of ``src, dst, weight`` cells as an independent graph.

    Groups are processed together in the same passes. The exception is the largest groups of a large
    matrix, which run sequentially so that a task holds a partition of only one of them at a time.
    """
    with open_matrix(cells, group_cols) as matrix:
        cells, large_groups = matrix.result(matrix.cells), []
        if is_large(matrix.caller, matrix.cell_count):
            sizes = cells.groupBy(*group_cols).agg(F.expr("count(*) AS _size")).dropna()
            large_groups = sizes.filter(
                F.col("_size") * _MAX_SEQUENTIAL_GROUPS >= matrix.cell_count
            ).collect()
        if not large_groups:
            return power.iterate_groups(
                matrix, power.init_degree_scores(matrix), iterations
            )
        rankings = []
        for group in large_groups:
            key = [
                F.lit(group[name]).cast(cells.schema[name].dataType).alias(name)
                for name in group_cols
            ]
            in_group = F.struct(*group_cols) == F.struct(*key)
            with open_matrix(cells.filter(in_group).drop(*group_cols)) as group_matrix:
                scores = power.iterate(
                    group_matrix, power.init_degree_scores(group_matrix), iterations
                ).scores
            rankings.append(power.fill_null_scores(scores).select(*key, "*"))
            cells = cells.filter(~in_group)
        if sum(group["_size"] for group in large_groups) < matrix.cell_count:
            with open_matrix(cells, group_cols) as remaining:
                rankings.append(
                    power.iterate_groups(
                        remaining, power.init_degree_scores(remaining), iterations
                    )
                )
        return union_by_name(rankings)


def topic_hits(edges: DataFrame, roots: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``topic, id, is_root, hub, authority`` for each topic's neighbourhood.

    A topic's base set is its ``roots`` (``topic, id``) and every vertex linked to or from a root.
    HITS runs on the subgraph induced by that set.
    """
    require_columns(roots, "roots", topic="string", id="bigint")
    roots = roots.select("topic", "id").distinct()
    with Workspace(edges.sparkSession) as workspace:
        cells, row_count = materialize_and_count(workspace.store, edge_counts(edges))
        hot_keys = dict(
            zip(
                ENDPOINT_COLUMNS, find_hot_keys(cells, ["src"], ["dst"], rows=row_count)
            )
        )
        neighbours = union_by_name(
            salted_join(
                cells, roots.toDF("topic", endpoint), [endpoint], hot=hot_keys[endpoint]
            ).selectExpr(
                "topic", "explode(array(src, dst)) AS id", f"{endpoint} AS root"
            )
            for endpoint in ENDPOINT_COLUMNS
        )
        base_set = store(
            neighbours.groupBy("topic", "id").agg(
                F.expr("bool_or(id = root) AS is_root")
            )
        )
        sources, targets = (
            base_set.selectExpr("topic", f"id AS {endpoint}")
            for endpoint in ENDPOINT_COLUMNS
        )
        outgoing_cells = salted_join(cells, sources, ["src"], hot=hot_keys["src"])
        topic_cells = salted_join(
            outgoing_cells, targets, ["topic", "dst"], "left_semi", hot_keys["dst"]
        )
        return base_set.join(
            hits_by_group(topic_cells, ["topic"], iterations), ["topic", "id"]
        )


def monthly_hits(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``seen_month, id, hub, authority, previous_authority`` for each UTC month of ``seen_at``.

    ``previous_authority`` is the previous calendar month's score, or null if the vertex had no edges then.
    """
    require_columns(edges, "edges", seen_at="timestamp")
    dated_edges = edges.filter("seen_at IS NOT NULL").withColumn(
        "month", utc_month("seen_at")
    )
    scores = hits_by_group(edge_counts(dated_edges, "month"), ["month"], iterations)
    previous_scores = scores.selectExpr(
        "add_months(month, 1) AS month", "id", "authority AS previous_authority"
    )
    return scores.join(previous_scores, ["month", "id"], "left").select(
        month_label("month").alias("seen_month"),
        "id",
        "hub",
        "authority",
        "previous_authority",
    )


def site_hits(edges: DataFrame, vertices: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``site_id, in_sites, out_sites, hub, authority`` over the distinct links between sites.

    Links within a site and links with an endpoint that has no ``site_id`` are excluded.
    """
    require_columns(vertices, "vertices", id="bigint", site_id="bigint")
    page_graph = Graph(
        vertices.select("id", "site_id"),
        drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS),
    )
    site_edges = triplets(page_graph).selectExpr(
        "src_site_id AS src", "dst_site_id AS dst"
    )
    with open_matrix(_unit_weight_links(site_edges.filter("src != dst"))) as matrix:
        scores = power.iterate(
            matrix, power.init_degree_scores(matrix), iterations
        ).scores
        site_degrees = matrix.result(matrix.degrees).selectExpr(
            "id", "bigint(in_degree) AS in_sites", "bigint(out_degree) AS out_sites"
        )
    return site_degrees.join(power.fill_null_scores(scores), "id").withColumnRenamed(
        "id", "site_id"
    )


def two_sided_hits(
    edges: DataFrame, src_side: str, dst_side: str, iterations: int = 10
) -> DataFrame:
    """Return ``side, id, score`` for a bipartite graph whose two sides have separate id spaces.

    Edges are deduplicated. Sources get their hub score and destinations their authority score.
    """
    with open_matrix(_unit_weight_links(edges)) as matrix:
        scores = power.iterate(
            matrix, power.init_degree_scores(matrix), iterations
        ).scores
    side = F.when(F.col("kind") == "hub", src_side).otherwise(dst_side)
    return (
        unpivot_scores(scores)
        .filter("score IS NOT NULL")
        .select(side.alias("side"), "id", "score")
    )


def _unit_weight_links(edges: DataFrame) -> DataFrame:
    return distinct_edges(edges).withColumn("weight", F.lit(1.0))
