"""Directed reachability: shortest distances, strongly connected components (SCCs) and bow-tie structure.

All operators propagate labels along edges until convergence; see :mod:`linkloom.plans.frontier`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    distinct_vertex_ids,
    distinct_edges,
    drop_null_endpoints,
)
from linkloom.operators.structure import triplets
from linkloom.plans.chains import follow_pointers
from linkloom.plans.frames import full_outer_join, union_by_name
from linkloom.plans.frontier import PropagationRule, open_links
from linkloom.plans.matrix import is_large
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import find_hot_keys, lookup_join, salted_join
from linkloom.plans.workspace import (
    Workspace,
    checkpoint,
    materialize_and_count,
    measure,
    store,
)
from linkloom.validation import require_columns

_MAX_UNTRIMMED_LINKS = 10
_TOPICS_PER_PANEL = 16


def root_distances(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``topic, id, distance, nearest_root`` for vertices reachable from each topic's ``roots`` (``topic, id``).

    Roots that are not an edge endpoint are ignored, and ties go to the smallest root id. Topics are batched
    into panels, with one label column per topic. Each label is encoded as ``distance * root_count + rank``,
    where ``rank`` orders the roots by id, so the minimum label gives both the distance and the nearest root.
    """
    require_columns(roots, "roots", topic="string", id="bigint")
    with open_links(edges) as graph:
        # Wrap the topic in a struct to make the join key null-safe.
        valid_roots = store(
            roots.selectExpr("struct(topic) AS name", "id").join(
                graph.degrees, "id", "left_semi"
            )
        )
        topics = number_rows(valid_roots.select("name").distinct(), ["name"], "number")
        root_ranks = number_rows(valid_roots.select("id").distinct(), ["id"], "rank")
        topic_count = topics.count() or 1
        root_count = root_ranks.count() or 1
        panel_width = min(topic_count, _TOPICS_PER_PANEL)
        label_columns = [f"label{i}" for i in range(panel_width)]
        group_columns = ["panel"] if topic_count > panel_width else []
        indexed_roots = lookup_join(
            valid_roots.join(root_ranks, "id"), topics, ["name"]
        ).withColumn("panel", F.expr(f"number DIV {panel_width}"))
        label_exprs = (
            F.expr(f"min(if(number % {panel_width} = {i}, rank, NULL)) AS {name}")
            for i, name in enumerate(label_columns)
        )
        initial_labels = (
            indexed_roots.groupBy(*group_columns, "id")
            .agg(*label_exprs)
            .withColumn("changed", F.lit(-1))
        )
        panels = graph.spread(
            initial_labels,
            _min_multi_label_rule(label_columns, root_count, group_columns),
        )
        exploded_labels = panels.select(
            *group_columns,
            "id",
            F.posexplode(F.array(*label_columns)).alias("slot", "label"),
        )
        distances = exploded_labels.filter("label IS NOT NULL").selectExpr(
            f"{'panel' if group_columns else '0L'} * {panel_width} + slot AS number",
            "id",
            f"int(label DIV {root_count}) AS distance",
            f"label % {root_count} AS rank",
        )
        joined = lookup_join(
            lookup_join(
                distances, root_ranks.withColumnRenamed("id", "nearest_root"), ["rank"]
            ),
            topics,
            ["number"],
        )
        return store(joined.select("name.topic", "id", "distance", "nearest_root"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component_id, component_size`` per endpoint, identifying each SCC by its minimum vertex id.

    Each round propagates the minimum random label forward and backward. A vertex whose two labels match
    belongs to that label's SCC. Edges between vertices with different labels cannot be inside an SCC and
    are dropped, so every round splits the remaining graph into many smaller subgraphs.
    """
    with Workspace(edges.sparkSession) as workspace:
        # Vertices that are never assigned default to singleton components.
        assignments = [
            distinct_vertex_ids(edges).selectExpr(
                "id", "struct(-1 AS round, id AS label) AS component"
            )
        ]
        remaining_edges = drop_null_endpoints(edges).filter("src != dst")
        for round_number in count():
            labels = _reachability_labels(remaining_edges, round_number)
            assignments.append(
                labels.filter("ahead = behind").selectExpr(
                    "id", f"struct({round_number} AS round, ahead AS label)"
                )
            )
            candidate_edges = triplets(
                Graph(
                    labels.filter("ahead != behind AND passable"),
                    distinct_edges(remaining_edges),
                )
            )
            candidate_edges = candidate_edges.filter(
                "src_ahead = dst_ahead AND src_behind = dst_behind"
            ).select(*ENDPOINT_COLUMNS)
            remaining_edges, edge_count = materialize_and_count(
                partial(workspace.replace, remaining_edges), candidate_edges
            )
            if edge_count > _MAX_UNTRIMMED_LINKS:
                remaining_edges, edge_count = materialize_and_count(
                    partial(workspace.replace, remaining_edges),
                    _trim_dangling_chains(remaining_edges, edge_count),
                )
            if not edge_count:
                break
        assignments_by_vertex = union_by_name(
            df.toDF("id", "component") for df in assignments
        ).groupBy("id")
        members, vertex_count = materialize_and_count(
            store, assignments_by_vertex.agg(F.expr("max(component) AS component"))
        )
    component_stats = members.groupBy("component").agg(
        F.expr("min(id) AS component_id"), F.expr("count(*) AS component_size")
    )
    [hot_keys] = find_hot_keys(members, ["component"], rows=vertex_count)
    return salted_join(members, component_stats, ["component"], hot=hot_keys).drop(
        "component"
    )


def bow_tie(edges: DataFrame) -> DataFrame:
    """Return :func:`strong_components` with each vertex's ``region`` (Broder et al., 2000) and ``is_trap``.

    The ``core`` is the largest SCC. ``in`` can reach it and ``out`` is reachable from it. A ``tube``
    leads from ``in`` to ``out``, a ``tendril`` is connected to one of the two, and the rest is ``other``.
    A trap is a component with at least one internal edge and no outgoing edges.
    """
    with Workspace(edges.sparkSession) as workspace:
        if is_large(edges.sparkSession, drop_null_endpoints(edges).count()):
            pivot_component, pairs, pair_count = _contract_pivot_component(
                edges, workspace
            )
            components = pivot_component.unionByName(
                strong_components(pairs).join(
                    pivot_component.filter("id = component_id"), "id", "anti"
                )
            )
        else:
            pairs, pair_count = materialize_and_count(
                workspace.store, distinct_edges(edges)
            )
            components = strong_components(pairs)
        members, vertex_count = materialize_and_count(store, components)
        component_edges = triplets(
            Graph(members.drop("component_size"), pairs), rows=pair_count
        )
        component_edges = workspace.store(
            component_edges.selectExpr(
                *(
                    f"{endpoint}_component_id AS {endpoint}"
                    for endpoint in ENDPOINT_COLUMNS
                )
            ).distinct()
        )
        trap_flags = component_edges.groupBy(F.expr("src AS id")).agg(
            F.expr("every(src = dst) AS is_trap")
        )
        core = members.orderBy(F.desc("component_size"), "component_id").limit(1)
        regions = _classify_regions(
            component_edges,
            checkpoint(core.selectExpr("component_id AS id", "0 AS label")),
        )
        component_attrs = store(
            full_outer_join(["id"], regions, trap_flags).withColumnRenamed(
                "id", "component_id"
            )
        )
    [hot_keys] = find_hot_keys(members, ["component_id"], rows=vertex_count)
    joined = salted_join(members, component_attrs, ["component_id"], "left", hot_keys)
    return joined.fillna({"region": "other", "is_trap": False}).select(
        *members.columns, "region", "is_trap"
    )


def _min_label_rule() -> PropagationRule:
    """Build a propagation rule that keeps the minimum ``label`` seen at each vertex."""
    aggregations = {"label": "min(label)", "old": "min(if(id = receiver, label, NULL))"}
    return PropagationRule(
        aggregations,
        lambda df, _: df.selectExpr("id", "label", "NOT label <=> old AS fresh"),
    )


def _min_multi_label_rule(
    label_columns: Sequence[str], hop_cost: int, per: Sequence[str]
) -> PropagationRule:
    """Build a rule that keeps each label's minimum, adding ``hop_cost`` per hop. Only labels in the ``changed`` bitmask are sent."""
    aggregations, changed_bits = {}, []
    for i, name in enumerate(label_columns):
        should_propagate = f"id != receiver AND getbit(changed, {i}) = 1"
        aggregations[f"new_{name}"] = (
            f"min(if({should_propagate}, {name} + bigint(weight) * {hop_cost}, NULL))"
        )
        aggregations[f"old_{name}"] = f"min(if(id = receiver, {name}, NULL))"
        changed_bits.append(
            f"if(least(new_{name}, old_{name}) <=> old_{name}, 0, {2**i})"
        )
    update_exprs = [
        *(f"least(new_{name}, old_{name}) AS {name}" for name in label_columns),
        f"{' + '.join(changed_bits)} AS changed",
    ]

    def update_labels(df: DataFrame, _: int) -> DataFrame:
        return df.selectExpr(*per, "id", *update_exprs).selectExpr(
            "*", "changed != 0 AS fresh"
        )

    return PropagationRule(
        aggregations, update_labels, per, row_bytes=24 + 8 * len(label_columns)
    )


def _contract_pivot_component(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, int]:
    """Contract the best-connected vertex's SCC and return its members, the contracted edges and their count.

    In a web crawl this SCC contains most edges, and the two reachability searches each traverse them only once.
    """
    with open_links(edges) as graph:
        pivot = graph.degrees.orderBy(
            F.expr("in_degree * out_degree").desc(), "id"
        ).limit(1)
        initial_labels = checkpoint(pivot.selectExpr("id", "0 AS label"))
        matrix = graph.matrix
        forward_labels = graph.spread(initial_labels, _min_label_rule()).toDF(
            "id", "behind"
        )
        backward_labels = graph.spread(
            initial_labels, _min_label_rule(), backward=True
        ).toDF("id", "ahead")
        membership = full_outer_join(
            ["id"], graph.degrees.select("id"), forward_labels, backward_labels
        )
        membership = membership.selectExpr(
            "id", "behind IS NOT NULL AND ahead IS NOT NULL AS inside"
        )
        membership, metrics = measure(
            workspace.store,
            membership,
            least="min(if(inside, id, NULL))",
            size="count_if(inside)",
        )
        component_id, component_size = (
            F.lit(metrics[name]).cast("bigint") for name in ("least", "size")
        )

        external_vertices = matrix.adopt(membership.filter("NOT inside"))
        edges_by_endpoint = (
            matrix.result(product.cells_of(external_vertices))
            .filter("src != dst")
            .selectExpr(*ENDPOINT_COLUMNS, f"{endpoint} AS outer_{endpoint}")
            for endpoint, product in zip(
                ENDPOINT_COLUMNS, (matrix.to_dst, matrix.to_src)
            )
        )
        contracted_edges = full_outer_join(ENDPOINT_COLUMNS, *edges_by_endpoint).select(
            *(
                F.coalesce(f"outer_{endpoint}", component_id).alias(endpoint)
                for endpoint in ENDPOINT_COLUMNS
            )
        )
        self_loop_vertices = membership.join(
            edges.filter("src = dst").selectExpr("src AS id").distinct(),
            "id",
            "left_semi",
        )
        self_loop_vertices = self_loop_vertices.union(
            membership.filter((F.col("id") == component_id) & (component_size > 1))
        )
        self_loops = self_loop_vertices.select(
            *(
                F.when(F.col("inside"), component_id)
                .otherwise(F.col("id"))
                .alias(endpoint)
                for endpoint in ENDPOINT_COLUMNS
            )
        )
        pivot_component = membership.filter("inside").select(
            "id",
            component_id.alias("component_id"),
            component_size.alias("component_size"),
        )
        return pivot_component, *materialize_and_count(
            workspace.store, contracted_edges.union(self_loops).distinct()
        )


def _reachability_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``id, behind, ahead, passable``: minimum upstream and downstream labels, and whether in- and out-edges both exist."""
    with open_links(edges) as graph:
        # xxhash64 is one-to-one on 64-bit integers, so initial labels never collide.
        initial_labels = graph.degrees.selectExpr(
            "id", f"xxhash64({seed}, id) AS label"
        )
        forward_labels = graph.spread(initial_labels, _min_label_rule()).toDF(
            "id", "behind"
        )
        backward_labels = graph.spread(
            initial_labels, _min_label_rule(), backward=True
        ).toDF("id", "ahead")
        passable_flags = graph.degrees.selectExpr(
            "id", "in_degree > 0 AND out_degree > 0 AS passable"
        )
        return checkpoint(
            full_outer_join(["id"], forward_labels, backward_labels, passable_flags)
        )


def _trim_dangling_chains(pairs: DataFrame, rows: int) -> DataFrame:
    """Drop from the distinct ``pairs`` the edges of vertices whose only inbound or only outbound path is a dead end.

    These vertices cannot be on a cycle, and label propagation alone would need many rounds to split a long chain.
    """
    bidirectional_edges = symmetrize_edges(pairs, "along").selectExpr(
        "struct(along, src AS id) AS id", "struct(along, dst AS id) AS target"
    )
    # A branching vertex points to itself, so chains that reach it never terminate and are not trimmed.
    pointers = bidirectional_edges.groupBy("id").agg(
        F.expr("if(count(*) = 1, min(target), id) AS target")
    )
    dangling_vertices = (
        follow_pointers(pointers)
        .filter("target IS NOT NULL")
        .selectExpr("id.id", "true AS is_loose")
        .distinct()
    )
    return (
        triplets(Graph(dangling_vertices, pairs), rows=rows)
        .filter("coalesce(src_is_loose, dst_is_loose) IS NULL")
        .select(*ENDPOINT_COLUMNS)
    )


def _classify_regions(edges: DataFrame, core: DataFrame) -> DataFrame:
    """Return ``id, region`` for vertices in the bow tie around the ``core`` vertex, which must have label 0."""
    region_expr = """CASE WHEN inward = 0 THEN if(fed = 0, 'core', 'in') WHEN fed = 0 THEN 'out'
        WHEN fed = 1 AND feeding = 0 THEN 'tube' ELSE 'tendril' END AS region"""
    with open_links(edges) as graph:
        upstream_of_core = graph.spread(core, _min_label_rule(), backward=True)
        # Label 0 means reachable from the core; label 1 means reachable only from the "in" region.
        forward_labels = graph.spread(
            full_outer_join(["id"], core, upstream_of_core.select("id")).fillna(1),
            _min_label_rule(),
        )
        backward_labels = graph.spread(
            forward_labels.filter("label = 0"), _min_label_rule(), backward=True
        )
        labels = full_outer_join(
            ["id"],
            upstream_of_core.toDF("id", "inward"),
            forward_labels.toDF("id", "fed"),
            backward_labels.toDF("id", "feeding"),
        )
        return checkpoint(labels.selectExpr("id", region_expr))
