"""Link farm detection: find groups of hubs that all boost the same authorities.

Unlike vertices that are merely popular, a farm's authorities receive links from nearly the same sources,
so an exact similarity join clusters them into families. A page boosted by several farms merges them into
one family. Each family is therefore also split at increasing similarity thresholds, and a farm is
reported at the lowest threshold at which its cluster qualifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import ENDPOINT_COLUMNS, Graph, distinct_edges
from linkloom.operators.components import weak_components
from linkloom.operators.similarity import similar_classes, source_classes
from linkloom.plans.skew import find_hot_keys, lookup_join, salted_join, tiled_join
from linkloom.plans.workspace import Workspace, materialize_and_count, store
from linkloom.validation import require_integer, require_fraction

_LEVELS = 5


def detect_link_farms(
    edges: DataFrame,
    min_hubs: int = 4,
    min_authorities: int = 3,
    similarity: float = 0.5,
    coverage: float = 0.5,
) -> DataFrame:
    """Return one row per farm member: ``farm_id, role, id, farm_links, hub_count, authority_count, density``.

    Targets are clustered when their source sets have a cosine similarity of at least ``similarity``. A hub
    links to at least two of a farm's targets, and to at least the fraction ``coverage`` of them. Authorities
    are members of the targets' family that are linked from all hubs, or from more than that fraction of them.
    A vertex may therefore belong to several farms in either role. ``density`` is the fraction of all possible
    hub-to-authority links that exist.
    """
    require_integer("min_hubs", min_hubs, minimum=2)
    require_integer("min_authorities", min_authorities, minimum=2)
    require_fraction("similarity", similarity)
    require_fraction("coverage", coverage)
    with Workspace(edges.sparkSession) as workspace:
        links, link_count = materialize_and_count(
            workspace.store, distinct_edges(edges).filter("src != dst")
        )
        [hot_keys] = find_hot_keys(links, ["dst"], rows=link_count)
        candidate_targets = (
            links.groupBy("dst").count().filter(F.col("count") >= min_hubs)
        )
        links = workspace.replace(
            links, salted_join(links, candidate_targets, ["dst"], "left_semi", hot_keys)
        )
        targets = _cluster_targets(links, link_count, min_hubs, similarity, workspace)
        targets = workspace.store(targets.filter(F.col("targets") >= min_authorities))
        candidate_links = workspace.replace(
            links, salted_join(links, targets, ["dst"], hot=hot_keys)
        )
        supporting_links = _find_supporting_links(
            candidate_links, min_hubs, coverage, workspace
        )
        members = store(
            lookup_join(
                supporting_links,
                _assign_farm_ids(supporting_links, min_authorities),
                ["group"],
            )
            .selectExpr(
                "farm_id", "stack(2, 'hub', src, 'authority', dst) AS (role, id)"
            )
            .groupBy("farm_id", "role", "id")
            .agg(F.expr("count(*) AS farm_links"))
        )
    farm_stats = members.groupBy("farm_id").agg(
        F.expr("count_if(role = 'hub') AS hub_count"),
        F.expr("count_if(role = 'authority') AS authority_count"),
        F.expr(
            "avg(if(role = 'hub', farm_links, NULL)) / count_if(role = 'authority') AS density"
        ),
    )
    return lookup_join(
        members, farm_stats.filter(F.col("hub_count") >= min_hubs), ["farm_id"]
    )


def _cluster_targets(
    links: DataFrame,
    link_count: int,
    min_shared: int,
    similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Return ``dst, level, group, targets, family``: each destination's cluster and its size at each level.

    The family is the cluster at level 0. The last level groups only destinations with identical sources.
    """
    classes = workspace.store(source_classes(links, workspace))
    exact_matches = classes.filter("dst != class").selectExpr(
        "class AS src", "dst", "1D AS cosine"
    )
    matches = workspace.store(
        similar_classes(
            links, link_count, classes, similarity, workspace, min_shared
        ).union(exact_matches)
    )
    # Process all levels as a single graph, with one vertex per destination and level.
    vertex_ids = Graph.from_edges(matches).vertices.withColumn(
        "first", F.monotonically_increasing_id() * _LEVELS
    )
    vertex_ids = workspace.store(vertex_ids)
    for endpoint in ENDPOINT_COLUMNS:
        matches = salted_join(
            matches, vertex_ids.toDF(endpoint, f"{endpoint}_first"), [endpoint]
        )
    thresholds = F.lit(
        [
            1.0 - (1 - similarity) * step / (_LEVELS - 1)
            for step in reversed(range(_LEVELS))
        ]
    )
    level_edges = matches.select(
        "*", F.posexplode(thresholds).alias("level", "bar")
    ).filter("level = 0 OR cosine >= bar")
    level_edges = workspace.store(
        level_edges.selectExpr(
            *(
                f"{endpoint}_first + level AS {endpoint}"
                for endpoint in ENDPOINT_COLUMNS
            )
        )
    )
    components = weak_components(Graph.from_edges(level_edges)).selectExpr(
        f"id - id % {_LEVELS} AS first",
        f"struct(id % {_LEVELS} AS level, component_id AS group, component_size AS targets) AS place",
    )
    return (
        components.groupBy("first")
        .agg(
            F.expr("collect_list(place) AS places"),
            F.expr("min(place).group AS family"),
        )
        .join(vertex_ids, "first")
        .selectExpr("id AS dst", "inline(places)", "family")
    )


def _find_supporting_links(
    candidate_links: DataFrame, min_hubs: int, coverage: float, workspace: Workspace
) -> DataFrame:
    """Return ``group, level, src, dst, own``: the links from each group's hubs to its authorities.

    ``own`` is true if the authority is one of the group's targets, rather than only in the same family.
    """
    hubs = candidate_links.groupBy("family", "group", "level", "targets", "src").count()
    is_hub = F.col("count") >= F.greatest(F.lit(2), F.col("targets") * coverage)
    hubs = workspace.store(hubs.filter(is_hub))
    min_support = hubs.groupBy("group").count().filter(F.col("count") >= min_hubs)
    min_support = min_support.select(
        "group",
        F.least("count", F.floor(F.col("count") * coverage) + 1).alias("needed"),
    )
    family_links = candidate_links.groupBy("family", *ENDPOINT_COLUMNS).agg(
        F.collect_list("group").alias("groups")
    )
    hub_links = tiled_join(
        hubs.drop("targets", "count"), workspace.store(family_links), ["family", "src"]
    )
    hub_links = workspace.store(
        hub_links.selectExpr(
            "group", "level", *ENDPOINT_COLUMNS, "array_contains(groups, group) AS own"
        )
    )
    authorities = lookup_join(
        hub_links.groupBy("group", "dst").count(), min_support, ["group"]
    ).filter("count >= needed")
    links = workspace.replace(
        hub_links, salted_join(hub_links, authorities, ["group", "dst"], "left_semi")
    )
    # Recheck hubs: one from a neighbouring farm may have qualified through targets that are not authorities here.
    authority_counts = links.groupBy("group").agg(
        F.count_distinct("dst").alias("targets")
    )
    confirmed_hubs = lookup_join(
        links.groupBy("group", "src").count(), authority_counts, ["group"]
    ).filter(is_hub)
    return workspace.replace(
        links, salted_join(links, confirmed_hubs, ["group", "src"], "left_semi")
    )


def _assign_farm_ids(supporting_links: DataFrame, min_authorities: int) -> DataFrame:
    """Return ``group, farm_id`` for the lowest-level groups with enough authorities among their own targets."""
    own_authorities = (
        supporting_links.filter("own").select("group", "level", "dst").distinct()
    )
    valid_groups = (
        own_authorities.groupBy("group")
        .count()
        .filter(F.col("count") >= min_authorities)
    )
    assignments = (
        lookup_join(own_authorities, valid_groups, ["group"], "left_semi")
        .groupBy("dst")
        .agg(F.expr("min_by(group, level) AS group"))
    )
    farms = assignments.groupBy("group").agg(
        F.expr("min(dst) AS farm_id"), F.expr("count(*) AS claimed")
    )
    return farms.filter(F.col("claimed") >= min_authorities).drop("claimed")
