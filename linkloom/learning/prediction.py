"""Link prediction: suggest the destinations that each source will link to next.

Uses a block model: sources are clustered by their links, and each destination is scored by how often
the source's community links to it. Suggestions are the exact top k over all destinations, derived from
positions in each community's ranking rather than by scoring every pair. The top of a ranking covers nearly
all sources; full rankings are computed only for sources that already link to almost all top candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.graph import ENDPOINT_COLUMNS, drop_null_endpoints
from linkloom.learning.communities import detect_communities
from linkloom.plans.ordering import number_rows_per_group, top_per_group
from linkloom.plans.skew import HotKeys, find_hot_keys, lookup_join, salted_join
from linkloom.plans.workspace import Workspace, materialize_and_count, measure, store
from linkloom.validation import require_columns, require_integer

# Weight of a link from any community, relative to a link from the source's own community.
_CROSS_COMMUNITY_WEIGHT = 0.01
_SPARE_POSITIONS = 250


@dataclass(frozen=True)
class BacktestResult:
    """Suggestions trained on earlier links, with model and baseline hit counts on later links."""

    suggestions: DataFrame
    later_links: int
    model_hits: int
    baseline_hits: int


def suggest_links(
    known_links: DataFrame, count: int = 10, communities: int = 8
) -> DataFrame:
    """Return ``src, place, dst, score``: the top ``count`` new destinations for each source.

    ``known_links`` must contain distinct links without self-loops. With a single community, every source
    gets the most linked destinations. Ties are broken by ascending id.
    """
    require_integer("count", count, minimum=1)
    require_integer("communities", communities, minimum=1)
    hot_src, hot_dst = find_hot_keys(known_links, ["src"], ["dst"])
    with Workspace(known_links.sparkSession) as workspace:
        if communities == 1:
            community_links = known_links.select(
                *ENDPOINT_COLUMNS, F.lit(0).alias("community")
            )
        else:
            members = detect_communities(known_links, communities).withColumnRenamed(
                "id", "src"
            )
            community_links = workspace.store(
                salted_join(
                    known_links.select(*ENDPOINT_COLUMNS), members, ["src"], hot=hot_src
                )
            )
        scores = _scores(community_links, communities)
        top_k = count + _SPARE_POSITIONS
        candidates = top_per_group(
            scores, ["community"], [F.desc("score"), "dst"], top_k
        )
        candidates = workspace.store(
            candidates.selectExpr(
                "community", "dst", "score", "bigint(place - 1) AS position"
            )
        )
        excluded = community_links.unionByName(
            community_links.selectExpr("src", "src AS dst", "community").distinct()
        )
        available = _find_available_positions(
            lookup_join(excluded, candidates, ["community", "dst"], "left"),
            count,
            hot_src,
        )
        has_enough_candidates = f"free[{count - 1}] < {top_k}"
        available, metrics = measure(
            workspace.store,
            available,
            unserved=f"count_if(NOT {has_enough_candidates})",
        )
        suggestions = lookup_join(
            _explode_positions(available.filter(has_enough_candidates)),
            candidates,
            ["community", "position"],
        )

        if metrics["unserved"]:
            rankings = _ranked_lists(scores, workspace)
            excluded = salted_join(
                excluded,
                available.filter(f"NOT {has_enough_candidates}").select("src"),
                ["src"],
                "left_semi",
                hot_src,
            )
            excluded_positions = salted_join(
                excluded, rankings, ["community", "dst"], hot=hot_dst
            )
            positions, row_count = materialize_and_count(
                workspace.store,
                _explode_positions(
                    _find_available_positions(excluded_positions, count, hot_src)
                ),
            )
            [hot_keys] = find_hot_keys(
                positions, ["community", "position"], rows=row_count
            )
            suggestions = suggestions.unionByName(
                salted_join(
                    positions, rankings, ["community", "position"], hot=hot_keys
                )
            )
        return store(
            suggestions.selectExpr("src", "index + 1 AS place", "dst", "score")
        )


def backtest(
    edges: DataFrame, cutoff: datetime, count: int = 10, communities: int = 8
) -> BacktestResult:
    """Train on links with a ``seen_at`` before ``cutoff`` and evaluate on those first seen at or after it."""
    require_columns(edges, "edges", seen_at="timestamp")
    valid_edges = drop_null_endpoints(edges).filter(
        "src != dst AND seen_at IS NOT NULL"
    )
    links = store(
        valid_edges.groupBy(*ENDPOINT_COLUMNS).agg(
            (F.min("seen_at") < F.lit(cutoff)).alias("early")
        )
    )
    train_links = links.filter("early").select(*ENDPOINT_COLUMNS)
    test_links = links.filter("NOT early")
    suggestions = suggest_links(train_links, count, communities)
    model_hits, baseline_hits = (
        predictions.join(test_links, list(ENDPOINT_COLUMNS), "left_semi").count()
        for predictions in (
            suggestions,
            suggest_links(train_links, count, communities=1),
        )
    )
    return BacktestResult(suggestions, test_links.count(), model_hits, baseline_hits)


def _find_available_positions(
    excluded: DataFrame, count: int, hot: HotKeys
) -> DataFrame:
    """Return ``src, community, free``: each source's first ``count`` positions that are not in ``excluded``."""
    # Keep each source's self-loop row even if its position is null, so that no source is dropped.
    excluded_positions = excluded.filter("position IS NOT NULL OR src = dst").select(
        "src", "community", "position"
    )
    # The n-th available position is n plus the number of excluded positions preceded by at most n available ones.
    positions_sql = ", ".join(
        f"{n} + count_if(position - earlier <= {n})" for n in range(count)
    )
    numbered = number_rows_per_group(
        excluded_positions, "src", [F.asc_nulls_last("position")], "earlier", hot
    )
    return numbered.groupBy("src", "community").agg(
        F.expr(f"array({positions_sql}) AS free")
    )


def _explode_positions(available: DataFrame) -> DataFrame:
    return available.selectExpr(
        "src", "community", "posexplode(free) AS (index, position)"
    )


def _scores(community_links: DataFrame, communities: int) -> DataFrame:
    """Return ``dst, community, score`` for every destination in every community."""
    scores_sql = ", ".join(
        f"count_if(community = {n}) + {_CROSS_COMMUNITY_WEIGHT}D * count(*)"
        for n in range(communities)
    )
    scored = community_links.groupBy("dst").agg(
        F.expr(f"array({scores_sql}) AS scores")
    )
    return scored.selectExpr("dst", "posexplode(scores) AS (community, score)")


def _ranked_lists(scores: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank all destinations within each community, returning ``community, dst, score, position``."""
    stored_scores, row_count = materialize_and_count(workspace.store, scores)
    [hot_keys] = find_hot_keys(stored_scores, ["community"], rows=row_count)
    return workspace.store(
        number_rows_per_group(
            stored_scores, "community", [F.desc("score"), "dst"], "position", hot_keys
        )
    )
