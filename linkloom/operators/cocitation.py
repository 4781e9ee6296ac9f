"""Compute each destination's exact top-k co-cited partners without materializing all co-cited pairs.

Pairs from narrow (low out-degree) sources are enumerated directly. For wide sources, destinations with
the same set of wide sources form an equivalence class, and each class searches for its top-k in rounds.
Each round adds several times as many candidate classes as all earlier rounds combined, and two filters
prune those that cannot beat a class's current k-th result:

- Prefix filter: scan the class's sources, rarest first, and stop when too few remain to reach that rank.
- Bitmap filter: a bit sketch of both classes' sources bounds their overlap inside the join, before the
  pairs are shuffled. The bound is exact when there are no more wide sources than bits in the sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numeric import hashed_uniform
from linkloom.graph import ENDPOINT_COLUMNS, distinct_edges
from linkloom.operators.similarity import count_shared_sources, source_classes
from linkloom.plans.frames import summary_table
from linkloom.plans.ordering import number_rows, number_rows_per_group, top_per_group
from linkloom.plans.skew import HotKeys, find_hot_keys, salted_join, tiled_join
from linkloom.plans.workspace import Workspace, materialize_and_count, store
from linkloom.validation import require_integer

WIDE_SOURCE_LINKS = 1_000

_MOST_SKETCH_WORDS = 16
_GROWTH_PER_ROUND = 16


def top_cocited(
    edges: DataFrame, count: int = 5, wide: int = WIDE_SOURCE_LINKS
) -> DataFrame:
    """Return each destination's top ``count`` co-cited partners as ``id, place, other_id, shared_sources``.

    Ties go to the smaller id. Sources with more than ``wide`` links are treated as wide; this threshold
    affects only the query plan, not the result.
    """
    require_integer("count", count, minimum=1)
    with Workspace(edges.sparkSession) as workspace:
        pairs, edge_count = materialize_and_count(
            workspace.store, distinct_edges(edges)
        )
        out_degrees = pairs.groupBy("src").count()
        wide_sources, wide_count = materialize_and_count(
            workspace.store, out_degrees.filter(F.col("count") > wide)
        )
        if wide_count:
            hot_src, hot_dst = find_hot_keys(pairs, ["src"], ["dst"], rows=edge_count)
            ranked_sources = number_rows(wide_sources, ["count", "src"], "number")
            wide_edges = salted_join(
                pairs, ranked_sources, ["src"], hot=hot_src
            ).selectExpr("number AS src", "dst")
            index = _WideSourceLinks(
                workspace.store(wide_edges), wide_count, hot_dst, workspace
            )
            narrow_edges = salted_join(
                pairs, wide_sources, ["src"], "left_anti", hot_src
            )
            combined = index.add_to_cocitations(narrow_edges, count).unionByName(
                index.partners(count)
            )
            candidates = combined.groupBy(*ENDPOINT_COLUMNS).agg(
                F.expr("max(shared) AS shared")
            )
        else:
            pair_counts = _count_cocitations(
                _cocitation_pairs(workspace.store(_with_leading_flag(pairs, count))),
                ENDPOINT_COLUMNS,
            )
            candidates = _prune_candidates(
                pair_counts.withColumnRenamed("direct", "shared")
            )
        top_k = _best(candidates, count)
        return store(
            top_k.selectExpr(
                "src AS id", "place", "dst AS other_id", "shared AS shared_sources"
            )
        )


def _best(candidates: DataFrame, count: int) -> DataFrame:
    return top_per_group(candidates, ["src"], [F.desc("shared"), "dst"], count)


def _as_join_side(pairs: DataFrame, side: str) -> DataFrame:
    """Rename columns for a self-join: ``src`` to ``via``, ``dst`` to ``side``, and prefix the rest with ``side``."""
    column_mapping = {name: f"{side}_{name}" for name in pairs.columns} | {
        "src": "via",
        "dst": side,
    }
    return pairs.toDF(*column_mapping.values())


def _cocitation_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per source and pair of its destinations, with ``src < dst``."""
    return tiled_join(
        *(_as_join_side(pairs, side) for side in ENDPOINT_COLUMNS), ["via"]
    ).filter("src < dst")


def _with_leading_flag(narrow_edges: DataFrame, count: int) -> DataFrame:
    """Add a ``leads`` flag marking the ``count + 1`` smallest destination ids of each narrow source."""
    return narrow_edges.withColumn(
        "leads",
        F.row_number().over(Window.partitionBy("src").orderBy("dst")) <= count + 1,
    )


def _count_cocitations(cocitations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each pair's shared sources as ``direct`` and flag endpoints with ``leads`` set for any of them."""
    flag_aggs = (
        F.expr(f"any({side}_leads) AS {side}_leads") for side in ENDPOINT_COLUMNS
    )
    return cocitations.groupBy(*map(F.expr, key)).agg(
        F.expr("count(*) AS direct"), *flag_aggs
    )


def _prune_candidates(pair_counts: DataFrame) -> DataFrame:
    """Return ``src, dst, shared`` in both directions, dropping partners that cannot reach the top-k.

    Most pairs share only one source. Such a partner can be dropped unless its ``leads`` flag is set,
    because enough smaller ids share at least as many sources.
    """
    symmetric_pairs = pair_counts.filter(
        "shared > 1 OR src_leads OR dst_leads"
    ).selectExpr(
        "stack(2, src, dst, dst_leads, dst, src, src_leads) AS (src, dst, leads)",
        "shared",
    )
    return symmetric_pairs.filter("shared > 1 OR leads").drop("leads")


@dataclass
class _WideSourceLinks:
    """Materialized edges of the wide sources, with sources numbered by ascending out-degree."""

    pairs: DataFrame
    source_count: int
    hot_dst: HotKeys
    workspace: Workspace

    def __post_init__(self) -> None:
        words = range(min(math.ceil(self.source_count / 64), _MOST_SKETCH_WORDS))
        bitmap_aggs = (
            F.expr(
                f"bit_or(if(src DIV 64 % {len(words)} = {n}, shiftleft(1L, int(src % 64)), 0L)) AS bits{n}"
            )
            for n in words
        )
        # Sources that collide with a set bit are lost from the sketch, so the bound assumes all are shared.
        collisions = F.expr("size" + "".join(f" - bit_count(bits{n})" for n in words))
        sketches = (
            self.pairs.groupBy("dst")
            .agg(F.expr("count(*) AS size"), *bitmap_aggs)
            .withColumn("hidden", collisions)
        )
        self._sketches = self.workspace.store(sketches)
        overlap_sql = "".join(f" + bit_count(src_bits{n} & dst_bits{n})" for n in words)
        self._bounded = [
            *ENDPOINT_COLUMNS,
            "src_size",
            "dst_size",
            f"least(src_hidden, dst_hidden){overlap_sql} AS at_most",
        ]

    def add_to_cocitations(self, narrow_edges: DataFrame, count: int) -> DataFrame:
        """Return ``src, dst, shared`` for the top partners co-cited by a narrow source, counting all sources."""
        sketched_edges = salted_join(
            _with_leading_flag(narrow_edges, count),
            self._sketches,
            ["dst"],
            "left",
            self.hot_dst,
        )
        pair_counts = _count_cocitations(
            _cocitation_pairs(self.workspace.store(sketched_edges)), self._bounded
        )
        totals = self._with_overlaps(pair_counts).withColumn(
            "shared", F.expr("direct + shared")
        )
        return _best(_prune_candidates(totals), count).drop("place")

    def partners(self, count: int) -> DataFrame:
        """Return ``src, dst, shared`` for a superset of the top partners, counting only wide sources."""
        members = self.workspace.store(source_classes(self.pairs, self.workspace))
        # Keep one extra candidate, since a destination may appear in its own class's top results.
        top_classes = self._best_classes(
            members.filter("dst = class").select("dst"), count + 1
        )
        top_members = top_per_group(members, ["class"], ["dst"], count + 1).drop(
            "place"
        )
        class_candidates = _best(
            salted_join(
                top_classes.withColumnRenamed("dst", "class"), top_members, ["class"]
            ),
            count + 1,
        )
        candidates = salted_join(members.toDF("id", "src"), class_candidates, ["src"])
        return candidates.filter("id != dst").selectExpr("id AS src", "dst", "shared")

    def _best_classes(self, classes: DataFrame, count: int) -> DataFrame:
        """Return ``src, dst, shared, place`` for each class's top ``count`` classes, including self-matches."""
        numbered = number_rows(classes, ["dst"], "number")
        # Schedule small ids early because they win ties, plus a random sample in case ids run from worst to best.
        priority = F.least("number", hashed_uniform(0, "dst") * numbered.count())
        classes = numbered.select(
            "dst", F.floor(F.log(float(_GROWTH_PER_ROUND), priority + 1)).alias("round")
        )
        postings = salted_join(
            self.pairs, classes.join(self._sketches, "dst"), ["dst"], hot=self.hot_dst
        )
        postings = self.workspace.store(
            number_rows_per_group(postings, "dst", ["src"], "position", self.hot_dst)
        )
        top_k = summary_table(
            classes.sparkSession, [], "src bigint, dst bigint, shared bigint, place int"
        )
        for round_number, min_id in sorted(
            classes.groupBy("round").min("dst").collect()
        ):
            thresholds = top_k.filter(F.col("place") == count).selectExpr(
                "src AS dst", "shared AS bar", "dst AS holder"
            )
            probes = salted_join(
                postings, thresholds, ["dst"], "left", self.hot_dst
            ).filter(f"bar IS NULL OR size - position + int({min_id}L < holder) > bar")
            round_postings = postings.filter(F.col("round") == round_number)
            upper_bound_sql = (
                "least(at_most, src_size - src_position, dst_size - dst_position)"
            )
            candidates = (
                tiled_join(
                    _as_join_side(probes, "src"),
                    _as_join_side(round_postings, "dst"),
                    ["via"],
                )
                .selectExpr(
                    *self._bounded,
                    "src_position",
                    "dst_position",
                    "src_bar",
                    "src_holder",
                )
                .filter(
                    f"src_bar IS NULL OR {upper_bound_sql} + int(dst < src_holder) > src_bar"
                )
                .select(*ENDPOINT_COLUMNS, "src_size", "dst_size", "at_most")
                .distinct()
            )
            combined = (
                self._with_overlaps(candidates)
                .select(*ENDPOINT_COLUMNS, "shared")
                .unionByName(top_k.drop("place"))
            )
            top_k = self.workspace.replace(top_k, _best(combined, count))
        return top_k

    def _with_overlaps(self, bounded_pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the exact count of shared wide sources, to distinct pairs with upper bound ``at_most``."""
        if self.source_count <= 64 * _MOST_SKETCH_WORDS:
            return bounded_pairs.withColumn("shared", F.expr("coalesce(at_most, 0)"))
        overlaps = count_shared_sources(
            bounded_pairs.filter("at_most > 0"), self.pairs
        ).select(*ENDPOINT_COLUMNS, "shared")
        return bounded_pairs.join(overlaps, list(ENDPOINT_COLUMNS), "left").fillna(
            0, ["shared"]
        )
