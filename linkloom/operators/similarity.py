"""Cosine similarity between destinations, based on the sources that link to them.

All functions work on distinct edges and are exact. Destinations with identical source sets form an
equivalence class, which is compared only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import sql_double
from linkloom.graph import ENDPOINT_COLUMNS, distinct_vertex_ids, distinct_edges
from linkloom.plans.ordering import number_rows_per_group
from linkloom.plans.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    split_by_bloom_filter,
    tiled_join,
    bloom_anti_join,
)
from linkloom.plans.workspace import Workspace, materialize_and_count, store
from linkloom.validation import require_fraction

# Loosens the candidate filters just enough that floating-point error cannot drop a valid pair.
_ROUNDING_SAFETY_FACTOR = 1 - 1e-9
# Two classes match on a source only if this fraction of the required overlap remains in both source lists.
_REMAINING_FRACTION = 0.8


def similar_destinations(edges: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``id_a, id_b, cosine`` for all pairs whose source sets have a cosine of at least ``threshold``.

    Classes are expanded into member pairs only in the last stage, so those pairs are never
    materialized or shuffled.
    """
    require_fraction("threshold", threshold)
    with Workspace(edges.sparkSession) as workspace:
        pairs, row_count = materialize_and_count(workspace.store, distinct_edges(edges))
        members = store(source_classes(pairs, workspace))
        class_pairs = store(
            similar_classes(pairs, row_count, members, threshold, workspace)
        )
    self_pairs = (
        members.filter("dst != class")
        .select("class")
        .distinct()
        .selectExpr("class", "class", "1D")
    )
    expanded = class_pairs.union(self_pairs).toDF("src_class", "dst_class", "cosine")
    for endpoint in ENDPOINT_COLUMNS:
        expanded = tiled_join(
            expanded, members.toDF(endpoint, f"{endpoint}_class"), [f"{endpoint}_class"]
        )
    return expanded.filter("src_class != dst_class OR src < dst").selectExpr(
        "least(src, dst) AS id_a", "greatest(src, dst) AS id_b", "cosine"
    )


def source_classes(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``dst, class``, where ``class`` is the smallest ``dst`` with the same 128-bit source-set fingerprint."""
    hash_cols = ["high", "low"]
    hash_aggs = (
        F.expr(f"bit_xor(xxhash64('{name}', src)) AS {name}") for name in hash_cols
    )
    fingerprints, row_count = materialize_and_count(
        workspace.store, pairs.groupBy("dst").agg(*hash_aggs)
    )
    representatives = fingerprints.groupBy(*hash_cols).agg(F.expr("min(dst) AS class"))
    [hot_keys] = find_hot_keys(fingerprints, hash_cols, rows=row_count)
    return salted_join(fingerprints, representatives, hash_cols, hot=hot_keys).select(
        "dst", "class"
    )


def similar_classes(
    pairs: DataFrame,
    rows: int,
    members: DataFrame,
    threshold: float,
    workspace: Workspace,
    min_shared: int = 1,
) -> DataFrame:
    """Return ``src, dst, cosine`` for class pairs that reach ``threshold`` and share at least ``min_shared`` sources.

    ``pairs`` holds the materialized distinct edges, ``rows`` is their count, and ``members`` is their
    :func:`source_classes`. This is a prefix-filtered similarity join (Xiao et al., 2008). Each class's
    sources are sorted by ascending out-degree, and two classes match on a source only if enough sources
    remain in both lists. High-degree sources come last, so they generate few false candidates. The
    prefixes are longer than a single match requires (Wang et al., 2012), so similar classes match several
    times, and large classes that share a source by chance are pruned before verification.
    """
    hot_src, hot_dst = find_hot_keys(pairs, ["src"], ["dst"], rows=rows)
    pairs = workspace.store(
        bloom_anti_join(pairs, members.filter("dst != class").select("dst"), hot_dst)
    )
    min_cosine, prefix_bound = (
        sql_double(threshold * _ROUNDING_SAFETY_FACTOR * factor)
        for factor in (1, _REMAINING_FRACTION)
    )
    prefixes = workspace.store(
        _with_source_positions(pairs, hot_src, hot_dst, workspace)
        .selectExpr("src AS via", "dst", "size", "bits", "size - position AS rest")
        .filter(f"rest >= greatest({prefix_bound} * {min_cosine} * size, {min_shared})")
    )
    smaller, larger = (
        prefixes.toDF("via", side, f"{side}_size", f"{side}_bits", f"{side}_rest")
        for side in ENDPOINT_COLUMNS
    )
    norm_product = "sqrt(double(src_size) * dst_size)"
    min_overlap, min_remaining = (
        f"greatest(ceil({bound} * {norm_product}), {min_shared})"
        for bound in (min_cosine, prefix_bound)
    )
    candidates = (
        tiled_join(
            smaller.filter(f"src_rest >= {prefix_bound} * src_size"), larger, ["via"]
        )
        .filter("src_size < dst_size OR src_size = dst_size AND src < dst")
        .filter(f"least(src_rest, dst_rest) >= {prefix_bound} * {norm_product}")
        .filter(
            f"(src_size + dst_size - bit_count(src_bits ^ dst_bits)) / 2 >= {min_cosine} * {norm_product}"
        )
        .groupBy("src", "dst", "src_size", "dst_size")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("max(least(src_rest, dst_rest)) AS at_most"),
        )
        .filter(
            f"at_most >= {min_overlap} AND meetings > {min_overlap} - {min_remaining}"
        )
        .drop("meetings", "at_most")
    )
    candidates = workspace.replace(prefixes, candidates)
    candidate_edges, _ = split_by_bloom_filter(
        pairs, workspace.store(distinct_vertex_ids(candidates).toDF("dst"))
    )
    return (
        count_shared_sources(candidates, workspace.replace(pairs, candidate_edges))
        .filter(F.col("shared") >= min_shared)
        .selectExpr(*ENDPOINT_COLUMNS, f"shared / {norm_product} AS cosine")
        .filter(F.col("cosine") >= threshold)
    )


def count_shared_sources(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``shared``, the number of sources that link to both destinations of a candidate pair.

    ``candidates`` holds destination pairs and their source counts, as ``src, dst, src_size,
    dst_size``; those with no shared source are dropped. ``pairs`` holds the distinct edges. Only the
    smaller source set is expanded, so a huge set adds no cost to the many small ones paired with it.
    """
    oriented = candidates.selectExpr(
        "*",
        "if(src_size <= dst_size, src, dst) AS small",
        "if(src_size <= dst_size, dst, src) AS large",
    )
    expanded = tiled_join(
        oriented, pairs.selectExpr("src AS via", "dst AS small"), ["small"]
    )
    # Both sides come directly from a shuffle, so adaptive query execution can split skewed partitions.
    matched = expanded.join(
        pairs.selectExpr("src AS via", "dst AS large"), ["via", "large"], "left_semi"
    )
    return matched.groupBy(*candidates.columns).agg(F.expr("count(*) AS shared"))


def _with_source_positions(
    pairs: DataFrame, hot_src: HotKeys, hot_dst: HotKeys, workspace: Workspace
) -> DataFrame:
    """Add each edge's ``position`` in its destination's source list, and the destination's ``size`` and ``bits``."""
    out_degrees = pairs.groupBy("src").agg(F.expr("count(*) AS width"))
    # Each source flips one of 64 bits, so the Hamming distance is a lower bound on the number of unshared sources.
    signatures = pairs.groupBy("dst").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_xor(shiftleft(1L, pmod(hash(src), 64))) AS bits"),
    )
    with_degree = salted_join(
        pairs,
        workspace.store(out_degrees) if hot_dst else out_degrees,
        ["src"],
        hot=hot_src,
    )
    is_hot = hot_dst.shard_count() > 1
    sort_cols = ["width", "src"]
    # For non-hot destinations, the signature join reuses the partitioning from the row numbering.
    numbered = number_rows_per_group(
        with_degree.filter(~is_hot), "dst", sort_cols, "position", HotKeys(("dst",), {})
    )
    numbered = numbered.join(signatures, "dst")
    if not hot_dst:
        return numbered
    hot_numbered = number_rows_per_group(
        workspace.store(with_degree.filter(is_hot)),
        "dst",
        sort_cols,
        "position",
        hot_dst,
    )
    return numbered.unionByName(
        hot_numbered.join(F.broadcast(signatures.filter(is_hot)), "dst")
    )
