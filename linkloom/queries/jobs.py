"""End-to-end batch jobs that read a crawl directory and write to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import Graph, drop_null_endpoints
from linkloom.jobs import crawl, maintenance, ranking
from linkloom.jobs.resumable import run_resumable_ranking
from linkloom.operators.hits import hits, hits_graph
from linkloom.operators.structure import triplets
from linkloom.operators.vectors import SCORE_KINDS
from linkloom.plans.workspace import scratch_path
from linkloom.queries.common import (
    ALL_VERTICES,
    CHANGED_EDGES,
    DEGREE_THRESHOLD,
    DEGREES,
    EDGES,
    FILE_EDGES,
    FINITE_SCORES,
    ITERATIONS,
    pagerank_ctes,
    pruned_ctes,
    ranking_ctes,
    read_edges,
    sigma_ctes,
    normalized_scores_ctes,
    update_ctes,
)
from linkloom.queries.files import STORED_SCORES, unpack_edge_files
from linkloom.sources.score_files import latest_score_pairs, read_score_pairs
from linkloom.sources.tables import EDGE_SCHEMA, SCORE_SCHEMA, read_table
from linkloom.sources.versioned import VersionedTable

# Scores more than this many orders of magnitude below their column's maximum are reported as null.
_MAX_ORDERS_OF_MAGNITUDE = 100

_IN_DEGREES = "SELECT 0, id, in_degree FROM degrees"
_PRUNED_SIGMA = (
    f"{pruned_ctes('pruned', DEGREE_THRESHOLD)}, {sigma_ctes('top', 'pruned')}"
)
_INVERSE_SIGMA = "(SELECT 1 / sigma FROM top)"


CROSSED_SPECTRAL_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES}, {_PRUNED_SIGMA},
{update_ctes("steps", "edges", "SELECT 0, id, out_degree FROM degrees", 20, _INVERSE_SIGMA)},
completed AS (
    SELECT * FROM steps
    UNION ALL SELECT 19, 0, id, in_degree FROM degrees WHERE out_degree = 0
    UNION ALL SELECT 20, 0, id, out_degree FROM degrees WHERE in_degree = 0),
{normalized_scores_ctes("ranked", "completed", 19, 20)}
SELECT id, hub, authority FROM ranked"""


def spectral_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS on the edge files from swapped in/out-degrees, scaled by the pruned graph's singular value."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    scores = ranking.spectral_job(
        spark, source, DEGREE_THRESHOLD, ITERATIONS, output, crossed_start=True
    )
    return scores.drop("sigma")


SPECTRAL_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES}, {_PRUNED_SIGMA}, {ranking_ctes("ranked")}
SELECT id, hub, authority, (SELECT sigma FROM top) AS sigma FROM ranked"""


def spectral_consistent_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard HITS scores for the edge files, along with the pruned graph's singular value."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    return ranking.spectral_job(spark, source, DEGREE_THRESHOLD, ITERATIONS, output)


RAW_SPECTRAL_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES}, {sigma_ctes("top")},
{update_ctes("steps", "edges", _IN_DEGREES, 20, _INVERSE_SIGMA)}
SELECT id, coalesce(max(score) FILTER (step = 19), 0) AS hub,
    coalesce(max(score) FILTER (step = 20), 0) AS authority
FROM steps GROUP BY id"""


def spectral_raw_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS on the edge files, scaling only by the full graph's singular value to keep scores in range."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    return ranking.spectral_raw_job(spark, source, 0, ITERATIONS, output)


_CLASSIC_ITERATIONS = ", ".join(f"""hubs{n + 1} AS MATERIALIZED (
    SELECT src AS id, sum(score) / (SELECT sqrt(sum(score * score)) FROM hubs{n}) AS score
    FROM edges JOIN authorities{n} ON dst = id GROUP BY src),
authorities{n + 1} AS MATERIALIZED (
    SELECT dst AS id, sum(score) / (SELECT sqrt(sum(score * score)) FROM authorities{n}) AS score
    FROM edges JOIN hubs{n + 1} ON src = id GROUP BY dst)""" for n in range(ITERATIONS))

CLASSIC_SCORES_SQL = f"""
WITH {FILE_EDGES}, {DEGREES},
hubs0 AS (SELECT id, out_degree::DOUBLE AS score FROM degrees),
authorities0 AS (SELECT id, in_degree::DOUBLE AS score FROM degrees),
{_CLASSIC_ITERATIONS}
SELECT id, coalesce(h.score, 0) AS hub, coalesce(a.score, 0) AS authority
FROM degrees LEFT JOIN hubs10 AS h USING (id) LEFT JOIN authorities10 AS a USING (id)"""


def classic_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS on the edge files, dividing by a global norm in every update, as a baseline."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    return ranking.classic_job(spark, source, ITERATIONS, output)


UNIFORM_START_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES},
{update_ctes("steps", "edges", _IN_DEGREES, 59, "(SELECT 1 / sqrt(count(*)) FROM degrees)")},
{normalized_scores_ctes("ranked", "steps", 59, 58)}
SELECT id, hub, authority FROM ranked"""


def sqrt_n_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS on the edge files from uniform initial scores, writing hubs and authorities separately."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    return ranking.sqrt_n_job(spark, source, f"{output}/hubs", f"{output}/authorities")


PAGERANK_AND_LOG_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES}, {sigma_ctes("top")},
{pagerank_ctes("ranks", "SELECT 0, id, 0.15 FROM degrees", "delta > 0.0001")},
{update_ctes("steps", "edges", _IN_DEGREES, 99, _INVERSE_SIGMA)},
logs AS (
    SELECT step, id, log10(score) - (step + 2) * (SELECT log10(nullif(sigma, 0)) FROM top) AS log
    FROM steps WHERE step >= 98 AND score > 0
    QUALIFY score >= 1e-100 * max(score) OVER (PARTITION BY step))
SELECT id, pagerank, max(log) FILTER (step = 99) AS log10_hub,
    max(log) FILTER (step = 98) AS log10_authority
FROM ranks LEFT JOIN logs USING (id) GROUP BY ALL"""


def pagerank_gramian_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PageRank and the log10 of the eigenvalue-scaled HITS scores for the edge files."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "listings")
    scores = ranking.pagerank_gramian_job(spark, source, output)
    log_cols = [f"log10_{kind}" for kind in SCORE_KINDS]
    thresholds = scores.agg(
        *(F.max(name) - _MAX_ORDERS_OF_MAGNITUDE for name in log_cols)
    ).first()
    return scores.withColumns(
        {
            name: F.when(F.col(name) >= threshold, F.col(name))
            for name, threshold in zip(log_cols, thresholds)
        }
    )


GRAPH_LOG_SCORES_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {ALL_VERTICES}, {sigma_ctes("top")},
{update_ctes("steps", "edges", _IN_DEGREES, 19)},
logs AS (
    SELECT step, id, log10(score) - 2 * (step + 1) * (SELECT log10(nullif(sigma, 0)) FROM top) AS log
    FROM steps WHERE step >= 18)
SELECT id, coalesce(max(log) FILTER (step = 19), 0) AS log10_hub,
    coalesce(max(log) FILTER (step = 18), 0) AS log10_authority
FROM vertices LEFT JOIN logs USING (id) GROUP BY id"""


def scored_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 hub and authority scores that ``hits_graph`` assigns to each vertex."""
    graph = Graph.from_edges(
        read_edges(spark, data_dir), read_table(spark, data_dir, "graph_vertices")
    )
    return hits_graph(graph, ITERATIONS).vertices.select(
        "id", "log10_hub", "log10_authority"
    )


STANDARD_HITS_SCORES_SQL = f"""
WITH RECURSIVE {EDGES}, {ranking_ctes("ranked")} SELECT id, hub, authority FROM ranked"""


def resumable_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in two runs: stop after the fourth iteration, then resume from the saved state."""
    folder = scratch_path(spark, "resumable")
    job_args = (
        read_edges(spark, data_dir),
        f"{folder}/state",
        f"{folder}/scores",
        ITERATIONS,
    )
    run_resumable_ranking(*job_args, stop_after=4)
    run_resumable_ranking(*job_args)
    return read_score_pairs(spark, f"{folder}/scores")


_STORED_AUTHORITIES = (
    "SELECT 0, id, coalesce(authority, 0) FROM degrees LEFT JOIN stored USING (id)"
)

WARM_START_SCORES_SQL = f"""
WITH RECURSIVE {FILE_EDGES}, {DEGREES}, {STORED_SCORES},
{update_ctes("steps", "edges", _STORED_AUTHORITIES, 6)}, {normalized_scores_ctes("ranked", "steps", 5, 6)}
SELECT id, hub, authority FROM ranked"""


def warm_start_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three HITS iterations on the edge files, warm-started from the archived score files."""
    source = unpack_edge_files(spark, data_dir)
    output = scratch_path(spark, "scores")
    lines = read_table(spark, data_dir, "score_lines")
    previous_scores = latest_score_pairs(lines, scratch_path(spark, "quarantine"))
    return ranking.warm_start_job(spark, source, previous_scores, output)


MERGED_SCORES_SQL = f"""
WITH RECURSIVE {EDGES}, {FINITE_SCORES}, {ranking_ctes("ranked")}
SELECT id, hub, authority, if(id IN (SELECT id FROM scores), 'updated', 'inserted') AS outcome
FROM ranked
UNION ALL SELECT id, hub, authority, 'kept' FROM scores ANTI JOIN ranked USING (id)"""


def score_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new HITS scores into a table initialized with the input scores."""
    table = VersionedTable(
        spark, scratch_path(spark, "score-table"), SCORE_SCHEMA, ["id"]
    )
    initial_scores = read_table(spark, data_dir, "start_scores")
    table.publish(
        initial_scores.withColumns({kind: finite_or_null(kind) for kind in SCORE_KINDS})
    )
    return maintenance.merge_scores(
        table, hits(read_edges(spark, data_dir), ITERATIONS)
    )


MERGED_EDGES_SQL = f"WITH {CHANGED_EDGES} SELECT * FROM changed"


def edge_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a table initialized with the crawled edges."""
    folder = scratch_path(spark, "edge-table")
    table = VersionedTable(spark, f"{folder}/table", EDGE_SCHEMA)
    table.publish(drop_null_endpoints(read_edges(spark, data_dir)))
    changes = read_table(spark, data_dir, "edge_changes")
    return maintenance.merge_edge_changes(table, changes, f"{folder}/quarantine")


def crawl_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fetched pages to edge files and a URL dictionary, then count the edges per URL pair."""
    folder = scratch_path(spark, "crawl-graph")
    crawl.write_crawl_graph(read_table(spark, data_dir, "pages"), folder)
    graph = crawl.read_crawl_graph(spark, folder)
    counts = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("edge_count"))
    return triplets(Graph(graph.vertices, counts)).select(
        "src_url", "dst_url", *counts.columns
    )


REDIRECTED_EDGES_SQL = f"""
WITH RECURSIVE {EDGES},
pointers AS MATERIALIZED (
    SELECT src AS id, first(dst ORDER BY seen_at DESC NULLS LAST, dst) AS next
    FROM edges WHERE src IN (SELECT id FROM graph_vertices WHERE kind = 'redirect') GROUP BY src),
chains(id, target, hops) AS (
    SELECT id, next, 1::BIGINT FROM pointers WHERE next NOT IN (SELECT id FROM pointers)
    UNION ALL SELECT pointers.id, target, hops + 1 FROM pointers JOIN chains ON next = chains.id)
SELECT src, coalesce(target, edges.dst) AS dst, edges.dst AS original_dst, coalesce(hops, 0) AS hop_count,
    attr, seen_at
FROM edges LEFT JOIN chains ON edges.dst = id
WHERE src NOT IN (SELECT id FROM pointers) AND (hops > 0 OR edges.dst NOT IN (SELECT id FROM pointers))"""


def redirect_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled edges with links to catalogued redirects resolved to their final targets."""
    redirects = read_table(spark, data_dir, "graph_vertices").filter(
        "kind = 'redirect'"
    )
    return crawl.resolve_redirects(
        read_edges(spark, data_dir), redirects, scratch_path(spark, "redirected")
    )
