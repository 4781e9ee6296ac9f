"""Queries that replay a table through a streaming job in batches, restarting the job after each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.workspace import scratch_path
from linkloom.queries.common import (
    CHANGED_EDGES,
    DEGREE_THRESHOLD,
    DEGREES,
    EDGES,
    FILE_EDGES,
    FINITE_SCORES,
    ITERATIONS,
    LATEST_CHANGES,
    VALID_CHANGES,
    ranking_ctes,
    read_edges,
)
from linkloom.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA, read_table
from linkloom.streaming import changes, edges
from linkloom.streaming.replay import JobBuilder, replay_lines, replay_table

_OCCURRENCES = "occurrences AS (SELECT unnest([src, dst]) AS id, seen_at FROM edges)"


def _replay_edges(
    spark: SparkSession, data_dir: str, build_job: JobBuilder
) -> DataFrame:
    return replay_table(
        read_edges(spark, data_dir),
        EDGE_SCHEMA,
        build_job,
        scratch_path(spark, "stream"),
    )


def _replay_changes(
    spark: SparkSession, data_dir: str, build_job: JobBuilder
) -> DataFrame:
    change_feed = read_table(spark, data_dir, "edge_changes")
    return replay_table(
        change_feed, CHANGE_SCHEMA, build_job, scratch_path(spark, "stream")
    )


FILE_EDGE_COUNTS_SQL = f"""
WITH {FILE_EDGES} SELECT src, dst, count(*) AS edge_count FROM edges GROUP BY ALL"""


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming edge-list files to a table exactly once, then count the edges per ``(src, dst)``."""
    lines = read_table(spark, data_dir, "edge_lines")
    ingested_edges = replay_lines(
        lines, edges.edge_file_ingest, scratch_path(spark, "stream")
    )
    return ingested_edges.groupBy("src", "dst").agg(F.count("*").alias("edge_count"))


DATED_DEGREES_SQL = f"""
WITH {EDGES}, {DEGREES}, {_OCCURRENCES}
SELECT id, in_degree, out_degree, max(seen_at) AS last_seen_at
FROM degrees JOIN occurrences USING (id) GROUP BY ALL"""


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update vertex degrees, the initial ranking scores, as edges arrive."""
    return _replay_edges(spark, data_dir, edges.running_degrees)


DAILY_CHANGE_COUNTS_SQL = f"""
WITH {VALID_CHANGES}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, dst,
    count(*) FILTER (is_live) AS upsert_count, count(*) FILTER (NOT is_live) AS delete_count,
    count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 3600000000) AS late_count
FROM changes GROUP BY ALL"""


def stream_daily_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link upserts and deletes per destination and day, handling duplicate and late events."""
    return _replay_changes(spark, data_dir, changes.daily_link_changes)


LINK_STATES_SQL = f"""
WITH {LATEST_CHANGES}
SELECT src, dst, is_live, if(is_live, attr, NULL) AS attr, change_id, changed_at FROM latest"""


def stream_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each link in the out-of-order change feed."""
    return _replay_changes(spark, data_dir, changes.link_states)


THRESHOLD_CROSSINGS_SQL = f"""
WITH {EDGES}, {_OCCURRENCES}
SELECT id, count(*) AS degree, list(seen_at ORDER BY seen_at)[{DEGREE_THRESHOLD}] AS reached_at
FROM occurrences WHERE seen_at IS NOT NULL GROUP BY id HAVING count(*) >= {DEGREE_THRESHOLD}"""


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that have reached the pruning threshold and when they reached it."""
    return _replay_edges(
        spark, data_dir, partial(edges.threshold_crossings, threshold=DEGREE_THRESHOLD)
    )


PROVISIONAL_AUTHORITIES_SQL = f"""
WITH {EDGES}, {FINITE_SCORES}
SELECT dst AS id, count(*) AS edge_count, count(*) - count(hub) AS unscored_count,
    coalesce(sum(hub), 0) AS authority
FROM edges LEFT JOIN scores ON src = id GROUP BY dst"""


def stream_authority_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional authority scores from the input hub scores, for use between full rankings."""
    scores = read_table(spark, data_dir, "start_scores")
    return _replay_edges(
        spark, data_dir, partial(edges.provisional_authorities, scores=scores)
    )


REFRESHED_SCORES_SQL = f"""
WITH RECURSIVE {CHANGED_EDGES}, {ranking_ctes("ranked", "changed")}
SELECT id, hub, authority FROM ranked"""


def stream_ranking_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the crawled graph and return the latest published ranking."""
    build_job = partial(
        changes.ranking_refresh,
        edges=read_edges(spark, data_dir),
        iterations=ITERATIONS,
    )
    return _replay_changes(spark, data_dir, build_job)
