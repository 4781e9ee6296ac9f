"""Streaming jobs over newly discovered edges.

Results include every edge, however late it arrives, so no job uses a watermark. State is one small
row per vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null
from linkloom.graph import ENDPOINT_COLUMNS, Graph, drop_null_endpoints
from linkloom.operators.degrees import explode_endpoints
from linkloom.operators.structure import triplets
from linkloom.plans.buckets import LookupKeys
from linkloom.plans.ordering import top_per_group
from linkloom.plans.workspace import Workspace
from linkloom.sources.edge_files import FILE_EDGE_SCHEMA, split_edge_lines
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.job import (
    StreamJob,
    append_to_parquet,
    build_incremental_aggregate_writer,
    build_upsert_job,
)
from linkloom.validation import require_columns, require_integer


def edge_file_ingest(lines: DataFrame, folder: str) -> StreamJob:
    """Parse a stream of edge-list lines, append the edges to a table and quarantine invalid lines."""
    edges, invalid_lines = split_edge_lines(lines)
    return StreamJob(
        [
            append_to_parquet(edges, folder, "table"),
            append_to_parquet(invalid_lines, folder, "quarantine"),
        ],
        lambda: lines.sparkSession.read.schema(FILE_EDGE_SCHEMA).parquet(
            f"{folder}/table"
        ),
    )


def running_degrees(edges: DataFrame, folder: str) -> StreamJob:
    """Maintain ``id, in_degree, out_degree, last_seen_at`` for every endpoint."""
    totals = (
        explode_endpoints(edges, "seen_at")
        .groupBy("id")
        .agg(
            F.expr("count_if(incoming) AS in_degree"),
            F.expr("count_if(NOT incoming) AS out_degree"),
            F.expr("max(seen_at) AS last_seen_at"),
        )
    )
    return build_upsert_job(totals, folder, ["id"])


def threshold_crossings(edges: DataFrame, folder: str, threshold: int) -> StreamJob:
    """Maintain ``id, degree, reached_at`` for vertices whose degree over timestamped edges reaches ``threshold``.

    A late edge can move ``reached_at`` earlier, so the earliest ``threshold`` timestamps are stored per vertex.
    """
    require_integer("threshold", threshold, minimum=1)
    schema = "id bigint, degree bigint, earliest array<timestamp>, reached_at timestamp"
    table = VersionedTable(edges.sparkSession, f"{folder}/table", schema, ["id"])

    def aggregate_batch(batch_df: DataFrame, _: Workspace) -> DataFrame:
        endpoints = (
            explode_endpoints(batch_df, "seen_at")
            .filter("seen_at IS NOT NULL")
            .drop("incoming")
        )
        earliest_rows = top_per_group(endpoints, ["id"], ["seen_at"], threshold)
        earliest_timestamps = earliest_rows.groupBy("id").agg(
            F.expr("collect_list(seen_at) AS earliest")
        )
        return (
            endpoints.groupBy("id")
            .agg(F.expr("count(*) AS degree"))
            .join(earliest_timestamps, "id")
        )

    def combine(partials: DataFrame) -> DataFrame:
        earliest_expr = f"slice(sort_array(flatten(collect_list(earliest))), 1, {threshold}) AS earliest"
        merged = partials.groupBy("id").agg(
            F.expr("sum(degree) AS degree"), F.expr(earliest_expr)
        )
        return merged.withColumn("reached_at", F.get("earliest", threshold - 1))

    return StreamJob(
        [
            build_incremental_aggregate_writer(
                edges, folder, table, aggregate_batch, combine
            )
        ],
        lambda: table.read().filter("reached_at IS NOT NULL").drop("earliest"),
    )


def provisional_authorities(
    edges: DataFrame, folder: str, scores: DataFrame
) -> StreamJob:
    """Maintain ``id, edge_count, unscored_count, authority`` from static ``hub`` scores.

    ``authority`` sums source hub scores over incoming edges; ``unscored_count`` counts edges with no finite score.
    The first batch copies the scores to ``<folder>/hubs``, where each batch looks up only its source IDs.
    """
    require_columns(scores, "scores", id="bigint", hub="double")
    schema = "id bigint, edge_count bigint, unscored_count bigint, authority double"
    table = VersionedTable(edges.sparkSession, f"{folder}/table", schema, ["id"])
    hub_table = VersionedTable(
        edges.sparkSession, f"{folder}/hubs", "id bigint, hub double", ["id"]
    )

    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )

    def aggregate_batch(batch_df: DataFrame, workspace: Workspace) -> DataFrame:
        hub_table.publish(scores.withColumn("hub", finite_or_null("hub")), once=0)
        links = LookupKeys.of(
            drop_null_endpoints(batch_df).select(*ENDPOINT_COLUMNS),
            ["src"],
            workspace.store,
        )
        return combine(
            triplets(
                Graph(hub_table.read(links.named("id")), links.rows),
                ["src"],
                links.count,
            ).selectExpr(
                "dst AS id",
                "1L AS edge_count",
                "bigint(src_hub IS NULL) AS unscored_count",
                "coalesce(src_hub, 0D) AS authority",
            )
        )

    return StreamJob(
        [
            build_incremental_aggregate_writer(
                edges, folder, table, aggregate_batch, combine
            )
        ],
        table.read,
    )
