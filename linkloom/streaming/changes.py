"""Streaming jobs over link upserts and deletes. Each job quarantines invalid changes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkloom.functions.dates import utc_date
from linkloom.graph import ENDPOINT_COLUMNS
from linkloom.operators.changes import (
    apply_changes,
    invalid_changes,
    latest_changes,
    valid_changes,
)
from linkloom.operators.hits import hits
from linkloom.plans.workspace import Workspace
from linkloom.sources.tables import SCORE_SCHEMA
from linkloom.sources.versioned import StreamBatch, VersionedTable
from linkloom.streaming.job import (
    StreamJob,
    append_to_parquet,
    for_each_batch,
    upsert_batch,
    build_upsert_job,
)
from linkloom.validation import require_integer


def daily_link_changes(changes: DataFrame, folder: str) -> StreamJob:
    """Maintain ``change_day, dst, upsert_count, delete_count, late_count``, deduplicated by change ID.

    A change is late if it was logged over an hour after its event time. Change IDs stay in state
    indefinitely, so duplicates are dropped and new changes are counted however late they arrive.
    """
    events = valid_changes(changes).select(
        "change_id",
        utc_date("changed_at").alias("change_day"),
        "dst",
        "is_live",
        F.expr("logged_at > changed_at + INTERVAL 1 HOUR AS is_late"),
    )
    deduplicated = _deduplicate_within_batches(events).dropDuplicates(["change_id"])
    counts = deduplicated.groupBy("change_day", "dst").agg(
        F.expr("count_if(is_live) AS upsert_count"),
        F.expr("count_if(NOT is_live) AS delete_count"),
        F.expr("count_if(is_late) AS late_count"),
    )
    return build_upsert_job(
        counts,
        folder,
        ["change_day", "dst"],
        _quarantine_invalid_changes(changes, folder),
    )


def link_states(changes: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest change per link. Deletes are kept as tombstones so older upserts cannot undo them."""
    return build_upsert_job(
        latest_changes(changes),
        folder,
        ENDPOINT_COLUMNS,
        _quarantine_invalid_changes(changes, folder),
    )


def ranking_refresh(
    changes: DataFrame, folder: str, edges: DataFrame, iterations: int = 10
) -> StreamJob:
    """After each micro-batch, apply all changes so far to ``edges`` and publish a full ``hits`` ranking.

    Until the first batch is published, reads compute the ranking from the original ``edges``.
    """
    require_integer("iterations", iterations)
    spark = changes.sparkSession
    latest = latest_changes(changes)
    link_table = VersionedTable(
        spark, f"{folder}/links", latest.schema.toDDL(), ENDPOINT_COLUMNS
    )
    score_table = VersionedTable(spark, f"{folder}/table", SCORE_SCHEMA)

    def refresh_scores(batch_df: DataFrame, batch: StreamBatch) -> None:
        upsert_batch(link_table, batch_df, batch)
        if not score_table.holds(batch):
            with Workspace(spark) as workspace:
                score_table.publish(
                    hits(
                        apply_changes(edges, workspace.store(link_table.read())),
                        iterations,
                    ),
                    batch,
                )

    return StreamJob(
        [
            _quarantine_invalid_changes(changes, folder),
            for_each_batch(latest, folder, refresh_scores),
        ],
        lambda: (
            hits(edges, iterations)
            if score_table.version() is None
            else score_table.read()
        ),
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, since streaming ``dropDuplicates`` shuffles every row."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _quarantine_invalid_changes(changes: DataFrame, folder: str) -> DataStreamWriter:
    return append_to_parquet(invalid_changes(changes), folder, "quarantine")
