"""Shared directory layout, sinks and execution helpers for streaming jobs.

A job stores everything under one folder: ``checkpoints/``, its ``table/`` and any ``quarantine/``.
Building the same job on the same folder resumes it, without losing or duplicating input.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linkloom.filesystem import HadoopPath
from linkloom.plans.buckets import LookupKeys
from linkloom.plans.workspace import Workspace
from linkloom.sources.line_files import read_lines
from linkloom.sources.versioned import StreamBatch, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that maintain a stored result, with a ``read`` function to load it."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as "1 minute", or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        with ExitStack() as on_failure:
            for writer in self.writers:
                queries.append(writer.trigger(**trigger).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under ``input_dir``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name, line_text`` rows from text files as they arrive under ``input_dir``."""
    return read_lines(_build_stream_reader(spark, files_per_batch), input_dir)


def append_to_parquet(rows: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Append a stream exactly once to the Parquet folder ``<folder>/<name>``."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")


def for_each_batch(
    rows: DataFrame, folder: str, write_batch: Callable[[DataFrame, StreamBatch], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its stream and batch IDs."""
    checkpoint_dir = f"{folder}/checkpoints/table"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            HadoopPath(rows.sparkSession, f"{checkpoint_dir}/metadata").read_text()
        )["id"]
        write_batch(batch_df, StreamBatch(uuid.UUID(stream_id).hex, batch_id))

    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )


def upsert_batch(table: VersionedTable, rows: DataFrame, batch: StreamBatch) -> None:
    """Upsert a micro-batch of a stateful stream, unless it was already committed before a restart."""
    if not table.upsert(rows, batch):
        # Spark commits a batch's state only after all of its rows have been consumed.
        rows.write.format("noop").mode("append").save()


def build_upsert_job(
    updates_df: DataFrame,
    folder: str,
    key_columns: Sequence[str],
    *extra_writers: DataStreamWriter,
) -> StreamJob:
    """Build a job that syncs a table with a streaming aggregation by upserting each batch's changed rows."""
    table = VersionedTable(
        updates_df.sparkSession,
        f"{folder}/table",
        updates_df.schema.toDDL(),
        key_columns,
    )
    writer = for_each_batch(updates_df, folder, partial(upsert_batch, table))
    return StreamJob([writer, *extra_writers], table.read)


def build_incremental_aggregate_writer(
    rows: DataFrame,
    folder: str,
    table: VersionedTable,
    aggregate: Callable[[DataFrame, Workspace], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain per-key aggregates directly in ``table``, for aggregations that need batch operators.

    ``aggregate`` reduces a batch to one row per key. ``combine`` merges those with the stored rows
    for the same keys. Only the buckets containing those keys are read.
    """

    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if table.holds(batch):
            return
        with Workspace(batch_df.sparkSession) as workspace:
            updates = LookupKeys.of(
                aggregate(batch_df, workspace), table.key, workspace.store
            )
            table.upsert(
                combine(
                    updates.rows.union(
                        table.read(updates).select(*updates.rows.columns)
                    )
                ),
                batch,
            )

    return for_each_batch(rows, folder, merge_batch)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
