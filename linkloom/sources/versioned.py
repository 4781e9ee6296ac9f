"""A versioned Parquet table stored as an append-only sequence of numbered directories.

A version is committed once its marker file exists, so an interrupted write leaves the previous
state readable. Each directory name also records its stream and micro-batch IDs, if any, so a batch
is skipped if and only if it is already committed. Versions are never overwritten or deleted.
Assumes one writer at a time.

Large versions of a keyed table are bucketed by key, so small lookups read only a few buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.filesystem import HadoopPath
from linkloom.plans.buckets import (
    BucketedTable,
    LookupKeys,
    first_layer_to_compact,
    merge_layers,
)
from linkloom.plans.frames import summary_table
from linkloom.validation import require_columns, require_path

_COMMIT_MARKER = "_COMPLETE"


class VersionConflictError(RuntimeError):
    """Raised when a write is neither a valid new version nor a retry of a committed write."""


class StreamBatch(NamedTuple):
    """A micro-batch identifier: the hexadecimal stream ID and the batch number within that stream."""

    stream: str
    number: int


class _Version(NamedTuple):
    """The rows written by versions ``since`` through ``number``. ``since`` is 0 for a snapshot."""

    number: int
    since: int
    rows: BucketedTable
    batch: StreamBatch | None


class VersionedTable:
    """A merge-on-read table in ``folder``: the latest snapshot plus later upserts, merged by ``key``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str] = ()
    ):
        require_path("folder", folder)
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._schema = StructType.fromDDL(schema)

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return max((version.number for version in self._current()), default=None)

    def has(self, number: int) -> bool:
        """Return whether the latest committed version is at least ``number``."""
        return any(version.number >= number for version in self._current())

    def holds(self, batch: StreamBatch) -> bool:
        """Return whether ``batch`` is committed. Raise if it is from another stream or precedes the last batch.

        Either case means the stream's checkpoint was lost or rolled back, which would double-count input.
        """
        last_batch = next(
            (version.batch for version in reversed(self._versions()) if version.batch),
            None,
        )
        if last_batch and (
            last_batch.stream != batch.stream or last_batch.number > batch.number
        ):
            raise VersionConflictError(
                f"{self.folder} holds {last_batch} and cannot take {batch}"
            )
        return last_batch == batch

    def read(self, keys: LookupKeys | None = None) -> DataFrame:
        """Read the latest committed version, optionally filtered to the given ``keys``."""
        if keys:
            # Equal values of different types hash to different buckets.
            key_types = {
                name: self._schema[name].dataType.simpleString() for name in self.key
            }
            require_columns(keys.rows, "keys", **key_types)
        layers = [version.rows for version in self._current()]
        return (
            merge_layers(layers, self.key, keys)
            if layers
            else summary_table(self.spark, [], self._schema.toDDL())
        )

    def publish(self, df: DataFrame, once: int | StreamBatch | None = None) -> bool:
        """Replace the table's contents with a new snapshot.

        ``once`` is an idempotency key: a version number or a stream batch. If it is already committed,
        skip the write and return False.
        """
        return self._add(df, once, replace=True)

    def upsert(self, df: DataFrame, once: int | StreamBatch | None = None) -> bool:
        """Like :meth:`publish`, but keep existing rows whose key is not in ``df``.

        Usually only ``df`` is written. Accumulated upserts are compacted into one layer to keep reads
        cheap, or into a new snapshot once they reach a significant fraction of the last snapshot's size.
        """
        if not self.key:
            raise ValueError("a table needs a key to take upserts")
        return self._add(df, once, replace=False)

    def _add(
        self, df: DataFrame, once: int | StreamBatch | None, replace: bool
    ) -> bool:
        active = self._current()
        next_number = active[-1].number + 1 if active else 0
        number, batch = (once, None) if isinstance(once, int) else (next_number, once)
        if batch and self.holds(batch):
            return False
        if number < next_number:
            if not any(
                version.number == number and not version.batch
                for version in self._versions()
            ):
                raise VersionConflictError(
                    f"{self.folder} has passed version {number} without this write"
                )
            return False
        staged = self._write(df, number, 0 if replace or not active else number, batch)
        layers = [version.rows for version in (*active, staged)]
        if staged.since and (start_index := first_layer_to_compact(layers)) is not None:
            staged = self._write(
                merge_layers(layers[start_index:], self.key),
                number,
                active[start_index].since,
                batch,
            )
        HadoopPath(self.spark, f"{staged.rows.path}/{_COMMIT_MARKER}").touch()
        return True

    def _write(
        self, df: DataFrame, number: int, since: int, batch: StreamBatch | None
    ) -> _Version:
        kind = {number: "upsert", 0: "snapshot"}.get(since, f"since{since}")
        batch_suffix = f"-{batch.stream}-{batch.number}" if batch else ""
        path = f"{self.folder}/{number:010d}-{kind}-{uuid.uuid4().hex}{batch_suffix}"
        return _Version(
            number,
            since,
            BucketedTable.write(df.select(*self._schema.names), path, self.key),
            batch,
        )

    def _versions(self) -> list[_Version]:
        versions = []
        for marker in HadoopPath(
            self.spark, f"{self.folder}/*/{_COMMIT_MARKER}"
        ).matches():
            path = marker.rpartition("/")[0]
            number, kind, _, *batch_parts = path.rpartition("/")[2].split("-")
            since = {"upsert": number, "snapshot": 0}.get(
                kind, kind.removeprefix("since")
            )
            batch = (
                StreamBatch(batch_parts[0], int(batch_parts[1]))
                if batch_parts
                else None
            )
            versions.append(
                _Version(
                    int(number),
                    int(since),
                    BucketedTable(self.spark, path, self._schema),
                    batch,
                )
            )
        return versions

    def _current(self) -> list[_Version]:
        """Return the latest snapshot and any later upserts not superseded by compaction."""
        active: list[_Version] = []
        for version in self._versions():
            active = [
                *(previous for previous in active if previous.number < version.since),
                version,
            ]
        return active
