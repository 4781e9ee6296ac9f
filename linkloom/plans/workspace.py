"""Truncate lineage by materializing to shared storage, so recovery from executor loss is cheap.

Edge-sized DataFrames are written as Parquet, which is compact and gives the optimizer accurate sizes.
Score vectors are checkpointed, which is faster and can preserve their partitioning.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="linkloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``frame`` and return the checkpointed DataFrame."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory (a scratch path by default) and read it back."""
    spark = frame.sparkSession
    path = path or scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def measure(
    cut: Callable[[DataFrame], DataFrame], frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize ``frame`` with ``cut`` and compute SQL aggregates in the same pass; null results become 0.

    The aggregates run in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    agg_exprs = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    materialized_df = cut(frame.observe(observation, *agg_exprs))
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def materialize_and_count(
    cut: Callable[[DataFrame], DataFrame], frame: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` with ``cut`` and count its rows in the same pass."""
    materialized_df, metrics = measure(cut, frame, rows="count(*)")
    return materialized_df, int(metrics["rows"])


class Workspace:
    """Context manager that cleans up its scratch tables and cached DataFrames on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = OwnedFolder(spark, scratch_path(spark, "workspace"))
        self._tables: dict[DataFrame, OwnedFolder] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        for frame in self._cached:
            frame.unpersist()
        self._folder.remove()

    def folder(self) -> OwnedFolder:
        """Return a new, empty directory in the workspace."""
        return OwnedFolder(self._spark, f"{self._folder}/{uuid.uuid4().hex}")

    def store(self, frame: DataFrame) -> DataFrame:
        table_dir = self.folder()
        stored_df = store(frame, f"{table_dir}/rows")
        self._tables[stored_df] = table_dir
        return stored_df

    def release(self, *frames: DataFrame) -> None:
        """Delete tables written by :meth:`store` before the workspace exits, ignoring other DataFrames."""
        for frame in frames:
            if frame in self._tables:
                self._tables.pop(frame).remove()

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Store ``new_df``, which may depend on ``old_df``, and then release ``old_df``."""
        stored_df = self.store(new_df)
        self.release(old_df)
        return stored_df

    def cache(self, frame: DataFrame) -> DataFrame:
        self._cached.append(frame.persist())
        return frame
