"""A Spark session for running the jobs from the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Return the active session, or create one that cleans up unreferenced checkpoints."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    return (builder.master(master) if master else builder).getOrCreate()
