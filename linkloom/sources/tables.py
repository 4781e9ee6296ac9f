"""Reader for the Parquet tables in a crawl directory, and schemas for streamed or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "src bigint, dst bigint, attr int, seen_at timestamp"
CHANGE_SCHEMA = (
    "change_id bigint, src bigint, dst bigint, change_kind string, attr int,"
    " changed_at timestamp, logged_at timestamp"
)
SCORE_SCHEMA = "id bigint, hub double, authority double"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
