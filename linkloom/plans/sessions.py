"""Run part of a job with its own SQL configuration, without modifying the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply ``conf_overrides``. The clone shares the same executors and cache."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf_overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def in_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame's plan to another session of the same application, to run with its configuration."""
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )
