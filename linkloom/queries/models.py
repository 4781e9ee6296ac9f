"""Models trained on the crawl. Holdout metrics are logged and saved to the shared scratch directory."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.learning import communities, farms, prediction, spam
from linkloom.plans.frames import summary_table
from linkloom.plans.workspace import scratch_path
from linkloom.queries.common import read_edges
from linkloom.sources.tables import read_table

PREDICTION_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)

_log = logging.getLogger(__name__)


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect up to eight communities that can be ranked separately, using only the link structure."""
    return communities.detect_communities(read_edges(spark, data_dir))


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top ten next destinations per source, training on the links seen before the cutoff."""
    result = prediction.backtest(read_edges(spark, data_dir), PREDICTION_CUTOFF)
    _report_metrics(
        spark,
        "link-prediction",
        later_links=result.later_links,
        model_hits=result.model_hits,
        baseline_hits=result.baseline_hits,
    )
    return result.suggestions


def link_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vertex's link spam probability. Labels for IDs divisible by five form the test set."""
    labels = read_table(spark, data_dir, "vertex_labels")
    result = spam.classify_spam(
        read_edges(spark, data_dir), labels, held_out=F.col("id") % 5 == 0
    )
    _report_metrics(spark, "link-spam", test_auc=result.test_auc)
    return result.scores


def link_farm_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of link farms: dense clusters of hubs that boost the same authorities."""
    return farms.detect_link_farms(read_edges(spark, data_dir))


def _report_metrics(spark: SparkSession, model: str, **metrics: float | None) -> None:
    path = scratch_path(spark, f"{model}-report")
    summary_table(spark, metrics.items(), "figure string, value double").write.json(
        path
    )
    _log.info("%s: %s, saved in %s", model, metrics, path)
