"""Process a change feed of link upserts and deletes that may contain out-of-order and duplicate events."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.graph import ENDPOINT_COLUMNS, has_both_endpoints, drop_null_endpoints
from linkloom.plans.skew import bloom_anti_join
from linkloom.validation import require_columns


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with both endpoints, a timestamp and a known kind, flagging upserts with ``is_live``."""
    require_columns(
        changes,
        "changes",
        change_id="bigint",
        src="bigint",
        dst="bigint",
        change_kind="string",
    )
    return changes.filter(_is_valid()).withColumn(
        "is_live", _normalized_change_kind() == "upsert"
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`valid_changes`."""
    return changes.filter(~_is_valid().eqNullSafe(True))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per pair as ``src, dst, is_live, attr, change_id, changed_at``.

    Changes are ordered by ``changed_at``, then ``change_id``. Also supports streaming DataFrames.
    """
    latest_expr = "max(struct(changed_at, change_id, is_live, if(is_live, attr, NULL) AS attr)) AS last"
    return (
        valid_changes(changes)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.expr(latest_expr))
        .select(
            *ENDPOINT_COLUMNS,
            "last.is_live",
            "last.attr",
            "last.change_id",
            "last.changed_at",
        )
    )


def apply_changes(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the output of :func:`latest_changes` to ``edges`` and return ``src, dst, attr, seen_at``.

    A delete removes all edges for its pair, and an upsert leaves exactly one.
    """
    unchanged = bloom_anti_join(
        drop_null_endpoints(edges), latest.select(*ENDPOINT_COLUMNS)
    )
    upserted = latest.filter("is_live").selectExpr(
        *ENDPOINT_COLUMNS, "attr", "changed_at AS seen_at"
    )
    return unchanged.select(*upserted.columns).union(upserted)


def _normalized_change_kind() -> Column:
    return F.translate("change_kind", string.ascii_uppercase, string.ascii_lowercase)


def _is_valid() -> Column:
    return (
        has_both_endpoints()
        & F.col("changed_at").isNotNull()
        & _normalized_change_kind().isin("upsert", "delete")
    )
