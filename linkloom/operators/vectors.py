"""Norms and listings of score vectors. Null, NaN and infinite scores count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.functions.numeric import finite_or_null, scaled_norm
from linkloom.plans.ordering import number_rows

SCORE_KINDS = ("hub", "authority")


def l2_norm(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row with the L2 norm of each column, named ``<column>_norm``."""
    scaled_norms = df.agg(*(scaled_norm(name).alias(name) for name in columns))
    return scaled_norms.selectExpr(
        *(f"`{c}`.length / `{c}`.shift AS `{c}_norm`" for c in columns)
    )


def l2_normalize(df: DataFrame, *columns: str) -> DataFrame:
    """Scale each column to unit L2 norm; an all-zero column is left unchanged."""
    norms = df.agg(*(scaled_norm(name) for name in columns)).first()
    return df.withColumns(
        {
            name: finite_or_null(name) * norm.shift / (norm.length or 1.0)
            for name, norm in zip(columns, norms)
        }
    )


def unpivot_scores(scores: DataFrame, *extra_id_cols: str) -> DataFrame:
    """Unpivot each ``id, hub, authority`` row into two ``id, kind, score`` rows."""
    return scores.unpivot([*extra_id_cols, "id"], list(SCORE_KINDS), "kind", "score")


def score_listing(scores: DataFrame) -> DataFrame:
    """Return ``list_no, kind, id, score``, numbering all hubs and then all authorities, each in id order."""
    cleaned = scores.select(
        "id", *(finite_or_null(kind).alias(kind) for kind in SCORE_KINDS)
    )
    numbered = number_rows(cleaned, ["id"], "position")
    return unpivot_scores(numbered, "position").selectExpr(
        f"position + 1 + if(kind = 'hub', 0, {numbered.count()}) AS list_no",
        "kind",
        "id",
        "score",
    )
