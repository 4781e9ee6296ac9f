"""Link-spam classification from link structure and a sample of verdicts (Castillo et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numeric import sql_double
from linkloom.graph import ENDPOINT_COLUMNS, symmetrize_edges, drop_null_endpoints
from linkloom.operators import power
from linkloom.plans.frames import full_outer_join
from linkloom.plans.matrix import MatrixVectorProduct, open_matrix
from linkloom.plans.workspace import checkpoint, measure, store
from linkloom.validation import require_columns

RANKING_ITERATIONS = 2

# A vertex without judged neighbours counts as having one with this chance of being spam.
_SPAM_PRIOR = 0.1


@dataclass(frozen=True)
class SpamScores:
    """``scores`` (``id, label_use, spam_probability``) and their quality on the held-out verdicts.

    ``test_auc`` is the area under the ROC curve, or None unless both classes were held out.
    """

    scores: DataFrame
    test_auc: float | None


def classify_spam(
    edges: DataFrame,
    labels: DataFrame,
    held_out: Column,
    regularization: float = 0.01,
    ranking_iterations: int = RANKING_ITERATIONS,
) -> SpamScores:
    """Score every endpoint and every judged vertex by logistic regression.

    ``labels`` holds ``id, is_spam``; null verdicts are ignored. Verdicts that satisfy ``held_out``
    serve only to measure the result. Without both classes to learn from, every probability is 0.5.
    """
    require_columns(labels, "labels", id="bigint", is_spam="boolean")
    judged = labels.filter("is_spam IS NOT NULL").select(
        "id",
        F.col("is_spam").cast("double").alias("label"),
        F.when(held_out, "test").otherwise("train").alias("label_use"),
    )
    features = build_link_features(
        edges, judged.filter("label_use = 'train'"), ranking_iterations
    )
    values = (
        F.expr(f"coalesce({name}, 0D)") for name in features.columns if name != "id"
    )
    everyone = features.join(judged, "id", "full").fillna("unjudged", ["label_use"])
    spread = "max(if(label_use = '{0}', label, NULL)) - min(if(label_use = '{0}', label, NULL))"
    rows, has_both_classes = measure(
        store,
        everyone.select("id", "label", "label_use", F.array(*values).alias("features")),
        train=spread.format("train"),
        test=spread.format("test"),
    )

    training = rows.filter("label_use = 'train'")
    probability = (
        _fit(training, regularization) if has_both_classes["train"] else F.lit(0.5)
    )
    scored = rows.withColumn("spam_probability", probability)

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="spam_probability", numBins=0
    )
    auc = (
        evaluator.evaluate(scored.filter("label_use = 'test'"))
        if has_both_classes["test"]
        else None
    )
    return SpamScores(scored.select("id", "label_use", "spam_probability"), auc)


def build_link_features(
    edges: DataFrame, verdicts: DataFrame, ranking_iterations: int = RANKING_ITERATIONS
) -> DataFrame:
    """Per endpoint: degrees, reciprocity, ranking scores, and the same averaged over its neighbours.

    The share of spam among judged neighbours comes from ``verdicts`` (``id, label``). Self-loops
    carry no messages, so a vertex never sees its own verdict. Few ``ranking_iterations`` keep the
    scores local: with many, they fade everywhere outside the dominant group.
    """
    cells = (
        symmetrize_edges(
            drop_null_endpoints(edges).select(*ENDPOINT_COLUMNS), mark="along"
        )
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.expr("double(count_if(along)) AS weight"),
            F.expr("any(NOT along) AND src != dst AS mutual"),
        )
        .filter("weight > 0")
    )
    with open_matrix(cells) as matrix:
        scores = matrix.adopt(
            power.iterate(
                matrix, power.init_degree_scores(matrix), ranking_iterations
            ).scores
        )
        structure = full_outer_join(
            ["id"],
            scores.selectExpr(
                "id",
                *(
                    f"log1p({kind} * {matrix.vertex_count}) AS {kind}"
                    for kind in power.HUB_FIRST
                ),
            ),
            _compute_degree_features(matrix.to_dst, "out"),
            _compute_degree_features(matrix.to_src, "in"),
        )
        names = [name for name in structure.columns if name != "id"]
        own = checkpoint(
            structure.fillna(0.0, names).join(
                verdicts.select("id", "label"), "id", "left"
            )
        )
        of_sources = _compute_neighbor_means(matrix.to_dst, own, names, "source")
        of_targets = _compute_neighbor_means(matrix.to_src, own, names, "target")
        return matrix.result(
            checkpoint(
                full_outer_join(["id"], own.drop("label"), of_sources, of_targets)
            )
        )


def _fit(training: DataFrame, regularization: float) -> Column:
    """The fitted model as a plain expression over ``features``, which scores in generated code."""
    examples = training.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(examples)
    terms = (
        f"{sql_double(weight)} * features[{n}]"
        for n, weight in enumerate(model.coefficients)
    )
    return F.expr(
        f"1 / (1 + exp(-({sql_double(model.intercept)} + {' + '.join(terms)})))"
    )


def _compute_degree_features(product: MatrixVectorProduct, way: str) -> DataFrame:
    return product.cells.groupBy("id").agg(
        F.expr(f"log1p(count(*)) AS {way}_links"),
        F.expr(f"log1p(sum(weight)) AS {way}_edges"),
        F.expr(f"count_if(mutual) / (count(*) + 1) AS {way}_mutual"),
    )


def _compute_neighbor_means(
    product: MatrixVectorProduct, own: DataFrame, names: list[str], prefix: str
) -> DataFrame:
    sums = product(
        own,
        where="id != receiver",
        neighbors="1D",
        judged="double(label IS NOT NULL)",
        spam="coalesce(label, 0D)",
        **{name: name for name in names},
    )
    return sums.selectExpr(
        "id",
        f"(spam + {_SPAM_PRIOR}D) / (judged + 1) AS {prefix}_spam",
        *(f"{name} / neighbors AS {prefix}_{name}" for name in names),
    )
