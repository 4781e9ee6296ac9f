"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

Labels apply to sentences or whole documents, but the toxic content is often one word or phrase among
thousands. The model is therefore a multiple-instance SVM (Andrews, Tsochantaridis and Hofmann, 2002):
it scores sliding windows that span words and punctuation, and each text takes its maximum window score.

Training uses a Nyström approximation with landmark windows from the labelled texts. Positive examples are
the toxic texts' witness windows and their misspellings. Hard negatives are the clean texts' highest-scoring
windows, which Spark mines after every fit until no clean text has a new one that violates the margin.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace
from itertools import accumulate, chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkloom.llm.disguises import generate_fragments, generate_misspellings
from linkloom.llm.rows import add_computed_columns, sample_by_lowest_hash, text_or_empty
from linkloom.llm.string_kernel import (
    NUM_SUBSEQUENCE_FEATURES,
    NystromMap,
    SubsequenceKernel,
)
from linkloom.llm.svm import fit_linear_svm, fit_sigmoid, logistic
from linkloom.llm.witnesses import find_witnesses
from linkloom.plans.frames import summary_table
from linkloom.plans.workspace import Workspace
from linkloom.validation import require_integer, require_fraction

_CALIBRATION_INTERVAL = 4
_BATCH_BYTES = 2**20
_SAMPLE_BYTES_PER_TASK = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as a sigmoid of its maximum window margin (kernel features times ``weights``)."""

    kernel: SubsequenceKernel
    window_letters: int
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return each text's maximum margin, if positive, and the letters of the corresponding window."""
        return self.kernel.worst_windows(texts, self.window_letters, self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without letters."""
        return logistic(self.slope * self.worst(texts)[0] + self.intercept)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 2**25,
    landmarks: int = 1_024,
    decay: float = 0.7,
    max_gap: int = 3,
    window_letters: int = 24,
    cost: float = 10.0,
    tolerance: float = 0.5,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the sentences or documents (``doc_id, text``) that have ``labels`` (``doc_id, toxic``).

    Training uses a hash-based sample of at most ``max_rows`` whole texts and ``max_bytes`` bytes,
    interleaving toxic and clean texts. Texts larger than half of ``max_bytes`` are excluded. ``cost`` is
    the SVM penalty for a toxic text with a margin below 2 or a clean text with a margin above 0. Training
    stops once every clean text with a margin above ``tolerance`` has its top window in the training set.

    Identical texts are deduplicated and treated as toxic if any of their labels is. Null labels and ids
    are skipped, and other columns are ignored. A toxic text yields no witness unless it shares an uncommon
    window or stem with another. If there are no witnesses, or no clean text has letters, every text with
    letters is scored with the smoothed fraction of toxic labels.
    """
    require_integer("max_rows", max_rows, minimum=2)
    require_integer("max_bytes", max_bytes, minimum=1)
    require_integer("landmarks", landmarks, minimum=2)
    require_integer("max_gap", max_gap)
    require_integer("window_letters", window_letters, minimum=2)
    require_fraction("decay", decay)
    require_fraction("tolerance", tolerance)
    if not cost > 0:
        raise ValueError(f"cost must be positive, not {cost!r}")
    model = ToxicityModel(
        SubsequenceKernel(decay, max_gap),
        window_letters,
        np.zeros(NUM_SUBSEQUENCE_FEATURES, np.float32),
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "hash", F.xxhash64("text", F.lit(seed))
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_rows, log_odds = _draw(texts, labels, max_rows, max_bytes, workspace)
        toxic_bytes = sum(row.size for row in sampled_rows if row.toxic)
        total_bytes = sum(row.size for row in sampled_rows)
        if 0 < toxic_bytes < total_bytes:
            sample = workspace.cache(
                _fetch_sampled_texts(
                    texts, sampled_rows, math.ceil(total_bytes / _SAMPLE_BYTES_PER_TASK)
                )
            )
            witnesses = find_witnesses(
                sample, toxic_bytes, total_bytes, window_letters
            ).collect()
            if witnesses:
                trainer = _SvmTrainer(model, sample, landmarks, cost, tolerance)
                return _train_and_calibrate(trainer, sorted(witnesses), log_odds)
    return replace(model, intercept=log_odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, computed only from each row's full ``text``. No rows are dropped.

    Case and non-letter characters within a window are ignored. Texts that are null, empty or have no
    letters score 0. Long texts are scanned in full, in linear time, and their length does not dilute the
    score. Duplicate rows get the same score, and empty input gives empty output. An existing ``score``
    column is replaced; other columns are preserved.
    """
    return add_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [model.scores(texts)],
        "score double",
        _BATCH_BYTES,
    )


def _draw(
    texts: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    workspace: Workspace,
) -> tuple[list[Row], float]:
    """Return sampled ``hash, doc_id, toxic, size`` rows and the smoothed log-odds that a labelled text is toxic."""
    doc_labels = (
        labels.groupBy("doc_id").agg(F.expr("max(boolean(toxic)) AS toxic")).dropna()
    )
    labelled = texts.select(
        "doc_id", "hash", F.octet_length("text").alias("size")
    ).join(doc_labels, "doc_id")
    deduplicated = labelled.groupBy("hash").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "toxic", "size"))
    )
    deduplicated = workspace.store(deduplicated)
    class_counts = Counter(dict(deduplicated.groupBy("toxic").count().collect()))
    eligible = deduplicated.filter(F.col("size") <= max_bytes // 2)
    class_samples = [
        sample_by_lowest_hash(
            eligible.filter(F.col("toxic") == is_toxic),
            "hash",
            class_counts[is_toxic],
            max_rows,
        ).collect()
        for is_toxic in (True, False)
    ]
    sampled_rows = [row for row in chain(*zip_longest(*class_samples)) if row][
        :max_rows
    ]
    sampled_rows = [
        row
        for row, cumulative_bytes in zip(
            sampled_rows, accumulate(row.size for row in sampled_rows)
        )
        if cumulative_bytes <= max_bytes
    ]
    return sampled_rows, math.log(
        (class_counts[True] + 0.1) / (class_counts[False] + 0.9)
    )


def _fetch_sampled_texts(
    texts: DataFrame, sampled_rows: list[Row], num_partitions: int
) -> DataFrame:
    """Return distinct ``hash, text, toxic`` rows for the sampled texts."""
    schema = f"hash bigint, {texts.select('doc_id').schema.toDDL()}, toxic boolean"
    matched = texts.join(
        F.broadcast(summary_table(texts.sparkSession, sampled_rows, schema)),
        ["doc_id", "hash"],
    )
    return (
        matched.select("hash", "text", "toxic")
        .distinct()
        .repartition(num_partitions, "hash")
    )


class _SvmTrainer:
    """Trains a ``model`` with hard negative mining, tracking the clean-text windows mined so far."""

    def __init__(
        self,
        model: ToxicityModel,
        sample: DataFrame,
        landmarks: int,
        cost: float,
        tolerance: float,
    ) -> None:
        self.model = model
        self._sample = sample
        self._landmarks = landmarks
        self._cost = cost
        self._tolerance = tolerance
        self._mined: dict[tuple[str, int], None] = {}
        self._nystrom, self._normal = None, 0

    def worst(self, condition: str) -> list[Row]:
        """Score the sampled texts that contain letters and match ``condition``.

        Return ``margin, window, hash, toxic`` rows in descending order of margin.
        """
        schema = "margin double, window string"
        scored = add_computed_columns(
            self._sample.filter(condition),
            F.col("text"),
            self.model.worst,
            schema,
            _BATCH_BYTES,
        )
        rows = (
            scored.filter("margin >= 0")
            .fillna({"window": ""})
            .select("margin", "window", "hash", "toxic")
        )
        return sorted(rows.collect(), reverse=True)

    def train(self, witnesses: list[Row], condition: str) -> None:
        """Fit the SVM to separate the witnesses from all windows of the clean texts matching ``condition``."""
        witness_counts = Counter(
            dict(Counter(row.window for row in witnesses).most_common())
        )
        positives = witness_counts + generate_misspellings(witness_counts)
        negative_fragments = generate_fragments(witness_counts)
        while True:
            self._fit(
                positives,
                Counter(window for window, _ in self._mined) + negative_fragments,
            )
            new_negatives = [
                row
                for row in self.worst(f"NOT toxic AND {condition}")
                if row[1:3] not in self._mined
            ]
            if not new_negatives or new_negatives[0].margin <= self._tolerance:
                return
            self._mined |= dict.fromkeys(
                row[1:3] for row in new_negatives if row.margin > 0
            )

    def _fit(self, positives: Counter[str], negatives: Counter[str]) -> None:
        interleaved = (
            window for window in chain(*zip_longest(positives, negatives)) if window
        )
        landmarks = list(dict.fromkeys(interleaved))[: self._landmarks]
        if not self._nystrom or landmarks != self._nystrom.landmarks:
            self._nystrom, self._normal = NystromMap(self.model.kernel, landmarks), 0
        costs = self._cost * np.array([*positives.values(), *negatives.values()])
        features = self._nystrom([*positives, *negatives])
        is_positive = np.arange(len(costs)) < len(positives)
        self._normal = fit_linear_svm(features, is_positive, costs, self._normal)
        self.model = replace(self.model, weights=self._nystrom.weights(self._normal))


def _train_and_calibrate(
    trainer: _SvmTrainer, witnesses: list[Row], log_odds: float
) -> ToxicityModel:
    """Train the SVM and calibrate its sigmoid on held-out margins, since training margins are optimistic.

    The holdout texts are scored first and then included in the final training run.
    """
    is_holdout = f"hash % {_CALIBRATION_INTERVAL} = 0"
    train_witnesses, holdout_rows = [
        row for row in witnesses if row.hash % _CALIBRATION_INTERVAL
    ], []
    if train_witnesses:
        trainer.train(train_witnesses, f"NOT {is_holdout}")
        holdout_rows = trainer.worst(is_holdout)
    trainer.train(witnesses, "true")
    margins = np.array([row.margin for row in holdout_rows])
    is_toxic = np.array([row.toxic for row in holdout_rows], bool)
    slope, intercept = fit_sigmoid(margins, is_toxic)
    return replace(trainer.model, slope=slope, intercept=intercept + log_odds)
