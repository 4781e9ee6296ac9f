"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The source and target corpora are each modelled as a bag of hashed word n-grams. A document's weight is its
target-to-source log-likelihood ratio. Adding Gumbel noise and taking the top-k scores then samples without
replacement, in proportion to the likelihood ratio.

Log values are fixed-point integers (thousandths of a nat) and the noise is a hash of the document ID, so
the sample is independent of summation order and task retries. Computing weights takes two scans of the
texts and never shuffles them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_offsets, chunk_by_size
from linkloom.llm.hashed_ngrams import hashed_ngrams
from linkloom.llm.rows import add_computed_columns, pack_rows, text_or_empty
from linkloom.llm.totals import aggregate_to_array
from linkloom.plans.ordering import number_rows
from linkloom.plans.workspace import measure, store
from linkloom.validation import require_integer

BUCKETS = 10_000
ORDERS = 3
PERCENT = 5
MIN_WORDS = 20
SEED = 42

_UNITS_PER_NAT = 1_000
_CHUNK_BYTES = 2**20
_QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class ImportanceModel:
    """Weights for n-grams of up to ``orders`` words; ``gains[bucket]`` is a bucket's log-likelihood ratio."""

    gains: np.ndarray
    orders: int

    def weigh(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the word count, n-gram count and log importance weight of each text."""
        counts, weights = [], []
        for checksums, indices, offsets in hashed_ngrams(texts, self.orders):
            log_ratios = self.gains.take(checksums % len(self.gains)).take(indices)
            counts.append(np.diff(offsets))
            weights.append(np.diff(lengths_to_offsets(log_ratios)[offsets]))
        return [counts[0], sum(counts), sum(weights)]


def fit_importance_model(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, orders: int = ORDERS
) -> ImportanceModel:
    """Fit n-gram log-likelihood ratios on the full ``text`` of both DataFrames, with add-one smoothing.

    Words are runs of ASCII letters, digits and non-ASCII characters. Null and empty texts have no words,
    duplicate rows are all counted, and other columns are ignored. Empty input gives a uniform distribution.
    """
    require_integer("buckets", buckets, minimum=1)
    require_integer("orders", orders, minimum=1)
    source_counts, target_counts = (
        _count_ngram_buckets(df, buckets, orders) + 1 for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        np.array([math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        orders,
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words, n_features, weight`` to every row, computed from ``text`` without truncation.

    All three are 0 for null or empty text. Duplicate rows get the same weight, and empty input gives empty
    output. Existing columns with these names are overwritten; other columns are preserved.
    """
    return add_computed_columns(
        docs,
        text_or_empty(),
        model.weigh,
        "n_words bigint, n_features bigint, weight bigint",
        _CHUNK_BYTES,
    )


def sample_documents(
    weighted_df: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a sampling ``score`` and ``rank`` to every row of a DataFrame with ``doc_id, n_words, weight``.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words. Sampled rows
    are ranked from 1 by descending score, with ties broken by ascending ``doc_id``, nulls last. All other
    rows, including those with a null weight, have a null rank. Duplicate rows are ranked separately, and
    empty input gives empty output. Existing ``score`` and ``rank`` columns are overwritten. Other columns
    are preserved and materialised with the rows, so drop any unneeded ones first.
    """
    require_integer("percent", percent)
    require_integer("min_words", min_words)
    if percent > 100:
        raise ValueError(f"percent must be at most 100, not {percent}")
    score = F.col("weight") + _gumbel_noise(seed)
    scored_df = pack_rows(
        weighted_df.withColumn("score", score),
        bid=F.when(F.col("n_words") >= min_words, F.col("score")),
    )
    # The sketch's relative rank error is at most 1 / accuracy, so no row below this quantile can be sampled.
    quantile = max(0.0, 1 - percent / 100 - 2 / _QUANTILE_ACCURACY)
    threshold_expr = f"percentile_approx(bid, {quantile}D, {_QUANTILE_ACCURACY})"
    scored_df, stats = measure(
        store, scored_df, count="count(bid)", floor=threshold_expr
    )
    is_candidate = F.coalesce(F.col("bid") >= stats["floor"], F.lit(False))
    ranked_df = number_rows(
        scored_df.filter(is_candidate),
        [F.desc("bid"), F.asc_nulls_last("row.doc_id")],
        "place",
    )
    rank = F.when(F.col("place") < percent * stats["count"] // 100, F.col("place") + 1)
    combined_df = ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )
    return combined_df.select(F.col("row").withField("rank", rank).alias("row")).select(
        "row.*"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return a sample of ``docs`` that resembles ``target``, with weights, scores and ranks.

    See :func:`add_importance_weights` and :func:`sample_documents` for edge cases and column name conflicts.
    """
    weighted_df = add_importance_weights(docs, fit_importance_model(docs, target))
    return sample_documents(weighted_df, percent, min_words, seed).filter(
        "rank IS NOT NULL"
    )


def _count_ngram_buckets(df: DataFrame, buckets: int, orders: int) -> np.ndarray:
    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_by_size(batch[0], _CHUNK_BYTES):
            for checksums, indices, _ in hashed_ngrams(batch[0][chunk], orders):
                counts += np.bincount(
                    (checksums % buckets).take(indices), minlength=buckets
                )

    return aggregate_to_array(
        df.select(text_or_empty().alias("text")), update_counts, buckets
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform)))
