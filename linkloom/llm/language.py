"""Language identification with support for multilingual documents.

Each language has a smoothed distribution of character 1- to 4-grams. A document's n-grams are modelled as
samples from a mixture of languages, so languages need not be separated by whitespace. Expectation-maximisation
over the document's n-gram counts estimates the mixture weights, and a per-language penalty selects the set.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges, chunk_by_size
from linkloom.llm.mixtures import MixtureFit, NgramCounts
from linkloom.llm.rows import add_computed_columns, pack_rows, text_or_empty
from linkloom.llm.totals import aggregate_to_array
from linkloom.llm.words import TokenizedTexts, extend_hash, padded_code_points
from linkloom.validation import require_integer

UNDETERMINED = "und"
PENALTY = 2.0
TOLERANCE = 0.01
MIN_SCORE = 0.4

# With boundary markers at both ends of a word, this is also the number of n-grams per letter.
_ORDERS = 4
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.002
_CHUNK_BYTES = 2**22
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages map<string,double>, n_letters bigint"
)


@dataclass(frozen=True)
class LanguageModel:
    """``evidence[n, bucket]`` is a hashed n-gram's log-likelihood ratio for ``languages[n]`` versus all languages."""

    languages: tuple[str, ...]
    evidence: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a character n-gram model on the ``text`` and ``lang`` columns. The model uses 1 MB per language.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are all counted. If there are no
    usable rows, the model is empty. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    require_integer("max_languages", max_languages, minimum=1)
    labelled_df = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    names = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    counts = aggregate_to_array(
        labelled_df, partial(_count_ngrams, names=names), len(names), _BUCKETS
    )
    observed_langs = np.flatnonzero(counts.any(axis=1))
    probs = np.array(
        [_discounted_probabilities(counts[i]) for i in observed_langs], np.float32
    ).reshape(-1, _BUCKETS)
    background = (probs.sum(axis=0) + 1 / _BUCKETS) / (len(observed_langs) + 1)
    log_ratios = np.log((1 - _SMOOTHING) * probs / background + _SMOOTHING)
    return LanguageModel(tuple(names[i] for i in observed_langs), log_ratios)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``lang_pred, score, languages, n_letters``, using only each row's full ``text``.

    ``languages`` maps each selected language to its proportion of the letters. ``lang_pred`` is the language
    with the largest proportion, with ties broken by name. ``score`` is that proportion times the probability
    that the language was not confused with an unselected one. Each additional language must improve the
    log-likelihood by ``penalty * ln(1 + n_letters)``, where a letter's n-grams together count as one
    observation. Every mixture is fitted to within ``tolerance`` of its maximum log-likelihood.

    If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0 and no
    languages. Long texts are not truncated, and their count arrays are bounded by the model size.
    All rows are preserved, including duplicates, and empty input gives empty output. Existing columns with
    the output names are overwritten; other columns are preserved.
    """
    if not (penalty >= 0 and tolerance > 0):
        raise ValueError(
            f"penalty must not be negative and tolerance must be positive, not {penalty!r}, {tolerance!r}"
        )
    identify = partial(
        _identify_batch, model=model, penalty=penalty, tolerance=tolerance
    )
    return add_computed_columns(
        docs, text_or_empty(), identify, _PREDICTION_SCHEMA, _CHUNK_BYTES
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows that contain letters and have a language score of at least ``min_score``.

    An empty model cannot score texts, so it only drops those without letters, including null and empty
    texts. Rows with the same text are all kept or all dropped, regardless of their other columns.
    """
    predictions_df = identify_languages(pack_rows(docs, text=F.col("text")), model)
    threshold = min_score if model.languages else 0.0
    return predictions_df.filter(
        (F.col("n_letters") > 0) & (F.col("score") >= threshold)
    ).select("row.*")


def _compute_ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets, one row per character of the boundary-padded words, and the word offsets.

    ``_BUCKETS`` is the sentinel for a missing n-gram. A boundary marker alone does not count as an n-gram.
    """
    code_points, offsets = padded_code_points(words)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint32)
    buckets = np.empty((len(code_points), _ORDERS), np.int32)
    for shift in range(_ORDERS):
        hashes = extend_hash(hashes, np.roll(code_points, -shift))
        is_valid = remaining > shift if shift else code_points != ord(" ")
        buckets[:, shift] = np.where(is_valid, hashes >> (32 - _BUCKET_BITS), _BUCKETS)
    return buckets, offsets


def _count_ngrams(counts: np.ndarray, batch: pa.RecordBatch, names: list[str]) -> None:
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for chunk in chunk_by_size(texts, _CHUNK_BYTES):
            words = TokenizedTexts.of(texts[chunk])
            buckets, offsets = _compute_ngram_buckets(words.spellings)
            freqs = np.repeat(
                np.bincount(words.uses).astype(np.float64), np.diff(offsets)
            )
            counts[names.index(lang.as_py())] += sum(
                np.bincount(ids, freqs, _BUCKETS + 1) for ids in buckets.T
            )[:-1]


def _discounted_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate a language's bucket probabilities with absolute discounting (Ney, Essen and Kneser, 1994).

    The discounted mass goes to unseen n-grams, which can hash to any bucket. In scripts with thousands of
    characters, most n-grams in a new text are unseen and would otherwise be attributed to a co-occurring language.
    """
    n1, n2 = (np.count_nonzero(counts == freq) for freq in (1, 2))
    discounted = np.maximum(counts - n1 / (n1 + 2 * n2 + 1), 0) / counts.sum()
    return discounted + max(1 - discounted.sum(), 0) / _BUCKETS


def _infer_mixtures(
    words: TokenizedTexts,
    n_letters: np.ndarray,
    model: LanguageModel,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of language mixture weights and a confidence score for each text that contains letters."""
    buckets, offsets = _compute_ngram_buckets(words.spellings)
    lengths = np.diff(offsets)
    weights = []
    scores = []
    for row in np.flatnonzero(n_letters):
        word_ids = words.uses[words.bounds[row] : words.bounds[row + 1]]
        # Every word produces the missing n-gram sentinel, which sorts last and is dropped below.
        ngrams, counts = np.unique(
            buckets.take(concat_ranges(offsets[word_ids], lengths[word_ids]), axis=0),
            return_counts=True,
        )
        log_ratios = model.evidence.take(ngrams[:-1], axis=1).astype(np.float64)
        counts = counts[:-1] / _ORDERS
        log_likelihoods = (log_ratios * counts).sum(axis=1)
        monolingual_fit = MixtureFit(
            np.bincount([log_likelihoods.argmax()], [1.0], len(log_likelihoods)),
            log_likelihoods.max(),
        )
        best_fit = NgramCounts(counts, np.exp(log_ratios)).select(
            monolingual_fit, penalty * np.log1p(n_letters[row]), tolerance
        )
        unselected_odds = np.exp(
            log_likelihoods[best_fit.shares == 0] - best_fit.log_likelihood
        ).sum()
        weights.append(best_fit.shares)
        scores.append(best_fit.shares.max() / (1 + unselected_odds))
    return np.reshape(weights, (-1, len(model.languages))), np.array(scores)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float, tolerance: float
) -> list:
    words = TokenizedTexts.of(texts)
    n_letters = np.diff(
        lengths_to_offsets(pc.utf8_length(words.spellings).to_numpy()[words.uses])[
            words.bounds
        ]
    )
    weights = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    if model.languages:
        weights[n_letters > 0], scores[n_letters > 0] = _infer_mixtures(
            words, n_letters, model, penalty, tolerance
        )
    names = pa.array([UNDETERMINED, *model.languages])
    is_selected = weights > 0
    languages = pa.MapArray.from_arrays(
        lengths_to_offsets(is_selected.sum(axis=1)),
        names.take(np.nonzero(is_selected)[1] + 1),
        weights[is_selected],
    )
    return [
        names.take(np.pad(weights, [(0, 0), (1, 0)]).argmax(axis=1)),
        scores,
        languages,
        n_letters,
    ]
