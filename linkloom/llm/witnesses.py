"""Select witnesses, the windows that explain a text's toxic label, using only text-level labels.

A window has supporting evidence if it, or another word with the same stem, occurs far more often in other
toxic texts than in clean texts. A text's witnesses are its highest-scoring window and any others that score
above chance level. A text with no supporting evidence may be mislabelled and gets no witnesses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import chunk_by_size
from linkloom.llm.letter_windows import Windows, iter_windows
from linkloom.llm.rows import add_computed_columns, map_batches
from linkloom.llm.totals import aggregate_to_array

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_LIKELIHOOD_RATIO = 4
# Length penalty that breaks ties in favour of the shortest window.
_COST_PER_LETTER = 1e-3
_BATCH_BYTES = 2**20


def find_witnesses(
    sample: DataFrame, toxic_bytes: int, total_bytes: int, width: int
) -> DataFrame:
    """Return ``hash, window`` witnesses from a bounded ``hash, text, toxic`` sample, which is scanned repeatedly."""
    toxic_texts = sample.filter("toxic")
    # Keep one text per near-duplicate group; otherwise the copies would count as evidence for all its windows.
    keyed_texts = add_computed_columns(
        toxic_texts,
        F.col("text"),
        partial(_near_duplicate_keys, width=width),
        "family bigint",
        _BATCH_BYTES,
    )
    deduplicated = keyed_texts.groupBy(F.coalesce("family", "hash")).agg(
        F.min_by("text", "hash").alias("text")
    )
    keys = map_batches(
        deduplicated.select("text"), partial(_distinct_keys, width=width), "key bigint"
    )
    shared_keys = (
        keys.groupBy("key").count().filter("count > 1").toArrow().sort_by("key")
    )
    toxic_counts = _EvidenceTable(
        shared_keys["key"].to_numpy(), shared_keys["count"].to_numpy() - 1, width
    )
    clean_counts = aggregate_to_array(
        sample.filter("NOT toxic").select("text"),
        toxic_counts.count_occurrences,
        len(shared_keys),
    )
    evidence = replace(
        toxic_counts,
        values=_log_likelihood_ratios(
            toxic_counts.values, clean_counts, toxic_bytes / total_bytes
        ),
    )
    # A text has about as many windows as bytes, so this threshold is reached by chance about once per sample.
    select_witnesses = partial(evidence.witnesses, beyond_chance=math.log(total_bytes))
    with_witnesses = add_computed_columns(
        toxic_texts,
        F.col("text"),
        select_witnesses,
        "windows array<string>",
        _BATCH_BYTES,
    )
    return with_witnesses.select("hash", F.explode("windows").alias("window"))


@dataclass(frozen=True)
class _EvidenceTable:
    """A lookup table from sorted window and stem hashes to counts or scores."""

    keys: np.ndarray
    values: np.ndarray
    width: int

    def count_occurrences(self, counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_by_size(batch[0], _BATCH_BYTES):
            for windows in iter_windows(batch[0][chunk], self.width):
                for _, key_indices in self._look_up(windows):
                    np.add.at(counts, key_indices, 1)

    def witnesses(self, texts: pa.Array, beyond_chance: float) -> list[list[list[str]]]:
        best = [(0.0, "")] * len(texts)
        significant = [set() for _ in texts]
        for windows in iter_windows(texts, self.width):
            exact_scores, *stem_scores = score_matrix = np.zeros(
                (1 + len(_STEM_LENGTHS), len(windows.texts))
            )
            for row, (window_indices, key_indices) in zip(
                score_matrix, self._look_up(windows)
            ):
                row[window_indices] = self.values[key_indices]
            scores = (
                exact_scores
                + np.max(stem_scores, axis=0)
                - _COST_PER_LETTER * (windows.stops - windows.starts)
            )
            for text_index, start, stop in windows.by_text():
                best_index = start + scores[start:stop].argmax()
                best[text_index] = max(
                    best[text_index], (scores[best_index], windows.spell(best_index))
                )
            # A window that only adds neutral words to a toxic one shares a start or end with a higher-scoring window.
            is_local_max = _is_group_max(scores, windows.firsts) & _is_group_max(
                scores, windows.lasts
            )
            for window_index in np.flatnonzero(
                is_local_max & (exact_scores > 0) & (scores > beyond_chance)
            ):
                significant[windows.texts[window_index]].add(
                    windows.spell(window_index)
                )
        return [
            [
                sorted((others | {window}) - {""})
                for (_, window), others in zip(best, significant)
            ]
        ]

    def _look_up(self, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each key type, yield the indices of the matching windows and of their keys in the table."""
        for window_indices, keys in _hash_windows_and_stems(windows):
            key_indices = np.searchsorted(self.keys, keys)
            matches = np.flatnonzero(key_indices < len(self.keys))
            matches = matches[self.keys[key_indices[matches]] == keys[matches]]
            yield window_indices[matches], key_indices[matches]


def _hash_windows_and_stems(
    windows: Windows,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window indices and hashes, first for whole windows and then for the stems of single words."""
    starts, stops = windows.starts, windows.stops
    # Skip single letters, which have no subsequence features to train on.
    window_indices = np.flatnonzero(stops - starts > 1)
    yield window_indices, windows.hashes(starts[window_indices], stops[window_indices])
    for stem_length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(
            (windows.lasts == windows.firsts + 1) & (stops - starts >= stem_length)
        )
        yield word_indices, ~windows.hashes(
            starts[word_indices], starts[word_indices] + stem_length
        )


def _distinct_keys(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    """Yield the distinct window and stem hashes of each text."""
    for batch in batches:
        for i in range(len(batch)):
            keys = [
                hashes
                for windows in iter_windows(batch[0][i : i + 1], width)
                for _, hashes in _hash_windows_and_stems(windows)
            ]
            yield [pa.chunked_array(keys, pa.int64()).unique()]


def _near_duplicate_keys(texts: pa.Array, width: int) -> list[pa.Array]:
    """Return each text's MinHash over windows of four or more words, which near-duplicates usually share."""
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    for windows in iter_windows(texts, width):
        shingle_indices = np.flatnonzero(windows.lasts - windows.firsts >= 4)
        np.minimum.at(
            min_hashes,
            windows.texts[shingle_indices],
            windows.hashes(
                windows.starts[shingle_indices], windows.stops[shingle_indices]
            ),
        )
    return [pa.array(min_hashes, mask=min_hashes == np.iinfo(np.int64).max)]


def _is_group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_max = np.full(groups.max() + 1, -np.inf)
    np.maximum.at(group_max, groups, values)
    return values == group_max[groups]


def _log_likelihood_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each key's log-likelihood ratio against ``base_rate``, its expected fraction of toxic occurrences.

    A key scores 0 unless it is several times more likely in toxic texts. Otherwise a small but statistically
    significant difference would flag a common word, and with it most of the corpus, as toxic.
    """
    observed_rates = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
    ratios = toxic_counts * np.log(observed_rates / base_rate) + clean_counts * np.log(
        (1 - observed_rates) / (1 - base_rate)
    )
    return np.where(
        toxic_counts * (1 - base_rate)
        >= _MIN_LIKELIHOOD_RATIO * clean_counts * base_rate,
        ratios,
        0,
    )
