"""Substring deduplication: find and remove every window of words that occurs more than once in a corpus.

Each text is parsed with recompression. Three passes then count its symbols across the corpus, each
processing only what the previous pass left unresolved:

1. A passage is a top-level symbol plus the trailing words covered by its windows. If a passage is
   duplicated, so are all its windows, and only one copy moves on to the next pass.
2. An anchor is a symbol interior to a window, so identical windows have identical anchors. If an anchor
   is unique, so are all its windows. This prunes most of a corpus using about one row per eight words.
3. Windows with shared anchors are counted individually.

Passages and windows are compared by 128-bit digest. Counts are partially aggregated before the shuffle
and hot anchors are salted, so even a passage in a third of all documents causes no skew, and no pairs
are enumerated. Texts are shuffled once for the last pass, and again for removal unless few have repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
    chunk_by_size,
)
from linkloom.llm.recompression import Anchoring
from linkloom.llm.rows import (
    add_computed_columns,
    pack_rows,
    map_batches,
    text_or_empty,
)
from linkloom.plans.skew import SHARD_COL, find_hot_keys, lookup_join, salted_join
from linkloom.plans.workspace import Workspace
from linkloom.validation import require_integer

WINDOW_WORDS = 35

_CHUNK_BYTES = 2**19
_KEY_COLUMNS = ["text_hash", "row_hash"]
_DIGEST_COLUMNS = ["high", "low"]
_ANCHOR_TYPE = "struct<name: bigint, first: int, windows: int>"
_PASSAGES_SCHEMA = (
    f"passages array<struct<high: bigint, low: bigint, anchors: array<{_ANCHOR_TYPE}>>>"
)
_WINDOWS_SCHEMA = "high bigint, low bigint, id bigint, first int"
_RUNS_SCHEMA = "runs array<struct<first: int, windows: int>>"
_SPANS_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>"
)


def find_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words, n_removed, repeats`` to each ``doc_id, text`` row; empty input gives empty output.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window_words``
    consecutive words, and is repeated if they also occur at another position in any text, including its
    own. ``repeats`` lists the maximal spans covered by repeated windows, as zero-based, end-exclusive word
    indices, and ``n_removed`` counts their words. Every occurrence is flagged, so no tie-breaking is needed.

    Null and empty texts have no words, and runtime is linear in text length. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. Existing columns with the three output names
    are overwritten; all others are preserved.
    """
    return _with_repeats(docs, window_words, cut=False)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Like :func:`find_repeats`, but also remove repeated words and their trailing whitespace from ``text``.

    Repeats are detected in the input only, not rechecked after removal. Texts without repeats, including
    null and empty ones, are unchanged. A row is kept even if all its words are removed.
    """
    return _with_repeats(docs, window_words, cut=True)


def _with_repeats(docs: DataFrame, width: int, cut: bool) -> DataFrame:
    require_integer("window_words", width, minimum=1)
    # The two hashes form a 128-bit composite key over a row's id and text.
    key_exprs = dict(
        zip(_KEY_COLUMNS, (F.xxhash64("text"), F.xxhash64(F.lit(1), "doc_id", "text")))
    )
    packed = pack_rows(docs, **key_exprs)
    with Workspace(docs.sparkSession) as workspace:
        repeated = _find_repeated_windows(
            packed.select(*_KEY_COLUMNS, text_or_empty("row.text").alias("text")),
            width,
            workspace,
        )
        joined = lookup_join(packed, repeated, _KEY_COLUMNS, "left")
    apply_repeats = partial(_apply_repeats, width=width, cut=cut)
    annotated = add_computed_columns(
        joined,
        text_or_empty("row.text"),
        apply_repeats,
        f"{_SPANS_SCHEMA}, kept string",
        _CHUNK_BYTES,
        F.col("runs"),
    )
    row = F.col("row").withField("text", F.coalesce("kept", "row.text"))
    for name in ("n_words", "n_removed", "repeats"):
        row = row.withField(name, F.col(name))
    return annotated.select(row.alias("row")).select("row.*")


def _find_repeated_windows(
    texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return the key columns and ``runs`` of repeated windows for each text that has repeats."""
    parsed = add_computed_columns(
        texts,
        F.col("text"),
        partial(_parse_passages, width=width),
        _PASSAGES_SCHEMA,
        _CHUNK_BYTES,
    )
    passages = workspace.store(
        parsed.withColumn("id", F.monotonically_increasing_id())
        .selectExpr(*_KEY_COLUMNS, "id", "inline(passages)")
        .selectExpr(
            "*",
            "anchors[0].first AS first",
            "aggregate(anchors.windows, 0, (a, b) -> a + b) AS windows",
        )
    )
    keys = workspace.store(passages.filter("first = 0").select("id", *_KEY_COLUMNS))
    passages = workspace.replace(
        passages, _count_passages(passages.drop(*_KEY_COLUMNS))
    )
    candidates = workspace.store(
        _merge_window_runs(
            _find_shared_anchors(passages.selectExpr("id", "inline(anchors)"))
        )
    )
    confirmed = passages.filter("is_shared").selectExpr(
        "id", "first", "windows", "1 AS weight"
    )
    confirmed = workspace.replace(passages, confirmed)
    # Most long texts have at least one candidate window, so these tables grow with the corpus.
    [hot_keys] = find_hot_keys(keys, _KEY_COLUMNS)
    candidate_texts = salted_join(
        texts,
        candidates.join(keys.hint("merge"), "id").hint("merge"),
        _KEY_COLUMNS,
        hot=hot_keys,
    )
    false_positives = _unique_windows(candidate_texts, width).selectExpr("*", "1", "-1")
    repeated = _merge_window_runs(
        confirmed.union(candidates.selectExpr("id", "inline(runs)", "1")).union(
            false_positives
        )
    )
    # Duplicate rows share a key and have identical results, so it is safe to keep any one of them.
    return (
        repeated.join(keys.hint("merge"), "id")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.first("runs").alias("runs"))
    )


def _count_passages(passages: DataFrame) -> DataFrame:
    """Return ``id, first, windows, is_shared, anchors``, keeping anchors for only one copy of each passage."""
    position = F.struct("id", "first")
    counts = passages.groupBy(*_DIGEST_COLUMNS).agg(
        F.count("*").alias("copies"), F.min(position).alias("earliest")
    )
    joined = lookup_join(
        passages, counts.filter("copies > 1").drop("copies"), _DIGEST_COLUMNS, "left"
    )
    is_shared = F.col("earliest").isNotNull()
    anchors = F.when(~is_shared | (F.col("earliest") == position), F.col("anchors"))
    return joined.select(
        "id", "first", "windows", is_shared.alias("is_shared"), anchors.alias("anchors")
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return ``id, first, windows`` and a ``weight`` of 1 for each window range with a non-unique anchor."""
    [hot_keys] = find_hot_keys(anchors, ["name"])
    # An anchor sampled as a hot key is always shared, so there is no need to sum counts across its shards.
    is_shared = (F.count("*").over(Window.partitionBy("name", SHARD_COL)) > 1) | (
        hot_keys.shard_count() > 1
    )
    shared = (
        hot_keys.spread(anchors, ["id", "first"])
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
    )
    return shared.selectExpr("id", "first", "windows", "1 AS weight")


def _unique_windows(suspects: DataFrame, width: int) -> DataFrame:
    """Return ``id, first`` for each window that occurs only once among the ``id, text, runs`` candidates.

    Selecting unique windows avoids a join back to the occurrences: a single-row group identifies its row.
    """
    windows = map_batches(
        suspects.select("id", "text", "runs"),
        partial(_digest_windows, width=width),
        _WINDOWS_SCHEMA,
    )
    counts = windows.groupBy(*_DIGEST_COLUMNS).agg(
        F.count("*").alias("copies"), *(F.min(c).alias(c) for c in ("id", "first"))
    )
    return counts.filter("copies = 1").select("id", "first")


def _merge_window_runs(marks: DataFrame) -> DataFrame:
    """Merge ``id, first, windows, weight`` intervals into ``id, runs``: maximal runs with positive total weight."""
    grouped = marks.groupBy("id").agg(
        F.collect_list(F.struct("first", "windows", "weight")).alias("marks")
    )
    return (
        add_computed_columns(
            grouped, F.col("marks"), _sweep_intervals, _RUNS_SCHEMA, _CHUNK_BYTES
        )
        .filter("size(runs) > 0")
        .drop("marks")
    )


def _sweep_intervals(marks: pa.Array) -> list[pa.Array]:
    first, window_counts, weight = (
        field.to_numpy() for field in marks.flatten().flatten()
    )
    starts = (marks.value_parent_indices().to_numpy() << 32) + first
    endpoints, endpoint_indices = np.unique(
        np.append(starts, starts + window_counts), return_inverse=True
    )
    is_positive = (
        np.cumsum(np.bincount(endpoint_indices, np.append(weight, -weight))) > 0
    )
    starts, stops = endpoints[np.diff(is_positive, prepend=False)].reshape(-1, 2).T
    runs = pa.StructArray.from_arrays(
        [starts % 2**32, stops - starts], ["first", "windows"]
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, np.arange(len(marks) + 1)), runs
        )
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets of the texts within it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    words = tokens.filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    return (
        hashes.take(words.indices.to_numpy()),
        lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[token_lists.offsets],
    )


def _digest_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the high and low halves of a 128-bit digest for each word range."""
    view = memoryview(word_hashes)
    slices = map(view.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slices)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _parse_passages(texts: pa.Array, width: int) -> list[pa.Array]:
    word_hashes, offsets = _hash_words(texts)
    anchoring = Anchoring.of(word_hashes, offsets, width)
    relative_starts = (
        anchoring.firsts
        - offsets[np.searchsorted(offsets, anchoring.firsts, "right") - 1]
    )
    anchor_hashes = anchoring.names.view(np.int64)
    anchors = pa.StructArray.from_arrays(
        [anchor_hashes, relative_starts, anchoring.windows],
        ["name", "first", "windows"],
    )
    starts = anchoring.firsts[anchoring.passages[:-1]]
    stops = (anchoring.firsts + anchoring.windows)[anchoring.passages[1:] - 1]
    columns = [
        *_digest_ranges(word_hashes, starts, stops + width - 1),
        pa.ListArray.from_arrays(anchoring.passages, anchors),
    ]
    passages = pa.StructArray.from_arrays(columns, [*_DIGEST_COLUMNS, "anchors"])
    return [pa.ListArray.from_arrays(np.searchsorted(starts, offsets), passages)]


def _digest_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    for batch in batches:
        for chunk in chunk_by_size(batch["text"], _CHUNK_BYTES):
            ids, texts, runs = batch[chunk].columns
            word_hashes, offsets = _hash_words(texts)
            run_starts, window_counts = (
                field.to_numpy() for field in runs.flatten().flatten()
            )
            row_indices = np.repeat(
                runs.value_parent_indices().to_numpy(), window_counts
            )
            relative_starts = concat_ranges(run_starts, window_counts)
            starts = offsets[row_indices] + relative_starts
            yield [
                *_digest_ranges(word_hashes, starts, starts + width),
                ids.take(row_indices),
                relative_starts,
            ]


def _apply_repeats(texts: pa.Array, runs: pa.Array, width: int, cut: bool) -> list:
    """Return each text's word count, repeated word count, repeated spans and cleaned text (null if unchanged)."""
    data, byte_offsets = unpack_bytes(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    can_start_word = np.append(True, is_whitespace)
    can_start_word[byte_offsets] = True
    word_starts = np.append(
        np.flatnonzero(can_start_word[:-1] & ~is_whitespace), len(data)
    )
    word_offsets = np.searchsorted(word_starts, byte_offsets)

    starts, window_counts = (field.to_numpy() for field in runs.flatten().flatten())
    row_indices = runs.value_parent_indices().to_numpy()
    stops = starts + window_counts + width - 1
    # Disjoint window runs can still cover adjacent or overlapping words, so merge their spans.
    is_boundary = np.ones(len(row_indices) + 1, bool)
    is_boundary[1:-1] = (row_indices[1:] != row_indices[:-1]) | (
        starts[1:] > stops[:-1]
    )
    row_indices = row_indices[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    repeats = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, stops], ["start", "end"])
    )

    cleaned_texts = pa.nulls(len(texts), pa.string())
    if cut:
        gap_starts = word_starts[word_offsets[row_indices] + starts]
        gap_lengths = (
            np.minimum(
                word_starts[word_offsets[row_indices] + stops],
                byte_offsets[row_indices + 1],
            )
            - gap_starts
        )
        remaining = pack_bytes(
            np.delete(data, concat_ranges(gap_starts, gap_lengths)),
            byte_offsets - lengths_to_offsets(gap_lengths)[span_offsets],
        )
        cleaned_texts = pc.if_else(
            np.diff(span_offsets) > 0, remaining.cast(pa.string()), cleaned_texts
        )
    return [
        np.diff(word_offsets),
        np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        repeats,
        cleaned_texts,
    ]
