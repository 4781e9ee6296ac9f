"""Detect benchmark contamination in training documents using only built-in Spark functions.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it
is shorter. A single scan checks every document window against a broadcast set of benchmark window hashes.
Only candidate matches are materialised as strings, verified by exact match, and shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.rows import pack_rows, document_key
from linkloom.plans.skew import broadcast_bytes, lookup_join
from linkloom.plans.workspace import Workspace, measure, store
from linkloom.validation import require_integer

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

# All ASCII characters except letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_SLOT = 16
# Offsets of the 6-bit hash fields that select which bits to set in a Bloom filter slot.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, hit_words, item_ids, contaminated`` for each input row, if any.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.
    ``hit_words`` holds the zero-based positions of words in any matched window, and ``item_ids`` lists the
    matching items. A document is contaminated if at least one in ``words_per_hit`` of its words is matched.

    Null and empty texts have no words and are clean, as are all texts if the benchmark is empty. Text length
    is unlimited. Duplicate rows are preserved, and different texts with the same id or a null id are evaluated
    separately. An item with a null id still produces matches but is omitted from ``item_ids``.
    """
    is_contaminated = _is_contaminated(words_per_hit).alias("contaminated")
    with Workspace(docs.sparkSession) as workspace:
        rows, hits, item_sets = _scan_for_overlap(
            docs, benchmark, window_words, workspace
        )
        hits = workspace.store(hits)
        matched_items = lookup_join(
            hits.select("key", F.explode("owners").alias("owners")),
            item_sets,
            ["owners"],
        )
        item_ids = matched_items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        report = lookup_join(
            store(rows),
            hits.select("key", "hit_words").join(item_ids, "key"),
            ["key"],
            "left",
        )
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )
    return report.select(
        "key.doc_id",
        "n_words",
        F.size("hit_words").alias("n_hit"),
        "hit_words",
        "item_ids",
        is_contaminated,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows flagged by :func:`contamination_report`, leaving the rest unchanged, including duplicates."""
    is_contaminated = _is_contaminated(words_per_hit)
    with Workspace(docs.sparkSession) as workspace:
        hits = _scan_for_overlap(docs, benchmark, window_words, workspace).hits
        clean_docs = lookup_join(
            pack_rows(docs, key=document_key()),
            hits.filter(is_contaminated).select("key"),
            ["key"],
            "left_anti",
        )
    return clean_docs.select("row.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``.

    Texts without matches, including null and empty ones, are unchanged. Text length is unlimited and overlapping
    windows are merged. All rows, including duplicates, and other columns are kept. Empty input gives empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        hits = _scan_for_overlap(docs, benchmark, window_words, workspace).hits
        unmatched_positions = hits.selectExpr(
            "key", "array_except(sequence(0, n_words - 1), hit_words) AS spared"
        )
        joined = lookup_join(
            pack_rows(docs, key=document_key()), unmatched_positions, ["key"], "left"
        )
    text = F.col("row.text")
    has_hits = F.col("spared").isNotNull()
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # Bind the tokens to a lambda variable so the regex runs once per text, not once per word.
    unmatched_tokens = F.transform(
        F.array(tokens),
        lambda token_array: F.transform("spared", lambda i: token_array[i]),
    )[0]
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(unmatched_tokens, ""),
    )
    row = F.col("row").withField("text", F.when(has_hits, cleaned_text).otherwise(text))
    return joined.select(row.alias("row")).select("row.*")


def _is_contaminated(words_per_hit: int) -> Column:
    require_integer("words_per_hit", words_per_hit, minimum=1)
    return F.expr(
        f"size(hit_words) > 0 AND {words_per_hit}L * size(hit_words) >= n_words"
    )


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


class _OverlapScan(NamedTuple):
    """Scan output: ``key, n_words`` per row, and ``key, n_words, hit_words, owners`` per distinct matched row.

    Each set of items is identified by a 128-bit fingerprint, so boilerplate shared by many items costs no more
    than any other window. ``hits`` references these fingerprints, and ``owners, item_id`` maps them to items.
    """

    rows: DataFrame
    hits: DataFrame
    owners: DataFrame


def _scan_for_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, workspace: Workspace
) -> _OverlapScan:
    require_integer("window_words", window_words, minimum=1)
    item_windows = workspace.store(_build_benchmark_windows(benchmark, window_words))
    fingerprint_expr = "struct(bit_xor(xxhash64(item_id)) AS high, bit_xor(xxhash64(1, item_id)) AS low) AS owners"
    windows = item_windows.groupBy("phrase", "length", "hash").agg(
        F.expr(fingerprint_expr)
    )
    windows, metrics = measure(
        workspace.store, windows, count="count(*)", lengths="collect_set(length)"
    )
    lengths = sorted(metrics["lengths"] or [window_words])
    candidates = workspace.store(
        _filter_candidate_windows(
            _build_document_windows(docs, lengths),
            windows,
            int(metrics["count"]),
            lengths[0],
        )
    )
    verified = lookup_join(
        candidates.filter("phrase IS NOT NULL"), windows.drop("hash"), ["phrase"]
    )
    positions_expr = "sequence(start, start + length - 1)"
    hits = verified.groupBy("key", "n_words").agg(
        F.expr(
            f"sort_array(array_distinct(flatten(collect_set({positions_expr})))) AS hit_words"
        ),
        F.collect_set("owners").alias("owners"),
    )
    item_sets = item_windows.join(
        windows.groupBy("owners").agg(F.min("phrase").alias("phrase")), "phrase"
    )
    return _OverlapScan(
        candidates.filter("is_first").select("key", "n_words"),
        hits,
        item_sets.select("owners", "item_id"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows as ``item_id, phrase, length, hash``."""
    return (
        benchmark.select("item_id", _words().alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {window_words}, 0))) AS start",
        )
        .selectExpr("item_id", f"slice(words, start + 1, {window_words}) AS run")
        .filter("size(run) > 0")
        .selectExpr(
            "item_id",
            "array_join(run, ' ') AS phrase",
            "size(run) AS length",
            "xxhash64(transform(run, word -> xxhash64(word))) AS hash",
        )
        .distinct()
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per document, window length and offset. Texts shorter than the window use only offset 0."""
    return (
        docs.select(document_key().alias("key"), _words().alias("words"))
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .withColumn("length", F.explode(F.lit(lengths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
        )
        .selectExpr(
            "key",
            "words",
            "start",
            "length",
            "xxhash64(slice(hashes, start + 1, length)) AS hash",
        )
    )


def _filter_candidate_windows(
    doc_windows: DataFrame, benchmark_windows: DataFrame, count: int, min_length: int
) -> DataFrame:
    """Return ``key, n_words, is_first, start, phrase`` for windows that may match one of ``count`` benchmark hashes.

    Each document's first window of ``min_length`` words is always included, with a null phrase unless it is
    a candidate, so the same scan also reports clean documents.

    The broadcast set uses one slot per hash if that fits the size limit. Otherwise hashes share slots
    as in a Bloom filter, which adds false positives to verify but no false negatives.
    """
    max_slots = max(broadcast_bytes(doc_windows.sparkSession) // _BYTES_PER_SLOT, 1)
    slot = F.col("hash") if count <= max_slots else F.pmod("hash", F.lit(max_slots))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    bloom_filter = F.broadcast(
        benchmark_windows.groupBy(slot.alias("slot")).agg(
            F.expr(f"bit_or({bitmask}) AS known")
        )
    )
    is_candidate = f"(known | {bitmask}) = known"
    is_first = f"start = 0 AND length = {min_length}"
    phrase_expr = f"if({is_candidate}, array_join(slice(words, start + 1, length), ' '), NULL) AS phrase"
    return (
        doc_windows.withColumn("slot", slot)
        .join(bloom_filter, "slot", "left")
        .filter(f"{is_candidate} OR {is_first}")
        .selectExpr(
            "key",
            "size(words) AS n_words",
            f"{is_first} AS is_first",
            "start",
            phrase_expr,
        )
    )
