import re
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import repeats
from linkloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from linkloom.llm.recompression import Anchoring, Parse
from linkloom.llm.repeats import find_repeats, remove_repeats
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

WHITESPACE = " \t\n\x0b\x0c\r"
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@st.composite
def repetitive_texts(draw):
    """Generate lists of word IDs by concatenating a few recurring fragments from a small vocabulary."""
    fragments = draw(
        st.lists(
            st.lists(st.integers(0, draw(st.integers(0, 5))), max_size=25),
            min_size=1,
            max_size=4,
        )
    )
    return draw(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=6).map(
                lambda parts: sum(parts, [])
            ),
            max_size=4,
        )
    )


def named(texts):
    words = [word for text in texts for word in text]
    return (
        words,
        mix64(np.array(words, np.uint64) + 1),
        lengths_to_offsets(np.array([len(text) for text in texts], int)),
    )


def expected_deduplicated_rows(rows, width):
    """Yield ``(doc_id, text, n_words, n_removed, repeats)`` for each ``(doc_id, text)`` row using brute force."""
    tokenized_docs = [
        re.findall(f"([^{WHITESPACE}]+)([{WHITESPACE}]*)", text or "")
        for _, text in rows
    ]
    words = [tuple(word for word, _ in tokens) for tokens in tokenized_docs]
    windows = [
        [doc_words[n : n + width] for n in range(len(doc_words) - width + 1)]
        for doc_words in words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), tokens, doc_windows in zip(rows, tokenized_docs, windows):
        repeated_positions = {
            n + offset
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        runs = [
            [n for _, n in run]
            for _, run in groupby(
                enumerate(sorted(repeated_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        if repeated_positions:
            retained_tokens = (
                "".join(token)
                for n, token in enumerate(tokens)
                if n not in repeated_positions
            )
            text = re.match(f"[{WHITESPACE}]*", text)[0] + "".join(retained_tokens)
        yield doc_id, text, len(tokens), len(repeated_positions), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_dedup_matches_reference(spark, rows, width):
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            create_df(spark, rows), "n_words", "runs", "text_hash", "kept"
        ),
        width,
    )
    actual = deduplicated_df.select(
        "doc_id", "text", "n_words", "n_removed", "repeats"
    ).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.repeats))) for row in actual],
        expected_deduplicated_rows(rows, width),
    )
    assert_conflicting_columns_preserved(deduplicated_df)


@hypothesis_settings
@given(repetitive_texts().filter(any))
def test_identical_contexts_produce_identical_symbols(texts):
    words, word_hashes, offsets = named(texts)
    parse = Parse(word_hashes, offsets)
    expansions = {}
    for _ in parse.rounds(6):
        symbols = set(
            zip(*(column.tolist() for column in vars(parse.symbols).values()))
        )
        for symbol_hash, start, stop, low, high in symbols:
            assert (
                expansions.setdefault(symbol_hash, words[start:stop])
                == words[start:stop]
            )
            positions = [
                n
                for doc_start, doc_end in zip(offsets, offsets[1:])
                for n in range(doc_start, doc_end - (high - low) + 1)
            ]
            shifts = (
                [
                    n - low
                    for n in positions
                    if words[n : n + high - low] == words[low:high]
                ]
                if low in positions
                else []
            )
            assert all(
                (symbol_hash, start + shift, stop + shift, low + shift, high + shift)
                in symbols
                for shift in shifts
            )


@hypothesis_settings
@given(repetitive_texts(), st.integers(1, 40))
def test_identical_windows_share_anchor_hash_across_distinct_runs(texts, width):
    words, word_hashes, offsets = named(texts)
    anchoring = Anchoring.of(word_hashes, offsets, width)
    runs_by_window = defaultdict(list)
    starts = concat_ranges(anchoring.firsts, anchoring.windows).tolist()
    assert starts == [
        n
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for n in range(doc_start, doc_end - width + 1)
    ]
    for start, run_id in zip(
        starts, np.repeat(np.arange(len(anchoring.names)), anchoring.windows)
    ):
        runs_by_window[tuple(words[start : start + width])].append(run_id)
    assert all(
        len(set(run_ids)) == len(run_ids) and len(set(anchoring.names[run_ids])) == 1
        for run_ids in runs_by_window.values()
    )


def test_injected_repeats_and_edge_case_rows_match_brute_force(spark):
    at_threshold = generate_text(-1, 35)
    below_threshold = generate_text(-2, 34)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{at_threshold} {generate_text(3, 50)} {below_threshold}",
        f" \n{generate_text(4, 9)} x {at_threshold.replace(' ', WHITESPACE)} y {below_threshold} z {generate_text(5, 80)}\n",
        f"{generate_text(6, 40)} {at_threshold.upper()} {at_threshold.replace(' ', '\xa0', 1)}",
        f"{generate_text(7, 60)} within {generate_text(7, 60)}",
        f"{generate_text(8, 120_000)} {at_threshold}{WHITESPACE}",
        "once " * 35,
        "twice " * 36,
        "to and fro " * 13,
        " ".join("ab"[n.bit_count() % 2] for n in range(4_096)),
    ]
    null_or_duplicate_id_rows = [
        (None, generate_text(9, 40)),
        (None, generate_text(10, 40)),
        (50, generate_text(11, 40)),
        (50, generate_text(11, 40)),
        (50, "other"),
    ]
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *null_or_duplicate_id_rows], 35
    )


@pytest.mark.parametrize("width", [1, 12])
def test_duplicates_near_duplicates_and_frequent_passages_match_brute_force(
    spark, as_if_large, width
):
    rng = Random(width)
    original_words = generate_text(1, 400).split()

    def generate_near_duplicate():
        return " ".join(
            word if rng.random() > 0.02 else generate_text(rng.random(), 1)
            for word in original_words
        )

    low_entropy_texts = [" ".join(rng.choices("ab", k=80)) for _ in range(20)]
    shared_passage_texts = [
        f"{generate_text(n, n)} {generate_text(2, 60)} {generate_text(100 + n, 30)}"
        for n in range(3, 33)
    ]
    texts = [
        *[generate_text(0, 200)] * 40,
        *(generate_near_duplicate() for _ in range(20)),
        *low_entropy_texts,
        *shared_passage_texts,
    ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), width)


def test_few_windows_are_counted_individually(spark, monkeypatch):
    window_counts = []
    unique_windows = repeats._unique_windows

    def spy_unique_windows(candidates_df, width):
        window_counts.append(
            candidates_df.selectExpr("inline(runs)").groupBy().sum("windows").first()[0]
        )
        return unique_windows(candidates_df, width)

    monkeypatch.setattr(repeats, "_unique_windows", spy_unique_windows)
    texts = [
        f"{generate_text(n, 1_000)} a{n} {generate_text(-100, 3_000)} z{n}"
        for n in range(20)
    ] + [generate_text(99, 4_000)] * 10
    repeats_df = find_repeats(create_documents_df(spark, texts))
    assert collect_by_id(repeats_df, "repeats") == {
        n: [(1_001, 4_001) if n < 20 else (0, 4_000)] for n in range(30)
    }
    assert collect_by_id(repeats_df, "text") == dict(enumerate(texts))
    assert window_counts[0] < 0.05 * 4_000 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
