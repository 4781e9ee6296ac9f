import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm.lattice import PieceTrie
from linkloom.llm.pieces import PieceModel
from linkloom.llm.segmentation import decode_ids, sample_segmentations
from linkloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 50),
    generate_text(2, 500_000),
    "ab" * 5_000,
    " " * 1_000,
    "𓀀 byte fallback",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(model)


def all_segmentations(model, text, alpha):
    """Return the probability of each segmentation of ``text``. Every character must be in the vocabulary."""
    scores = PieceTrie(model, alpha).scores
    pieces = model.spellings.to_pylist()
    piece_to_id = {
        pieces[piece_id]: piece_id for piece_id in model.ordinary_ids.tolist()
    }

    def enumerate_segmentations(suffix):
        prefixes = [
            suffix[:length]
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in enumerate_segmentations(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(scores[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".encode())
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_token_counts_match_sentencepiece(spark, model):
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, TEXTS), "n_tokens")
    )
    assert collect_by_id(counts_df, "n_tokens") == {
        n: len(model.processor.encode(text or "")) for n, text in enumerate(TEXTS)
    }
    assert_conflicting_columns_preserved(counts_df)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁\r\n\t.,;)-=aeinst0é日"), min_size=1))
def test_pre_tokenization_preserves_token_counts(model, counter, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(model.processor.encode(text)) for text in texts
    ]


def test_in_vocabulary_pre_tokens_skip_merging(counter, monkeypatch):
    merge_inputs = []
    monkeypatch.setattr(
        counter,
        "_merged_lengths",
        lambda pre_tokens: merge_inputs.extend(pre_tokens.to_pylist()) or 3,
    )
    assert counter.count(pa.array(["the house, the tolubane tolubane"])).tolist() == [
        10
    ]
    assert merge_inputs == [b" tolubane"]


def test_samples_are_distinct_and_decode_to_original_text(spark, model):
    sampled_df = sample_segmentations(
        with_conflicting_columns(create_documents_df(spark, TEXTS), "segmentations"),
        samples=3,
    )
    assert_conflicting_columns_preserved(sampled_df)
    rows = (
        decode_ids(sampled_df.select("doc_id", F.inline("segmentations")))
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        assert (
            row["decoded"]
            == model.processor.decode(row["ids"])
            == (TEXTS[row["doc_id"]] or "").replace("▁", " ")
        )
        assert row["round_trip"] and -math.inf < row["log_inclusion"] <= 0
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row["doc_id"], tuple(row["ids"])) for row in rows}
    )
    assert distinct_counts.total() == len(rows)
    assert [
        distinct_counts[TEXTS.index(text)] for text in (None, "", "a", *TEXTS[-5:])
    ] == [1, 1, 2, 3, 3, 3, 3, 3]


def test_exhaustive_sampling_returns_all_segmentations_with_probabilities(spark, model):
    probs = all_segmentations(model, "the cat sat.", 0.5)
    samples = (
        sample_segmentations(
            create_documents_df(spark, ["the cat sat."]), len(probs) + 5
        )
        .first()
        .segmentations
    )
    assert len(samples) == len(probs) > 100
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(probs)
    assert {sample.log_inclusion for sample in samples} == {0.0}


def test_sample_distribution_matches_sampling_without_replacement(spark, model):
    probs = all_segmentations(model, "a to", 0.1)
    num_rows = 20_000
    sampled_df = sample_segmentations(
        create_documents_df(spark, ["a to"] * num_rows), samples=3, alpha=0.1
    )
    draws = sampled_df.toArrow()["segmentations"].to_pylist()
    pair_counts = Counter(
        (tuple(first["ids"]), tuple(second["ids"])) for first, second, _ in draws
    )
    for first in probs:
        for second in probs.keys() - {first}:
            expected = num_rows * probs[first] * probs[second] / (1 - probs[first])
            assert (
                abs(pair_counts[first, second] - expected)
                <= 4.5 * math.sqrt(expected) + 2
            )
    estimates = [
        sum(math.exp(s["log_prob"] - s["log_inclusion"]) * len(s["ids"]) for s in draw)
        for draw in draws
    ]
    assert np.mean(estimates) == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.02
    )


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark):
    rows = [
        (1, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (None, generate_text(1, 80)),
        (3, generate_text(3, 40)),
    ]
    baseline = collect_by_id(
        sample_segmentations(create_df(spark, rows).coalesce(1)), "segmentations"
    )
    repartitioned_rows = sample_segmentations(
        create_df(spark, rows[::-1] * 2).repartition(3)
    ).collect()
    assert len(repartitioned_rows) == 8 and all(
        row.segmentations == baseline[row.doc_id] for row in repartitioned_rows
    )
    assert baseline[1] != baseline[2] != baseline[None]
    assert (
        collect_by_id(
            sample_segmentations(create_df(spark, rows), seed=1), "segmentations"
        )[1]
        != baseline[1]
    )


def test_decoding_handles_special_and_invalid_ids(spark, model):
    hello_ids = model.processor.encode("héllo 𓀀")
    valid_sequences = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        [*hello_ids, 0],
        [int(model.byte_ids[0xFF])],
    ]
    sequences = [*valid_sequences, None, [5, None], [-1], [32_000]]
    decoded = collect_by_id(
        decode_ids(
            create_df(spark, enumerate(sequences), "doc_id bigint, ids array<bigint>")
        ),
        "decoded",
    )
    assert [decoded[n] for n in range(len(sequences))] == [
        *map(model.processor.decode, valid_sequences),
        *[None] * 4,
    ]


def test_long_text_without_whitespace_round_trips(spark):
    text = "".join(np.random.default_rng(0).choice(list("acgt"), 1_000_000))
    sampled_df = sample_segmentations(create_documents_df(spark, [text])).selectExpr(
        "doc_id", "segmentations[1].ids AS ids"
    )
    [row] = decode_ids(sampled_df).select("decoded").collect()
    assert row.decoded == text


def test_decoding_preserves_other_columns_and_handles_empty_input(spark):
    df = with_conflicting_columns(
        create_df(spark, [([],)], "ids array<int>"), "decoded"
    )
    assert (
        decode_ids(df).first().decoded == "" and decode_ids(df.limit(0)).collect() == []
    )
    assert_conflicting_columns_preserved(decode_ids(df))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_documents_df(spark, [])).collect()
        == sample_segmentations(create_documents_df(spark, [])).collect()
        == []
    )
