import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.hashed_ngrams import hashed_ngrams
from linkloom.llm.importance import (
    sample_documents,
    fit_importance_model,
    resample,
    add_importance_weights,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

WEIGHTED_DOC_SCHEMA = "doc_id bigint, n_words bigint, weight bigint"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def checksums(text, orders=(1, 2, 3)):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[n : n + order]))
        for order in orders
        for n in range(len(words) - order + 1)
    ]


def reference_gumbel_noise(doc_id):
    digest = hashlib.sha256(
        b"42" if doc_id is None else f"42:{doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def expected_sample(rows, target_texts, percent=5):
    """Compute ``doc_id, n_features, weight, score, rank`` for each ``doc_id, text`` row by brute force."""
    features = [[checksum % 10_000 for checksum in checksums(text)] for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        checksum % 10_000 for text in target_texts for checksum in checksums(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * source_total / ((source_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights = [
        sum(log_ratios[bucket] for bucket in doc_features) for doc_features in features
    ]
    scores = [
        weight + reference_gumbel_noise(doc_id)
        for weight, (doc_id, _) in zip(weights, rows)
    ]
    eligible = [
        n for n, (_, text) in enumerate(rows) if len(tokenize_words(text)) >= 20
    ]
    eligible.sort(key=lambda n: (-scores[n], rows[n][0] is None, rows[n][0]))
    ranks = {
        n: rank
        for rank, n in enumerate(eligible[: percent * len(eligible) // 100], start=1)
    }
    return [
        (rows[n][0], len(features[n]), weights[n], scores[n], ranks.get(n))
        for n in range(len(rows))
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abZ9É_ \n\x00🙂", max_size=20), max_size=5))
def test_hashed_ngrams_match_reference_checksums(texts):
    sliced = pa.array(["skipped words", *texts], pa.string())[1:]
    for order, (hashes, indices, offsets) in enumerate(
        hashed_ngrams(sliced, 4), start=1
    ):
        actual = [
            hashes[indices[start:stop]].tolist()
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [checksums(text, [order]) for text in texts]


def test_hashed_ngrams_handle_words_of_any_length():
    text = " , ".join(
        "xyz"[length % 3] * length for length in [*range(1, 1_200), 3_000_000, 5, 1]
    )
    actual = [
        hashes[indices].tolist()
        for hashes, indices, _ in hashed_ngrams(pa.array([text]), 3)
    ]
    assert actual == [checksums(text, [order]) for order in (1, 2, 3)]


def test_edge_case_weights_and_ranks_match_brute_force(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 15 + n % 30) for n in range(150)),
        generate_text(0, 250_000),
    ]
    rows = [*enumerate(texts), (None, texts[30]), (40, texts[40])]
    target_texts = [None, "", *texts[20:45]]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "weight", "score", "bid", "place"
    )
    sampled_df = sample_documents(
        add_importance_weights(
            docs_df,
            fit_importance_model(docs_df, create_documents_df(spark, target_texts)),
        ),
        percent=40,
    )
    actual = sampled_df.select(
        "doc_id", "n_features", "weight", "score", "rank"
    ).collect()
    assert_same_rows(actual, expected_sample(rows, target_texts, percent=40))
    assert sampled_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_conflicting_columns_preserved(
        sampled_df.withColumn("rank", sampled_df["place"])
    )


def test_breaks_ties_by_smallest_id(spark):
    rows = [
        (doc_id, 20, 7 - reference_gumbel_noise(doc_id))
        for doc_id in (5, None, 3, 9, 3, 1)
    ] + [(0, 19, 10**6), (2, 20, None)]
    ranked_rows = (
        sample_documents(create_df(spark, rows, WEIGHTED_DOC_SCHEMA), percent=84)
        .select("doc_id", "rank")
        .collect()
    )
    assert_same_rows(
        ranked_rows,
        [(1, 1), (3, 2), (3, 3), (5, 4), (9, 5), (None, None), (0, None), (2, None)],
    )


def test_samples_documents_in_proportion_to_weights(spark):
    # Odd IDs are four times as likely to be sampled.
    weighted_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "20 AS n_words", "id % 2 * 1386 AS weight"
    )
    sampled_df = sample_documents(weighted_df, percent=1)
    ranked_rows = sampled_df.filter("rank IS NOT NULL").orderBy("rank").collect()
    assert ranked_rows == sampled_df.orderBy(-sampled_df["score"], "doc_id").take(2_000)
    assert sum(row.doc_id % 2 for row in ranked_rows) / len(
        ranked_rows
    ) == pytest.approx(0.8, abs=0.03)


def test_resample_selects_documents_similar_to_target(spark):
    texts = [
        generate_text(n, 60, "sch en ung" if n % 10 == 0 else "ba ne ri")
        for n in range(200)
    ]
    sampled_rows = resample(
        create_documents_df(spark, texts),
        create_documents_df(spark, [generate_text(-1, 5_000, "sch en ung")]),
    ).collect()
    assert len(sampled_rows) == 10 and all(
        row.doc_id % 10 == 0 and row.text == texts[row.doc_id] for row in sampled_rows
    )


def test_handles_empty_inputs(spark):
    assert (
        resample(
            create_documents_df(spark, []), create_documents_df(spark, ["some words"])
        ).collect()
        == []
    )
    sampled_df = resample(
        create_documents_df(spark, [generate_text(1, 30)]),
        create_documents_df(spark, []),
        percent=100,
    )
    actual = sampled_df.select(
        "doc_id", "n_features", "weight", "score", "rank"
    ).collect()
    assert_same_rows(
        actual, expected_sample([(0, generate_text(1, 30))], [], percent=100)
    )
