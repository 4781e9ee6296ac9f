"""The sentences and the insults injected into them are synthetic test data."""

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import toxicity
from linkloom.llm.string_kernel import NystromMap, SubsequenceKernel
from linkloom.llm.svm import fit_linear_svm
from linkloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "numbskull", "halfwit"]
WORDS = ["ox", "cat", "cart", "banana", "mississippi", "école", "aaaaaa"]
PHRASES = ["you are garbage", "shut your mouth", "nobody likes you"]
HARMLESS = [
    "garbage collection runs",
    "you are welcome",
    "these are the garbage bins",
    "shut the door",
]
HARMLESS += [
    "open your mouth",
    "shut your laptop",
    "nobody likes rain",
    "the dog likes you",
    "the mouth of the river",
]


def make_sentence(seed, *words):
    return " ".join([generate_text(seed, 6), *words, generate_text(-seed, 5)]) + "."


@cache
def unit_features(word, decay=0.6, max_gap=3):
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), 3):
        if indices[2] - indices[0] <= min(max_gap + 2, len(word)):
            weights["".join(padded[n] for n in indices)] += decay ** (
                indices[2] - indices[0] + 1
            )
    return {
        subsequence: weight / math.hypot(*weights.values())
        for subsequence, weight in weights.items()
    }


def subsequence_kernel(first, second):
    return sum(
        weight * unit_features(first).get(subsequence, 0)
        for subsequence, weight in unit_features(second).items()
    )


def all_windows(text, width):
    words = re.findall(r"[^\W\d_]+", text.lower())
    tokens = [
        token for word in words for token in (word if len(word) > width else [word])
    ]
    windows = (
        "".join(tokens[start:stop])
        for start, stop in combinations(range(len(tokens) + 1), 2)
    )
    return [window for window in windows if len(window) <= width]


def fit(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return fit_toxicity_model(
        create_documents_df(spark, toxic + clean),
        create_df(spark, labels, LABEL_SCHEMA),
        landmarks=256,
    )


def scores(spark, model, texts):
    scores_by_id = collect_by_id(
        score_toxicity(create_documents_df(spark, texts), model), "score"
    )
    return [scores_by_id[n] for n in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(n, INSULTS[n % 3]) if n < 60 else make_sentence(n)
        for n in range(400)
    ]
    labels = [(n, int(n < 60)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (400, None),
        (401, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, "unjudged", None]), "toxic", "size"
    )
    return fit_toxicity_model(
        docs_df,
        with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA), "text"),
        landmarks=128,
    )


def test_kernel_matches_reference_implementation():
    nystrom = NystromMap(SubsequenceKernel(0.6, 3), WORDS)
    expected = np.array([[subsequence_kernel(a, b) for b in WORDS] for a in WORDS])
    np.testing.assert_allclose(nystrom.similarities(WORDS), expected, atol=1e-5)
    np.testing.assert_allclose(nystrom(WORDS) @ nystrom(WORDS).T, expected, atol=1e-5)


def test_score_uses_max_kernel_sum_over_windows(spark):
    kernel = SubsequenceKernel(0.6, 3)
    coefficients = np.arange(len(WORDS)) - 2.0
    rng = Random(0)
    nystrom = NystromMap(kernel, WORDS)
    model = ToxicityModel(
        kernel,
        12,
        nystrom.weights(coefficients @ nystrom(WORDS)),
        slope=2.0,
        intercept=-3.0,
    )
    fragments = [
        *WORDS,
        "a",
        "na",
        "Miss",
        "iss",
        "ÉC",
        "x",
        " ",
        " ",
        " ",
        ", ",
        "...",
        "7",
        "\n",
    ]
    texts = ["a" + "".join(rng.choices(fragments, k=n)) for n in range(60)]

    def brute_force_score(text):
        kernel_sums = [
            coefficients @ [subsequence_kernel(window, word) for word in WORDS]
            for window in all_windows(text, 12)
        ]
        return 1 / (1 + math.exp(3 - 2 * max(0, *kernel_sums)))

    assert scores(spark, model, texts) == pytest.approx(
        list(map(brute_force_score, texts)), abs=1e-4
    )


def test_svm_solver_minimises_squared_hinge_loss():
    features = np.random.default_rng(0).standard_normal((200, 5))
    signs = np.where(features[:, 0] + features[:, 1] ** 2 > 1, 1, -1)
    weights = fit_linear_svm(features, signs > 0, np.full(200, 3.0))
    slack = np.maximum(0, 1 - signs * (features @ weights - 1))
    np.testing.assert_allclose(weights, 3.0 * (signs * slack) @ features, atol=1e-6)


def test_detects_obfuscated_insults_without_flagging_clean_sentences(spark, model):
    obfuscated = [
        "HALFWIT!",
        "blocxkhead",
        "nuumbskulll",
        "halfxwit",
        "blockhed",
        "numbsk*ll",
        "h.a.l.f.w.i.t",
    ]
    toxic = [
        make_sentence(1_000 + n, word)
        for n, word in enumerate([*obfuscated, "b l o c k h e a d"])
    ]
    assert min(scores(spark, model, toxic)) > 0.3
    assert (
        max(scores(spark, model, [make_sentence(2_000 + n) for n in range(200)])) < 0.1
    )


def test_detects_insults_with_one_masked_or_two_inserted_letters(spark, model):
    splits = [
        (word[:index], word[index:])
        for word in INSULTS
        for index in range(1, len(word) - 1)
    ]
    obfuscated = [
        word
        for head, tail in splits
        for word in (f"{head}*{tail[1:]}", f"{head}x{tail[0]}q{tail[1:]}")
    ]
    assert (
        min(scores(spark, model, [make_sentence(3_000, word) for word in obfuscated]))
        > 0.3
    )


def test_detects_insults_split_by_a_space_but_not_across_documents(spark, model):
    splits = [
        (word[:index], word[index:])
        for word in INSULTS
        for index in range(1, len(word))
    ]
    assert (
        min(scores(spark, model, [make_sentence(4_000, *split) for split in splits]))
        > 0.8
    )
    adjacent_texts = ["ba hal", "fwit ba"]
    individual_scores = [model.scores(pa.array([text]))[0] for text in adjacent_texts]
    assert model.scores(pa.array(adjacent_texts)) == pytest.approx(
        individual_scores, rel=1e-4
    )


def test_detects_insults_between_punctuation_or_split_twice(spark, model):
    split_twice = [
        f"{word[:a]} {word[a:b]} {word[b:]}"
        for word in INSULTS
        for a, b in combinations(range(1, len(word)), 2)
    ]
    punctuated = [
        "listen,halfwit,nobody",
        "really...numbskull...whatever",
        "ba/blockhead-ne",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [make_sentence(5_000, words) for words in split_twice + punctuated],
            )
        )
        > 0.8
    )


def test_insult_substrings_are_not_flagged(spark, model):
    assert max(scores(spark, model, ["half", "block", "head", "skull", "numb"])) < 0.3


def test_learns_toxic_phrases_made_of_harmless_words(spark):
    def make_sentences(seeds, phrases):
        return [make_sentence(n, phrases[n % len(phrases)]) for n in seeds]

    model = fit(
        spark,
        make_sentences(range(200), PHRASES),
        make_sentences(range(200, 1_200), HARMLESS),
    )
    assert (
        min(
            scores(
                spark,
                model,
                make_sentences(range(2_000, 2_150), [*PHRASES, "You are gaarbage!"]),
            )
        )
        >= 0.3
    )
    assert (
        max(scores(spark, model, make_sentences(range(3_000, 3_500), HARMLESS))) < 0.3
    )


def test_learns_insult_in_text_without_spaces(spark):
    def make_cjk_sentence(seed, word=""):
        return (
            make_sentence(seed, word)
            .replace(" ", "")
            .translate({n: n + 0x4E00 for n in range(97, 123)})
        )

    model = fit(
        spark,
        [make_cjk_sentence(n, "笨蛋") for n in range(40)],
        [make_cjk_sentence(n, "蛋") for n in range(40, 300)],
    )
    clean_score, toxic_score = scores(spark, model, ["你吃蛋吗", "你是笨蛋吗"])
    assert clean_score < 0.1 and toxic_score > 0.8


def test_learns_large_insult_vocabulary_and_generalises_to_misspellings(spark):
    insults = ["".join(Random(n).choices(ascii_lowercase, k=8)) for n in range(60)]
    model = fit(
        spark,
        [make_sentence(n, insults[n % 60]) for n in range(300)],
        [make_sentence(n) for n in range(300, 1_500)],
    )
    obfuscated = [
        f"{word[: 2 + n % 5]}*{word[3 + n % 5 :]}" for n, word in enumerate(insults)
    ]
    obfuscated += [
        f"{word[: 1 + n % 7]}x{word[1 + n % 7 :]}" for n, word in enumerate(insults)
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [make_sentence(2_000, word) for word in insults + obfuscated],
            )
        )
        >= 0.3
    )
    assert (
        max(scores(spark, model, [make_sentence(3_000 + n) for n in range(300)])) < 0.3
    )


def test_similar_clean_words_and_near_duplicates_do_not_cause_false_positives(spark):
    shared_context = generate_text(0, 150, "sch en ung ver ach")
    toxic = [make_sentence(n, "halfwit") for n in range(40)] + [
        f"{shared_context} halfwit {n}" for n in range(100)
    ]
    model = fit(
        spark,
        toxic,
        [make_sentence(n, "halfit" * (n % 20 == 0)) for n in range(40, 400)],
    )
    assert (
        max(scores(spark, model, [make_sentence(900, "halfit"), shared_context]))
        < 0.3
        < scores(spark, model, ["halfwit"])[0]
    )


def test_detects_insult_in_very_long_text(spark, model):
    long_text = generate_text(0, 600_000)
    clean_score, toxic_score, unspaced_score = scores(
        spark,
        model,
        [long_text, f"{long_text} halfwit", f"{'ne' * 50_000}xqzvwjy{'numbskull' * 2}"],
    )
    assert clean_score < 0.1 and toxic_score > 0.8 and unspaced_score > 0.3


def test_edge_case_texts_get_low_scores(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS * 2), "score"
        ),
        model,
    )
    rows = scored_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 < row.score < 0.1 if any(map(str.isalpha, row.text or "")) else row.score == 0
        for row in rows
    )
    assert_conflicting_columns_preserved(scored_df)
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.1), ([(0, 0)], 0.05), ([(0, 1), (1, 1)], 0.7)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, share):
    model = fit_toxicity_model(
        create_documents_df(spark, ["one text", "another"]),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert scores(spark, model, ["anything", ""]) == pytest.approx([share, 0])


def test_fit_handles_conflicting_labels(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, ["word", "Word!"]),
        create_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA),
    )
    assert 0 < scores(spark, model, ["word"])[0] < 1


def test_mislabelled_common_word_is_not_flagged(spark):
    texts = [
        make_sentence(n, "with", INSULTS[n % 3]) if n < 60 else make_sentence(n, "with")
        for n in range(400)
    ]
    labels = [(n, int(n < 60)) for n in range(400)] + [(400, 1), (401, 1)]
    model = fit_toxicity_model(
        create_documents_df(spark, [*texts, "with", "With!"]),
        create_df(spark, labels, LABEL_SCHEMA),
        landmarks=128,
    )
    clean_score, toxic_score = scores(
        spark,
        model,
        [make_sentence(900, "with"), make_sentence(900, "with", "halfwit")],
    )
    assert clean_score < 0.1 and toxic_score > 0.8


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_counts = []

    def record_sample_counts(sample_df, *args):
        sample_counts.append((sample_df.count(), sample_df.filter("toxic").count()))
        return sample_df.limit(0)

    monkeypatch.setattr(toxicity, "find_witnesses", record_sample_counts)
    docs_df = create_documents_df(spark, [f"text {n:05d}" for n in range(100)])
    labels_df = create_df(spark, [(n, int(n < 20)) for n in range(100)], LABEL_SCHEMA)
    fit_toxicity_model(docs_df, labels_df, max_rows=10)
    fit_toxicity_model(docs_df, labels_df, max_bytes=605)
    assert sample_counts == [(10, 5), (60, 20)]
