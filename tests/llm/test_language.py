from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from linkloom.llm.language import (
    PENALTY,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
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

SCHEMA = "text string, lang string"
# Syllables of synthetic languages.
SYLLABLES = {
    "aa": "ba ne ri to lu ka",
    "bb": "sch en ung ri ver ü",
    "cc": "eau on qué le ba tre",
    "dd": "да не ко ли",
}


def generate_language_text(lang, num_words, seed=1_000):
    return generate_text(seed, num_words, SYLLABLES[lang])


TRAINING_ROWS = [
    (generate_language_text(lang, 100, seed), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


def count_text_ngrams(text):
    padded_words = [f" {word} " for word in text.split()]
    ngrams = (
        word[n : n + order]
        for word in padded_words
        for order in (1, 2, 3, 4)
        for n in range(len(word) - order + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def discounted_probabilities(ngram_counts, ngrams):
    count_of_counts = Counter(ngram_counts.values())
    total = ngram_counts.total()
    discount = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2] + 1)
    return [
        (max(ngram_counts[ngram] - discount, 0) + discount * len(ngram_counts) / 2**18)
        / total
        for ngram in ngrams
    ]


def fit_reference_mixture(text):
    """Run plain expectation-maximisation on unhashed n-grams for every language subset; return the best mixture."""
    text_counts = count_text_ngrams(text)
    training_counts = [
        count_text_ngrams(
            " ".join(text for text, label in TRAINING_ROWS if label == lang)
        )
        for lang in SYLLABLES
    ]
    probabilities = np.array(
        [
            discounted_probabilities(lang_counts, text_counts)
            for lang_counts in training_counts
        ]
    )
    likelihoods = dict(
        zip(
            SYLLABLES,
            0.998 * probabilities + 0.002 * (probabilities.sum(axis=0) + 2**-18) / 5,
        )
    )
    counts = np.array(list(text_counts.values())) / 4
    results = []
    for subset in (
        subset for size in (1, 2, 3, 4) for subset in combinations(SYLLABLES, size)
    ):
        subset_likelihoods = np.array([likelihoods[lang] for lang in subset])
        mixture = np.ones(len(subset)) / len(subset)
        for _ in range(300):
            mixture = (
                (mixture[:, None] * subset_likelihoods / (mixture @ subset_likelihoods))
                @ counts
                / counts.sum()
            )
        penalised_score = counts @ np.log(mixture @ subset_likelihoods) - len(
            subset
        ) * PENALTY * np.log1p(counts.sum())
        results.append((penalised_score, dict(zip(subset, mixture))))
    return max(results, key=lambda result: result[0])[1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "aa"), ("12", "ee"), ("ba", None)]
    return fit_language_model(with_conflicting_columns(create_df(spark, rows, SCHEMA)))


def test_mixtures_match_exhaustive_search_over_language_subsets(spark, model):
    rng = Random(0)
    texts = [
        " ".join(
            generate_language_text(lang, rng.choice([0, 1, 3, 6, 15, 60]), n)
            for lang in SYLLABLES
        )
        for n in range(40)
    ]
    texts += [
        f"{generate_language_text('aa', 50, n)} {generate_language_text('cc', 1, n)}"
        for n in range(5)
    ]
    actual = collect_by_id(
        identify_languages(create_documents_df(spark, texts), model), "languages"
    )
    assert {len(mixture) for mixture in actual.values()} == {1, 2, 3, 4}
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == pytest.approx(fit_reference_mixture(text), abs=0.003)


def test_estimates_language_proportions_for_text_without_spaces(spark):
    # Synthetic texts of Thai and Chinese characters; most of their longer n-grams are unseen in training.
    scripts = {"th": range(0xE01, 0xE2F), "zh": range(0x4E00, 0x4E00 + 1_500)}

    def generate_unspaced_text(lang, num_letters, seed):
        return "".join(map(chr, Random(seed).choices(scripts[lang], k=num_letters)))

    model = fit_language_model(
        create_df(
            spark,
            [(generate_unspaced_text(lang, 20_000, 0), lang) for lang in scripts],
            SCHEMA,
        )
    )
    row = identify_languages(
        create_documents_df(
            spark,
            [
                f"{generate_unspaced_text('zh', 520, 1)}。{generate_unspaced_text('th', 480, 1)}"
            ],
        ),
        model,
    ).first()
    assert row.languages == pytest.approx({"zh": 0.52, "th": 0.48}, abs=0.02)
    assert identify_languages(
        create_documents_df(spark, [generate_unspaced_text("zh", 1_000, 2)]), model
    ).first().languages == {"zh": 1.0}


def test_breaks_ties_alphabetically_and_halves_score(spark):
    tied_model = fit_language_model(
        create_df(
            spark,
            [(generate_language_text("aa", 500), lang) for lang in ("yy", "xx")],
            SCHEMA,
        )
    )
    row = identify_languages(
        create_documents_df(spark, [generate_language_text("aa", 30, 1)]), tied_model
    ).first()
    assert (row.lang_pred, row.languages, row.score) == ("xx", {"xx": 1.0}, 0.5)


def test_identifies_unseen_monolingual_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (generate_language_text(lang, num_words, 100 + num_words).upper(), lang)
        for lang in SYLLABLES
        for num_words in range(4, 30)
    ]
    for row in identify_languages(create_df(spark, rows, SCHEMA), model).collect():
        assert (row.lang_pred, row.languages) == (
            row.lang,
            {row.lang: 1.0},
        ) and row.score > 0.99


def test_estimates_language_proportions_over_entire_text(spark, model):
    mixtures = [
        {"aa": 70, "bb": 30},
        {"aa": 20, "cc": 50, "dd": 30},
        {"bb": 300_000, "aa": 700_000},
    ]
    texts = [
        " ".join(generate_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    for row in (
        identify_languages(create_documents_df(spark, texts), model)
        .drop("text")
        .collect()
    ):
        letter_counts = {
            lang: len(generate_language_text(lang, num_words).replace(" ", ""))
            for lang, num_words in mixtures[row.doc_id].items()
        }
        proportions = {
            lang: count / row.n_letters for lang, count in letter_counts.items()
        }
        assert row.languages == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)


def test_penalty_controls_secondary_language_detection(spark, model):
    docs_df = create_documents_df(
        spark,
        [f"{generate_language_text('aa', 200)} {generate_language_text('bb', 4)}"],
    )
    assert set(identify_languages(docs_df, model, penalty=1).first().languages) == {
        "aa",
        "bb",
    }
    assert set(identify_languages(docs_df, model, penalty=100).first().languages) == {
        "aa"
    }


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "½ Ⅷ _ \N{COMBINING ACUTE ACCENT}"]
    identified_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts), "score"), model
    )
    for row in identified_df.collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == bool(row.languages) == has_letters
        assert 0 < row.score <= 1 if has_letters else row.score == 0
    assert_conflicting_columns_preserved(identified_df)
    single_partition_df = identify_languages(
        create_documents_df(spark, texts).coalesce(1), model
    )
    assert collect_by_id(single_partition_df, "score") == pytest.approx(
        collect_by_id(identified_df, "score")
    )


def test_drops_unidentified_documents(spark, model):
    valid_rows = [
        (1, generate_language_text("aa", 20)),
        (1, generate_language_text("aa", 20)),
        (None, generate_language_text("dd", 20)),
    ]
    multilingual_text = " ".join(generate_language_text(lang, 30) for lang in SYLLABLES)
    filtered_df = drop_unidentified(
        with_conflicting_columns(
            create_df(
                spark, [*valid_rows, (2, None), (3, "404"), (4, multilingual_text)]
            ),
            "score",
        ),
        model,
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score").collect(),
        [(*row, "mine") for row in valid_rows],
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(create_df(spark, [], SCHEMA))
    docs_df = create_documents_df(spark, ["some words", "404"])
    assert collect_by_id(identify_languages(docs_df, empty_model), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert collect_by_id(drop_unidentified(docs_df, empty_model), "text") == {
        0: "some words"
    }


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            create_df(spark, [("ba", lang) for lang in SYLLABLES], SCHEMA),
            max_languages=3,
        )
