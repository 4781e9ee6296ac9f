import logging
import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from linkloom.learning import communities, farms, prediction, spam
from linkloom.operators.spectrum import AccuracyWarning
from linkloom.plans.matrix import MatrixVectorProduct
from linkloom.queries import models
from linkloom.queries.common import read_edges
from linkloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.graphs import (
    KARATE,
    make_edge_case_graph,
    drop_null_edges,
    write_crawl_edges,
    create_edges_df,
    create_df,
    utc_datetime,
)

LABEL_SCHEMA = "id bigint, is_spam boolean"
CLIQUES = [*permutations(range(6), 2), *permutations(range(10, 16), 2)]


def test_the_crawl_has_clear_communities(spark, medium_crawl):
    found = models.link_communities(spark, medium_crawl)
    assert {row.community for row in found.collect()} <= set(range(8))
    assert communities.modularity(read_edges(spark, medium_crawl), found) > 0.55


def test_two_cliques_are_told_apart(spark, tmp_path):
    found = models.link_communities(
        spark,
        write_crawl_edges(spark, tmp_path, [*CLIQUES, (5, 10), (99, 99), (None, 1)]),
    )
    member = dict(found.collect())
    assert (
        len({member[n] for n in range(6)})
        == len({member[n] for n in range(10, 16)})
        == 1
    )
    assert member[99] in range(8)
    assert communities.modularity(
        create_edges_df(spark, CLIQUES), found
    ) == pytest.approx(0.5)


def test_suggestions_are_the_exact_best_of_the_remaining_destinations(
    spark, as_if_large
):
    known = {
        (src, dst) for src, dst in drop_null_edges(make_edge_case_graph()) if src != dst
    }
    popularity = Counter(dst for _, dst in known)
    ranked = sorted(popularity, key=lambda dst: (-popularity[dst], dst))
    expected = []
    for src in {src for src, _ in known}:
        remaining = [dst for dst in ranked if dst != src and (src, dst) not in known]
        expected += [
            (src, place, dst) for place, dst in enumerate(remaining[:5], start=1)
        ]
    found = prediction.suggest_links(
        create_edges_df(spark, known), count=5, communities=1
    )
    assert_same_rows(found.drop("score").collect(), expected)


def test_a_missing_link_is_predicted_without_a_look_at_later_rows(
    spark, tmp_path, caplog
):
    early = [
        (*pair, utc_datetime(2025, 5, 31, 23, 59))
        for pair in CLIQUES
        if pair != (10, 11)
    ]
    early += [
        (10, 11, None),
        (10, 10, utc_datetime(2025, 1, 1)),
        (None, 11, utc_datetime(2025, 1, 1)),
    ]
    later = [
        (10, 11, models.PREDICTION_CUTOFF),
        (0, 1, utc_datetime(2025, 7, 1)),
        (77, 78, utc_datetime(2025, 7, 1)),
    ]
    with caplog.at_level(logging.INFO, "linkloom.queries.models"):
        blind = models.link_prediction(
            spark, write_crawl_edges(spark, tmp_path / "early", early)
        ).collect()
        found = models.link_prediction(
            spark, write_crawl_edges(spark, tmp_path / "all", early + later)
        ).collect()
    assert_same_rows(found, blind)
    assert (10, 1, 11) in [row[:3] for row in found]
    assert "'later_links': 2, 'model_hits': 1" in caplog.messages[-1]


def test_the_model_finds_more_later_links_than_popularity(spark, medium_crawl):
    result = prediction.backtest(
        read_edges(spark, medium_crawl), models.PREDICTION_CUTOFF
    )
    assert result.later_links > result.model_hits > 1.3 * result.baseline_hits > 0
    assert (
        result.suggestions.groupBy("src", "dst").count().filter("count > 1").isEmpty()
    )


def test_held_out_spam_is_recognised(spark, medium_crawl):
    labels = read_table(spark, medium_crawl, "vertex_labels")
    result = spam.classify_spam(
        read_edges(spark, medium_crawl), labels, F.col("id") % 5 == 0
    )
    held_out = result.scores.filter("label_use = 'test'").join(labels, "id").collect()
    bad, good = (
        [row.spam_probability for row in held_out if row.is_spam == flag]
        for flag in (True, False)
    )
    wins = sum((a > b) + (a == b) / 2 for a, b in product(bad, good))
    assert result.test_auc == pytest.approx(wins / len(bad) / len(good))
    assert result.test_auc > 0.9


def test_held_out_verdicts_do_not_affect_the_scores(spark, tmp_path):
    def scores(verdict):
        folder = write_crawl_edges(
            spark, tmp_path / str(verdict), [*CLIQUES, (5, 5), (5, None)]
        )
        labels = [
            (1, True),
            (2, True),
            (11, False),
            (12, False),
            (5, verdict),
            (-10, False),
        ]
        create_df(spark, labels, LABEL_SCHEMA).write.parquet(
            f"{folder}/vertex_labels.parquet"
        )
        return models.link_spam_classifier(spark, folder).collect()

    found = scores(False)
    assert_same_rows(found, scores(True))
    assert {
        row.id for row in found if row.id >= 0 and row.spam_probability > 0.5
    } == set(range(6))


def test_a_single_class_teaches_nothing(spark):
    labels = create_df(spark, [(1, True), (7, False), (8, None)], LABEL_SCHEMA)
    result = spam.classify_spam(
        create_edges_df(spark, [(1, 2)]), labels, F.col("id") == 7
    )
    assert result.test_auc is None
    assert_same_rows(
        result.scores.collect(),
        [(1, "train", 0.5), (2, "unjudged", 0.5), (7, "test", 0.5)],
    )


def test_a_planted_farm_is_found_and_a_popular_vertex_is_not(
    spark, tmp_path, as_if_large
):
    draw = random.Random(0)
    web = [(src, draw.randrange(300)) for src in range(300) for _ in range(4)]
    web += [(src, 0) for src in range(300)] + [(None, 500), (500, 500)]
    hubs, targets = range(100, 112), range(500, 505)
    boosts = [
        (hub, target) for hub in hubs for target in targets if (hub + target) % 10
    ]
    members = models.link_farm_detection(
        spark, write_crawl_edges(spark, tmp_path, web + boosts * 2)
    ).collect()
    expected = [("hub", hub) for hub in hubs] + [
        ("authority", target) for target in targets
    ]
    assert_same_rows([(row.role, row.id) for row in members], expected)
    summaries = {
        (row.farm_id, row.hub_count, row.authority_count, row.density)
        for row in members
    }
    assert_same_rows(summaries, [(500, 12, 5, len(boosts) / 60)])


def collect_link_farms(spark, pairs):
    """The hubs and the authorities of every farm that is found, by smallest hub."""
    members = defaultdict(lambda: {"hub": set(), "authority": set()})
    for row in farms.detect_link_farms(create_edges_df(spark, pairs)).collect():
        members[row.farm_id][row.role].add(row.id)
    return sorted(
        ((roles["hub"], roles["authority"]) for roles in members.values()),
        key=lambda farm: min(farm[0]),
    )


def test_farms_that_boost_one_page_are_all_reported(spark):
    def farm(start, authorities, page, hubs=12):
        return set(range(start, start + hubs)), {
            *range(start + 50, start + 50 + authorities),
            page,
        }

    planted = [
        farm(100, 5, 1),
        farm(200, 5, 1),
        farm(300, 5, 1),
        farm(400, 20, 2),
        farm(500, 4, 2),
    ]
    planted += [
        farm(600, 5, 3),
        farm(700, 5, 3),
        farm(800, 5, 4),
        farm(900, 5, 4, hubs=13),
    ]
    assert (
        collect_link_farms(
            spark, [link for members in planted for link in product(*members)]
        )
        == planted
    )


def test_planted_farms_with_missing_links_are_recalled(spark):
    draw = random.Random(0)
    pairs, planted = [
        (src, draw.randrange(2_000)) for src in range(2_000) for _ in range(5)
    ], []
    for number in range(40):
        hubs = draw.sample(range(2_000), draw.randint(8, 30))
        authorities = range(
            10_000 + 100 * number, 10_000 + 100 * number + draw.randint(4, 15)
        )
        planted.append(set(authorities))
        pairs += [link for link in product(hubs, authorities) if draw.random() < 0.8]
        # Every two farms boost one page, and a popular vertex with a smaller id shares all their hubs.
        pairs += [
            *product(hubs, [5_000 + number // 2]),
            *product([*hubs, *range(number, 2_000, 7)], [-number - 1]),
        ]
    found = [authorities for _, authorities in collect_link_farms(spark, pairs)]
    recalled = sum(
        max(len(authorities & other) for other in found) for authorities in planted
    )
    assert all(
        any(len(authorities & other) >= 3 for other in found) for authorities in planted
    )
    assert recalled >= 0.97 * sum(map(len, planted))


def test_unsettled_communities_come_with_a_warning(spark):
    with pytest.warns(AccuracyWarning):
        communities.detect_communities(
            create_edges_df(spark, CLIQUES), max_iterations=1
        )


@pytest.mark.parametrize(("spare", "sorts"), [(250, 0), (2, 1)])
def test_whole_lists_are_sorted_only_for_sources_that_exhaust_the_head(
    spark, monkeypatch, spare, sorts
):
    calls, rank = [], prediction._ranked_lists
    monkeypatch.setattr(
        prediction, "_ranked_lists", lambda *given: calls.append(given) or rank(*given)
    )
    monkeypatch.setattr(prediction, "_SPARE_POSITIONS", spare)
    test_suggestions_are_the_exact_best_of_the_remaining_destinations(
        spark, as_if_large=None
    )
    assert len(calls) == sorts


def test_fading_memberships_are_not_sent_to_neighbours(spark, monkeypatch):
    nonzero, gather = [], MatrixVectorProduct.gather

    def watched(*given, **named):
        sums = gather(*given, **named)
        nonzero.append(
            sum(value != 0 for row in sums.drop("id").collect() for value in row)
        )
        return sums

    monkeypatch.setattr(MatrixVectorProduct, "gather", watched)
    communities.detect_communities(create_edges_df(spark, KARATE))
    # A membership never returns to 0, so sums of memberships could only fill up.
    assert nonzero[-1] < max(nonzero)
