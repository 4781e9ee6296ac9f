import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from linkloom.llm import simhash, tiles
from linkloom.llm.rows import map_batches
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    reference_components,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "x " * 50,
        *(generate_text(n, 3 + n) for n in range(10)),
        generate_text(0, 70_000),
    ]
    actual = collect_by_id(
        simhash.with_fingerprints(create_documents_df(spark, texts)), "fingerprint"
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == [
        fingerprint(text) for text in texts
    ]
    single_shingle_df = simhash.with_fingerprints(
        create_documents_df(spark, ["one shingle"])
    )
    assert (
        single_shingle_df.filter(F.col("fingerprint") == F.xxhash64("text")).count()
        == 1
    )


@pytest.mark.parametrize(
    ("max_distance", "count"),
    [(4, 0), (4, 10**3), (4, 10**6), (4, 10**12), (0, 10**12), (7, 10**3)],
)
def test_index_components_match_brute_force_at_any_anchor_width(
    spark, as_if_large, max_distance, count
):
    rng = Random(count)
    fingerprints = {0, -1, -(2**63)}
    for cluster_id in range(1, 30):
        centre = rng.getrandbits(64)
        for _ in range(80 if cluster_id == 3 else 8):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), 1 + cluster_id % 5))
                )
                - 2**63
            )
    edges_df = simhash.build_fingerprint_links(
        create_df(spark, zip(fingerprints), "id bigint"),
        count,
        max_distance,
        block_rows=8,
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(fingerprints, similar_pairs)


def test_dense_cluster_is_connected_by_sparse_edge_set(spark):
    fingerprints = [
        (1 << first_bit | 1 << second_bit,)
        for first_bit, second_bit in combinations(range(63), 2)
    ]
    edges = simhash.build_fingerprint_links(
        create_df(spark, fingerprints, "id bigint"), len(fingerprints)
    ).collect()
    assert (
        len(
            set(
                reference_components([value for value, in fingerprints], edges).values()
            )
        )
        == 1
    )
    assert len(edges) < 20 * len(fingerprints)


def test_dense_cluster_search_scales_linearly(spark, monkeypatch):
    row_counts = []

    def spy_map_batches(entries_df, *args):
        row_counts.append(entries_df.count())
        return map_batches(entries_df, *args)

    monkeypatch.setattr(tiles, "map_batches", spy_map_batches)
    fingerprints = range(2**11)
    edges_df = simhash.build_fingerprint_links(
        create_df(spark, zip(fingerprints), "id bigint"),
        len(fingerprints),
        block_rows=32,
    )
    assert set(reference_components(fingerprints, edges_df.collect()).values()) == {0}
    assert sum(row_counts) < 10 * len(fingerprints)


@pytest.mark.parametrize("large", [False, True])
def test_finds_bridge_edges_between_dense_clusters_and_to_outliers(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    # The clusters are at least five bits apart. Only 0b1111 connects the first two, and each outlier has one edge.
    cluster_members = [
        base | variant << 48
        for base in (0, 0b1111_1111, 0b1_1111 << 8)
        for variant in range(256)
    ]
    outliers = [0b1111 << shift | shift << 48 for shift in range(16, 48, 4)]
    fingerprints = [*cluster_members, 0b1111, *outliers, 0b1_1111 << 56]
    edges_df = simhash.build_fingerprint_links(
        create_df(spark, zip(fingerprints), "id bigint"),
        len(fingerprints),
        block_rows=8,
    )
    expected = reference_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4],
    )
    assert len(set(expected.values())) == 3
    assert reference_components(fingerprints, edges_df.collect()) == expected


def test_near_duplicate_groups_match_brute_force(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(n % 6, 300)} {generate_text(n, n % 9)}" for n in range(60)),
        *["a copy"] * 30,
    ]
    fingerprints = [fingerprint(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
    )
    assert collect_by_id(groups_df, "component_id") == reference_components(
        range(len(texts)), similar_pairs
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (7, "other"),
        (9, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(3, "a b"), (None, "alone"), (7, "other"), (8, "")],
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    groups = (
        simhash.find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id")
        .collect()
    )
    assert_same_rows(
        groups,
        [(3, 3), (3, 3), (7, 3), (None, 3), (None, None), (7, 7), (9, 8), (8, 8)],
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(
            create_documents_df(spark, []), max_distance=8
        )
