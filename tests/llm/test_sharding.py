import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm.differencing import partition_by_differencing
from linkloom.llm.sharding import assign_shards, build_shard_manifest, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def reference_shard_loads(partials, num_shards):
    partials = [sorted([0] * (num_shards - len(loads)) + loads) for loads in partials]
    while len(partials) > 1:
        partials.sort(key=lambda loads: loads[-1] - loads[0])
        partials.append(
            sorted(a + b for a, b in zip(partials.pop(), reversed(partials.pop())))
        )
    return partials[0]


def shard_loads(df, num_shards, size_col, **options):
    assigned_df = assign_shards(
        df.withColumn("size", size_col),
        num_shards,
        F.col("id"),
        F.col("size"),
        F.col("id"),
        **options,
    )
    return sorted(
        load for _, load in assigned_df.groupBy("shard").sum("size").collect()
    )


@pytest.mark.parametrize("parts", [1, 2, 3, 16])
@pytest.mark.parametrize("most_filled", [1, 16])
def test_differencing_matches_karmarkar_karp(parts, most_filled):
    partials = [
        Random(n).sample(range(10**12), 1 + n % min(parts, most_filled))
        for n in range(150)
    ]
    result = partition_by_differencing(partials, parts)
    assert np.bincount(
        result.parts, sum(partials, [])
    ).tolist() == reference_shard_loads(partials, parts)
    assert list(result.loads.values()) == [reference_shard_loads(partials, parts)]


def test_differencing_balances_better_than_greedy_partitioning():
    # Greedy largest-first assignment to the least-loaded partition gives loads of 17 and 13.
    assert list(
        partition_by_differencing([[8], [7], [6], [5], [4]], 2).loads.values()
    ) == [[14, 16]]


def test_item_too_large_to_balance_within_chunk_is_deferred_to_next_level():
    result = partition_by_differencing([[100], [7], [7], [3], [3]], 2, finish=False)
    assert sorted(result.loads.values()) == [[10, 10], [100]]
    assert [
        result.loads[partial_id][part]
        for partial_id, part in zip(result.homes, result.parts)
    ] == [100, 10, 10, 10, 10]


def test_single_chunk_assignment_matches_karmarkar_karp(spark):
    sizes = Random(0).sample(range(10**12), 300)
    df = create_df(spark, enumerate(sizes), "id bigint, size bigint")
    assert shard_loads(df, 7, F.col("size")) == reference_shard_loads(
        [[size] for size in sizes], 7
    )


@pytest.mark.parametrize("giant", [0, 150_000, 2_000_000])
def test_multi_chunk_assignment_approximates_karmarkar_karp_under_skew(
    spark, as_if_large, giant
):
    sizes = [Random(n).randint(1, 1_000) for n in range(3_000)]
    df = create_df(
        spark,
        [*enumerate(sizes), *[(-1, giant // 1_000)] * 1_000],
        "id bigint, size bigint",
    )
    expected = reference_shard_loads([[size] for size in (*sizes, giant)], 8)
    assert shard_loads(df, 8, F.col("size"), chunk_groups=300) == pytest.approx(
        expected, rel=5e-5
    )


def test_multi_level_assignment_distributes_equal_sizes_evenly(spark):
    assert (
        shard_loads(spark.range(40_003), 8, F.lit(1), chunk_groups=128)
        == [5_000] * 5 + [5_001] * 3
    )


def test_chunk_imbalance_does_not_accumulate_for_near_equal_sizes(spark):
    loads = shard_loads(
        spark.range(320_000), 16, F.expr("100000 + pmod(hash(id), 1000)")
    )
    assert len(loads) == 16 and loads[-1] - loads[0] <= 2


def test_manifest_colocates_duplicate_texts_and_assigns_contiguous_slots(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 70, 1 + n % 70) for n in range(200)),
        generate_text(0, 200_000),
    ]
    rows = [*enumerate(texts), (4, "a"), (None, "no id")]
    manifest = build_shard_manifest(
        with_conflicting_columns(create_df(spark, rows), "size", "shard"), 16
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in manifest],
        [(n, len(text) + 1, zlib.crc32(text)) for n, text in encoded],
    )
    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in manifest:
        shards_by_checksum[row.text_crc32].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(n, f"{n:04d}") for n in range(100)]
    forward_manifest, reversed_manifest = (
        build_shard_manifest(create_df(spark, input_rows), 6).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_manifest, reversed_manifest)


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 200_000)),
    ]
    write_shards(
        with_conflicting_columns(create_df(spark, rows), "slot"), f"{tmp_path}/out", 3
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df.select("doc_id", "text").collect(), rows)
    assert (
        output_df.filter("slot = 0").count()
        == len(list(tmp_path.glob("out/shard=*")))
        == 3
    )
    assert_conflicting_columns_preserved(output_df)


def test_empty_input_produces_empty_manifest_and_no_shards(spark, tmp_path):
    assert build_shard_manifest(create_documents_df(spark, []), 16).count() == 0
    write_shards(create_documents_df(spark, []), f"{tmp_path}/out", 3)
    assert not list(tmp_path.glob("out/shard=*"))
