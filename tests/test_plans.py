from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkloom.filesystem import OwnedFolder
from linkloom.graph import Graph, edge_counts
from linkloom.operators import spectrum
from linkloom.operators.decomposition import leading_singular_values
from linkloom.operators.degrees import degree_core
from linkloom.operators.hits import hits, hits_spectral
from linkloom.operators.structure import triplets
from linkloom.plans import ordering, skew
from linkloom.plans.matrix import open_matrix, partition_count
from linkloom.plans.workspace import Workspace, checkpoint, shared_folder, store
from tests.comparison import assert_same_rows
from tests.graphs import CYCLE, KARATE, DenseGraph, create_edges_df, create_df


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_flags_only_skewed_keys(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS skewed", "id % 100 AS even"
    )
    skewed, even = skew.find_hot_keys(df, ["skewed"], ["even"])
    assert not even
    assert df.filter(skewed.shard_count() > 1).select(
        "skewed"
    ).distinct().collect() == [(7,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + [None] * 30 + ["unmatched"] * 30 + ["cold"]
    facts = create_df(spark, [(key, 1) for key in keys], "key string, fact int")
    names = create_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, name int"
    )
    salted = skew.salted_join(facts, names, ["key"], how)
    assert_same_rows(salted.collect(), facts.join(names, "key", how).collect())


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 4000, numPartitions=32).selectExpr("7L AS id")
    assert (
        largest_partition_fraction(
            skew.salted_join(duplicates, spark.range(10), ["id"])
        )
        < 0.5
    )


def test_tiled_join_distributes_large_group_across_partitions(spark, as_if_large):
    left, right = (
        create_df(spark, [(0, n) for n in range(40)], f"key int, {name} int")
        for name in "ab"
    )
    joined = skew.tiled_join(left, right, ["key"])
    assert_same_rows(joined.collect(), product([0], range(40), range(40)))
    assert largest_partition_fraction(joined) < 0.5


def test_lookup_join_broadcasts_only_below_size_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = spark.range(5)
    names = spark.range(3).selectExpr("id", "repeat('x', 1000) AS name")
    assert "BroadcastHashJoin" in get_query_plan(
        skew.lookup_join(facts, names, ["id"]), capsys
    )
    configure(skew.BROADCAST_BYTES_SETTING, "2000")
    assert "Broadcast" not in get_query_plan(
        skew.lookup_join(facts, names, ["id"]), capsys
    )


def test_row_numbers_and_running_totals_span_partitions(spark, as_if_large, capsys):
    df = spark.range(50).selectExpr("id", "id DIV 20 AS tied")
    numbered = ordering.number_rows(df.select("tied"), ["tied"], "number")
    assert_same_rows(numbered.collect(), [(n // 20, n) for n in range(50)])
    totals = ordering.running_totals(df.select("id"), [F.desc("id")], total="id")
    assert "SinglePartition" not in get_query_plan(totals, capsys)
    assert_same_rows(
        totals.collect(), zip(range(49, -1, -1), accumulate(range(49, -1, -1)))
    )


def test_top_per_group_applies_limit_before_shuffle(spark, configure, capsys):
    df = spark.range(20).selectExpr("id % 2 AS side", "id")
    expected = [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    top = ordering.top_per_group(df, ["side"], ["id"], 2)
    assert "Partial" in get_query_plan(top, capsys)
    assert_same_rows(top.collect(), expected)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    assert_same_rows(
        ordering.top_per_group(df, ["side"], ["id"], 2).collect(), expected
    )


def test_matrix_vector_product_shuffles_once_and_reuses_cached_cells(spark, capsys):
    with open_matrix(edge_counts(create_edges_df(spark, KARATE))) as matrix:
        vector = matrix.degrees.selectExpr("id", "in_degree AS x")
        for _ in range(2):
            vector = matrix.to_dst(
                matrix.to_src(vector, x="weight * x"), x="weight * x"
            )
        plan = get_query_plan(vector, capsys)
    assert plan.count("ENSURE_REQUIREMENTS") == plan.count("InMemoryTableScan") == 4
    assert "Broadcast" not in plan
    assert "Python" not in plan


def test_large_matrix_caps_partition_count_and_uses_sort_merge_join(
    spark, monkeypatch, capsys
):
    assert partition_count(spark, 10**13) == 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr("linkloom.plans.matrix._USUAL_CELLS_PER_TASK", 1)
    with open_matrix(edge_counts(create_edges_df(spark, KARATE))) as matrix:
        result = matrix.to_src(matrix.degrees, x="weight")
        plan = get_query_plan(result, capsys)
        assert result.agg(F.sum("x")).first()[0] == len(KARATE)
    assert "SortMergeJoin" in plan
    assert (plan.count("ENSURE_REQUIREMENTS"), plan.count("Sort [")) == (1, 2)


def test_hot_source_cells_are_distributed_across_partitions(spark, as_if_large):
    with open_matrix(
        spark.range(1000).selectExpr("-1L AS src", "id AS dst", "1D AS weight")
    ) as matrix:
        assert largest_partition_fraction(matrix.to_dst.cells) < 0.8


def test_matrix_vector_product_recovers_from_cache_eviction(spark):
    dense = DenseGraph(KARATE)
    with open_matrix(edge_counts(create_edges_df(spark, KARATE))) as matrix:
        lazy_product = matrix.to_src(matrix.degrees, x="weight * in_degree")
        lazy_product.explain()
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        result = checkpoint(lazy_product)
    expected = zip(dense.ids, (dense.matrix @ dense.in_degree).tolist())
    assert_same_rows(result.collect(), [row for row in expected if row[1]])


def test_open_matrix_cleans_up_on_failure(spark):
    config_keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    initial_config = [spark.conf.get(key) for key in config_keys]
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(ZeroDivisionError), open_matrix(
        edge_counts(create_edges_df(spark, KARATE))
    ) as matrix:
        matrix.vertex_count / 0
    assert [spark.conf.get(key) for key in config_keys] == initial_config
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert not list(
        Path(shared_folder(spark).removeprefix("file:")).glob("workspace-*")
    )


def test_cluster_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_concurrent_hits_runs_do_not_modify_session(spark, settings_stay):
    edges = create_edges_df(spark, KARATE)
    with ThreadPoolExecutor() as pool:
        rankings = list(pool.map(partial(hits, edges), [3, 12]))
    assert all(
        scores.sparkSession is spark and scores.count() == 34 for scores in rankings
    )


def test_hits_spectral_computes_sigma_on_pruned_matrix(spark, monkeypatch):
    cell_counts = []
    monkeypatch.setattr(
        spectrum,
        "matrix_sigma",
        lambda matrix: cell_counts.append(matrix.cell_count) or 1.0,
    )
    hits_spectral(create_edges_df(spark, KARATE), threshold=6, iterations=1)
    assert cell_counts == [11]


@pytest.mark.parametrize(
    "operator",
    [
        partial(spectrum.threshold_sweep, thresholds=[0, 2]),
        partial(hits_spectral, threshold=2, iterations=1),
        partial(degree_core, threshold=2),
        partial(leading_singular_values, count=1),
    ],
    ids=lambda operator: operator.func.__name__,
)
def test_iterative_operators_avoid_hash_joins_on_large_vectors(
    spark, monkeypatch, operator
):
    monkeypatch.setattr("linkloom.plans.matrix._USUAL_CELLS_PER_TASK", 1e-3)
    edges = create_edges_df(spark, CYCLE)
    hints = set()
    original_hint = type(edges).hint
    monkeypatch.setattr(
        type(edges), "hint", lambda df, name: hints.add(name) or original_hint(df, name)
    )
    operator(edges)
    assert hints == {"merge"}


def test_workspace_deletes_only_its_own_tables(spark):
    external = store(spark.range(3))
    with Workspace(spark) as workspace:
        first = workspace.replace(external, external.filter("id > 0"))
        files = [Path(name.removeprefix("file:")) for name in first.inputFiles()]
        second = workspace.replace(first, first.filter("id > 1"))
        assert (external.count(), second.count()) == (3, 1)
        assert not any(file.exists() for file in files)


def test_triplets_skips_hot_key_detection_when_vertices_are_broadcast(spark, configure):
    unreadable_edges = spark.range(10**6).selectExpr(
        "bigint(raise_error('read')) AS src", "id AS dst"
    )
    triplets(Graph(spark.range(5), unreadable_edges))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.raises(PySparkException, match="read"):
        triplets(Graph(spark.range(5), unreadable_edges))
