import numpy as np
import pandas as pd

from linkloom.operators import segments
from tests.comparison import assert_same_rows
from tests.graphs import (
    DenseGraph,
    make_edge_case_graph,
    drop_null_edges,
    create_edges_df,
    create_df,
    unit,
    utc_datetime,
)

SQRT_HALF = 0.5**0.5


def test_monthly_hits_uses_utc_and_has_null_previous_authority_after_gap(
    spark, as_if_large
):
    timestamps = [
        utc_datetime(2024, 12, 31, 23, 59),
        utc_datetime(2025, 1, 1),
        utc_datetime(2025, 3, 31, 23),
        None,
    ]
    edges = create_df(
        spark,
        [(1, 2, seen_at) for seen_at in timestamps],
        "src bigint, dst bigint, seen_at timestamp",
    )
    scores = segments.monthly_hits(edges, iterations=1).where("id = 2")
    expected = [("2024-12", 1.0, None), ("2025-01", 1.0, 1.0), ("2025-03", 1.0, None)]
    assert_same_rows(
        scores.select("seen_month", "authority", "previous_authority").collect(),
        expected,
    )


def test_topic_hits_ranks_each_topic_within_its_base_set(spark, as_if_large):
    edges = create_edges_df(spark, [(1, 2), (2, 3), (3, 4)])
    roots = create_df(
        spark, [("a", 1), ("a", 1), ("a ", 3), ("none", 99)], "topic string, id bigint"
    )
    expected = [("a", 1, True, 1.0, 0.0), ("a", 2, False, 0.0, 1.0)]
    expected += [
        ("a ", 2, False, SQRT_HALF, 0.0),
        ("a ", 3, True, SQRT_HALF, SQRT_HALF),
        ("a ", 4, False, 0.0, SQRT_HALF),
    ]
    assert_same_rows(
        segments.topic_hits(edges, roots, iterations=1).collect(), expected
    )


def test_two_sided_hits_treats_same_id_on_each_side_as_distinct_vertices(spark):
    scores = segments.two_sided_hits(
        create_edges_df(spark, [(1, 1), (1, 1), (1, 2)]), "buyer", "seller", 1
    )
    assert_same_rows(
        scores.collect(),
        [("buyer", 1, 1.0), ("seller", 1, SQRT_HALF), ("seller", 2, SQRT_HALF)],
    )


def reference_hits_iterations(matrix, iterations):
    """Return (hub, authority, authority norm) for the initial state and after each iteration.

    Both vectors are normalized. The norm is taken before normalization and is None for the initial state.
    """
    states = [(unit(matrix.sum(axis=1)), unit(matrix.sum(axis=0)), None)]
    for _ in range(iterations):
        hub = unit(matrix @ states[-1][1])
        states.append((hub, unit(matrix.T @ hub), np.linalg.norm(matrix.T @ hub)))
    return states


def test_site_hits_ranks_by_distinct_cross_site_links(spark):
    pages = create_df(
        spark,
        [(n, n % 7 if n != 3 else None) for n in range(28)],
        "id bigint, site_id bigint",
    )
    site_edges = [
        (src % 7, dst % 7)
        for src, dst in drop_null_edges(make_edge_case_graph())
        if {src, dst} <= set(range(28)) - {3}
    ]
    dense = DenseGraph({(src, dst) for src, dst in site_edges if src != dst})
    hub, authority, _ = reference_hits_iterations(dense.matrix, 2)[-1]
    actual = segments.site_hits(
        create_edges_df(spark, make_edge_case_graph()), pages, 2
    ).withColumnRenamed("site_id", "id")
    dense.assert_columns(
        actual,
        hub=hub,
        authority=authority,
        in_sites=dense.in_degree,
        out_sites=dense.out_degree,
    )


def test_monthly_hits_ranks_large_months_separately(
    spark, as_if_many_cells, monkeypatch
):
    grouped_cell_counts = []
    original_iterate_groups = segments.power.iterate_groups

    def spy_iterate_groups(matrix, *args):
        grouped_cell_counts.append(matrix.cell_count)
        return original_iterate_groups(matrix, *args)

    monkeypatch.setattr(segments.power, "iterate_groups", spy_iterate_groups)
    pairs_by_month = {
        1: make_edge_case_graph(),
        2: make_edge_case_graph(seed=2),
        3: [(1, 2), (1, 3)],
    }
    rows = [
        (*pair, utc_datetime(2025, month, 1))
        for month, pairs in pairs_by_month.items()
        for pair in pairs
    ]
    actual = segments.monthly_hits(
        create_df(spark, rows, "src bigint, dst bigint, seen_at timestamp"),
        iterations=1,
    )
    for month, pairs in pairs_by_month.items():
        hub, authority, *_ = reference_hits_iterations(DenseGraph(pairs).matrix, 1)[-1]
        DenseGraph(pairs).assert_columns(
            actual.where(f"seen_month = '2025-0{month}'"), hub=hub, authority=authority
        )
    assert grouped_cell_counts == [2]
