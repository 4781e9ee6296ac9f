import logging
from datetime import datetime, timezone

import pytest

from linkloom.cli import main
from linkloom.jobs import maintenance
from linkloom.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA, SCORE_SCHEMA
from linkloom.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.graphs import KARATE, DenseGraph, create_df, unit


def reference_hits_scores(edges, iterations):
    dense = DenseGraph(edges)
    authority = dense.in_degree
    for _ in range(iterations):
        hub = dense.matrix @ authority
        authority = dense.matrix.T @ hub
    return {"hub": unit(hub), "authority": unit(authority)}


@pytest.fixture
def karate_files(tmp_path):
    edges_dir = tmp_path / "edges"
    edges_dir.mkdir()
    (edges_dir / "club.txt").write_text(
        "".join(f"{src} {dst}\n" for src, dst in KARATE)
    )
    # The header is a deliberately malformed line added for these tests.
    (edges_dir / "header.txt").write_text("# members\nsrc dst\n")
    return str(edges_dir)


@pytest.mark.parametrize(
    "options", [[], ["--threshold", "1"], ["--threshold", "-1", "--iterations", "1"]]
)
def test_cli_exits_on_missing_or_invalid_arguments(options):
    with pytest.raises(SystemExit, match="2"):
        main(["spectral", "in", "out", *options])


@pytest.mark.parametrize("job", ["spectral", "spectral-raw", "pagerank-gramian"])
def test_validates_paths_and_strict_input_before_writing(
    spark, tmp_path, karate_files, capsys, job
):
    error_cases = {
        "does not exist": [f"{tmp_path}/absent", f"{tmp_path}/out"],
        "already exists": [karate_files, karate_files],
        "src dst": [karate_files, f"{tmp_path}/out", "--strict"],
    }
    for message, arguments in error_cases.items():
        assert main([job, *arguments, "--threshold", "1", "--iterations", "1"]) == 1
        assert message in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["edges"]


def test_validation_reports_malformed_line_location(spark, tmp_path, karate_files):
    assert main(["validate", karate_files, f"{tmp_path}/report"]) == 1
    report_df = spark.read.parquet(f"{tmp_path}/report").drop("file_name")
    assert_same_rows(
        report_df.collect(),
        [(78, 78, 0, 0, None, None, True), (2, 0, 1, 1, 2, "src dst", False)],
    )


def test_merge_edge_changes_is_idempotent(spark, tmp_path, as_if_large):
    early, late = (datetime(2025, 7, day, tzinfo=timezone.utc) for day in (1, 2))
    table = VersionedTable(spark, f"{tmp_path}/edges", EDGE_SCHEMA)
    edges = [(1, 2, 1, late)] * 9 + [(2, 3, 1, None)] * 2 + [(3, 4, 1, late)] * 2
    table.publish(create_df(spark, edges, EDGE_SCHEMA))
    changes = [
        (9, 1, 2, "delete", None, early, late),
        (1, 1, 2, "UPSERT", None, late, late),
        (2, 2, 3, "upsert", 5, late, late),
        (3, 2, 3, "Delete", 5, late, late),
        (4, 3, 4, "delete ", None, late, late),
        (5, 3, 4, None, None, late, late),
        (6, 3, 4, "delete", None, None, late),
    ]
    changes_df = create_df(spark, changes, CHANGE_SCHEMA)
    for attempt in ("first", "second"):
        merged_df = maintenance.merge_edge_changes(
            table, changes_df, f"{tmp_path}/{attempt}"
        )
        assert_same_rows(
            merged_df.drop("seen_at").collect(), [(1, 2, None), (3, 4, 1), (3, 4, 1)]
        )
        assert {
            row.change_id
            for row in spark.read.parquet(f"{tmp_path}/{attempt}").collect()
        } == {4, 5, 6}


def test_merge_scores_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCORE_SCHEMA, ["id"])
    table.publish(create_df(spark, [(1, None, 0.1), (2, 0.2, 0.2)], SCORE_SCHEMA))
    scores_df = create_df(spark, [(2, 0.2, 0.2), (3, 0.3, 0.3)], SCORE_SCHEMA)
    expected = [
        (1, None, 0.1, "kept"),
        (2, 0.2, 0.2, "updated"),
        (3, 0.3, 0.3, "inserted"),
    ]
    assert_same_rows(maintenance.merge_scores(table, scores_df).collect(), expected)
    rerun_df = maintenance.merge_scores(table, scores_df).drop("outcome")
    assert_same_rows(rerun_df.collect(), [row[:3] for row in expected])
