import math
import random
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from linkloom.plans.buckets import LookupKeys
from linkloom.plans.workspace import store
from linkloom.functions.lines import parse_edge, parse_score, unpack
from linkloom.sources.versioned import StreamBatch, VersionConflictError, VersionedTable
from tests.comparison import assert_same_rows
from tests.graphs import HIGHEST, LOWEST, create_df

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
SCORE_SCHEMA = "id bigint, hub double, authority double"

EDGE_LINES = {
    "1 2": (1, 2),
    "+01\t\t-002 further fields": (1, -2),
    "3\x0b4\x0c": (3, 4),
    "5\r6": (5, 6),
    f"{LOWEST} {'0' * 30}{HIGHEST} ": (LOWEST, HIGHEST),
}
SKIPPED_LINES = ["", "#", "# 1 2"]
# Intentionally malformed test data.
MALFORMED_LINES = ["7", "a b", " 1 2", "  ", "1,2", "1 2x", "1.0 2", f"1 {HIGHEST + 1}"]
MALFORMED_LINES += [
    "1\N{NO-BREAK SPACE}2",
    "1 \N{ARABIC-INDIC DIGIT TWO}",
    "1 2\N{LINE SEPARATOR}",
]


def write_lines(folder, lines, line_ending="\n"):
    folder.mkdir(exist_ok=True)
    (folder / "lines.txt").write_bytes(
        "".join(line + line_ending for line in lines).encode()
    )
    return str(folder)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert (table.version(), table.read().collect()) == (None, [])
    table.publish(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert (table.version(), table.read().collect()) == (0, [(0,)])
    table.publish(spark.range(5, 6))
    assert (table.version(), table.read().collect()) == (1, [(5,)])


def test_upserts_merge_compact_and_skip_replays(spark, tmp_path):
    schema = "id int, value int"
    table = VersionedTable(spark, str(tmp_path), schema, ["id"])
    expected = {}
    for version in range(14):
        rows = [(version % 5, version), (-1, None if version % 2 else version)]
        assert table.upsert(create_df(spark, rows, schema), version)
        expected.update(rows)
    assert not table.upsert(create_df(spark, [(0, 99)], schema), 13)
    assert_same_rows(table.read().collect(), expected.items())
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, bucket_reads
):
    table = VersionedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.publish(spark.range(10_000).selectExpr("id", "xxhash64(id) AS value"))
    for version in range(1, 14):
        table.upsert(
            spark.range(version % 5, version % 5 + 1, numPartitions=1).selectExpr(
                "id", f"{version}L AS value"
            )
        )
    assert (
        not bucket_reads
        and len(list(tmp_path.glob("*-snapshot-*")))
        == len(list(tmp_path.glob("*-since1-*")))
        == 1
    )
    actual = table.read(LookupKeys.of(spark.range(-1, 5), ["id"], store))
    assert_same_rows(actual.collect(), [(0, 10), (1, 11), (2, 12), (3, 13), (4, 9)])
    assert (
        table.read().count() == 10_000
        and table.read(LookupKeys.of(spark.range(0), ["id"], store)).count() == 0
    )
    with pytest.raises(TypeError):
        table.read(LookupKeys.of(create_df(spark, [(1,)], "id int"), ["id"], store))


def test_publish_skips_replays_and_rejects_version_conflicts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.publish(spark.range(1), StreamBatch("aa", 5))
    assert table.publish(spark.range(2), 7)
    assert not table.publish(spark.range(3), StreamBatch("aa", 5))
    for conflicting_version in (StreamBatch("bb", 6), StreamBatch("aa", 4), 0, 3):
        with pytest.raises(VersionConflictError):
            table.publish(spark.range(4), conflicting_version)
    assert table.read().count() == 2


def test_line_parsers_handle_delimiter_variants_and_malformed_input(spark):
    # The edge-case and malformed lines are synthetic test data.
    null_fields = (None, None)
    edges = {
        "1 2": (1, 2),
        "+01\t \t-02\tx 3": (1, -2),
        "3\v4\f": (3, 4),
        "5 6\rx": (5, 6),
        f"7 {2**63}": (7, None),
    }
    edges |= dict.fromkeys(
        [" 1 2", "1 2x", "1", "1 ", "1.0 2", "1\u00a02", "", None], null_fields
    )
    scores = {
        "(-1,-2.5E-3)": (-1, -0.0025),
        "(1,1.0E999)": (1, None),
        f"({2**63},1.0)": (None, 1.0),
    }
    scores |= dict.fromkeys(["(1,2)", "(1,2.0) ", "(1,NaN)", "", None], null_fields)
    for parse, expected in ((parse_edge, edges), (parse_score, scores)):
        lines = spark.createDataFrame([(line,) for line in expected], "line string")
        assert {
            row[0]: row[1:]
            for row in lines.select("line", unpack(parse("line"))).collect()
        } == expected
