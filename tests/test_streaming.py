from datetime import date, datetime, timezone
from functools import partial

from linkloom.operators.changes import apply_changes
from linkloom.plans import skew
from linkloom.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming import changes, edges
from linkloom.streaming.job import read_text_stream, read_parquet_stream
from tests.comparison import assert_same_rows
from tests.graphs import create_df


def timestamp_at_hour(hour):
    return datetime(2025, 7, 1, hour, tzinfo=timezone.utc)


class StreamJobHarness:
    """Test harness that writes batches to an input directory and restarts the streaming job for each one."""

    def __init__(self, spark, folder, schema, job_factory):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.build = job_factory

    def deliver(self, *rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.folder}/inbox")
        return self.resume()

    def resume(self):
        job = self.build(
            read_parquet_stream(self.spark, f"{self.folder}/inbox", self.schema),
            str(self.folder),
        )
        job.catch_up()
        return job.read()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a failure between the table write and Spark's checkpoint commit."""
        commits_dir = self.folder / "checkpoints" / "table" / "commits"
        last_batch_id = max(commits_dir.glob("[0-9]")).name
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        return self.resume()


def test_files_are_ingested_once_across_batches_and_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_names in ("ab", "c", ""):
        for file_name in file_names:
            # The last line is intentionally malformed.
            (input_dir / file_name).write_text("1 2\n# note\nbroken\n")
        job = edges.edge_file_ingest(
            read_text_stream(spark, str(input_dir), files_per_batch=1), str(tmp_path)
        )
        job.catch_up()
    assert job.read().collect() == [(1, 2, 1)] * 3
    assert [
        row.line_text for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ] == ["broken"] * 3


def test_running_job_picks_up_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = edges.running_degrees(
        read_parquet_stream(spark, f"{tmp_path}/inbox", EDGE_SCHEMA), str(tmp_path)
    )
    [query] = job.start("100 milliseconds")
    try:
        create_df(spark, [(1, 1, 1, None)], EDGE_SCHEMA).write.parquet(
            f"{tmp_path}/new"
        )
        (tmp_path / "new").rename(tmp_path / "inbox" / "new")
        query.processAllAvailable()
        assert job.read().collect() == [(1, 1, 1, None)]
    finally:
        query.stop()


def test_running_degrees_is_idempotent_on_batch_replay(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, EDGE_SCHEMA, edges.running_degrees)
    harness.deliver(
        (1, 1, 1, timestamp_at_hour(9)), (1, None, 1, timestamp_at_hour(12))
    )
    assert harness.repeat_last_batch().drop("last_seen_at").collect() == [(1, 1, 1)]
    result = harness.deliver((1, 2, 1, None))
    totals = result.selectExpr(
        "id", "in_degree", "out_degree", "unix_seconds(last_seen_at)"
    )
    assert_same_rows(
        totals.collect(),
        [(1, 1, 2, int(timestamp_at_hour(9).timestamp())), (2, 1, 0, None)],
    )


def test_late_arriving_edge_backdates_threshold_crossing(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, EDGE_SCHEMA, partial(edges.threshold_crossings, threshold=3)
    )
    columns = ("id", "degree", "unix_seconds(reached_at)")
    first = harness.deliver(
        (1, 1, 1, timestamp_at_hour(5)),
        (1, 2, 1, timestamp_at_hour(9)),
        (1, 2, 1, None),
    )
    assert first.selectExpr(*columns).collect() == [
        (1, 3, timestamp_at_hour(9).timestamp())
    ]
    assert harness.deliver((3, 1, 1, timestamp_at_hour(1))).selectExpr(
        *columns
    ).collect() == [(1, 4, timestamp_at_hour(5).timestamp())]


def test_provisional_authorities_is_idempotent_on_batch_replay(spark, tmp_path):
    scores = create_df(spark, [(1, 0.25), (2, float("nan"))], "id bigint, hub double")
    harness = StreamJobHarness(
        spark,
        tmp_path,
        EDGE_SCHEMA,
        partial(edges.provisional_authorities, scores=scores),
    )
    harness.deliver((1, 9, 1, None), (2, 9, 1, None))
    harness.repeat_last_batch()
    assert harness.deliver((1, 9, 1, None), (3, 9, 1, None)).collect() == [
        (9, 4, 2, 0.5)
    ]


def test_republishing_table_between_batches_loses_no_data(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, EDGE_SCHEMA, edges.running_degrees)
    first = harness.deliver((1, 2, 1, None))
    VersionedTable(spark, f"{tmp_path}/table", first.schema.toDDL(), ["id"]).publish(
        first
    )
    harness.repeat_last_batch()
    result = harness.deliver((2, 3, 1, None)).drop("last_seen_at")
    assert_same_rows(result.collect(), [(1, 0, 1), (2, 1, 1), (3, 1, 0)])


def test_changes_are_deduplicated_before_shuffle(spark):
    duplicates = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id % 2 AS change_id"
    )
    assert changes._deduplicate_within_batches(duplicates).count() == 6


def test_late_arriving_change_is_counted(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, CHANGE_SCHEMA, changes.daily_link_changes
    )
    harness.deliver(
        (
            1,
            1,
            2,
            "upsert",
            1,
            timestamp_at_hour(1),
            timestamp_at_hour(1).replace(year=2030),
        )
    )
    assert harness.deliver(
        (2, 1, 2, "delete", None, timestamp_at_hour(2), timestamp_at_hour(2))
    ).collect() == [(date(2025, 7, 1), 2, 1, 1, 1)]


def test_redelivered_change_is_counted_once(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, CHANGE_SCHEMA, changes.daily_link_changes
    )
    on_time_change = (
        1,
        1,
        2,
        "upsert",
        1,
        timestamp_at_hour(22),
        timestamp_at_hour(23),
    )
    harness.deliver(
        on_time_change,
        on_time_change,
        (2, 1, 2, "touch", 1, timestamp_at_hour(1), timestamp_at_hour(1)),
    )
    counts = harness.deliver(
        on_time_change,
        (3, 5, 2, "DELETE", None, timestamp_at_hour(1), timestamp_at_hour(3)),
    )
    assert counts.collect() == [(date(2025, 7, 1), 2, 1, 1, 1)]
    assert [
        row.change_id for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ] == [2]


def test_out_of_order_upsert_does_not_undo_delete(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, CHANGE_SCHEMA, changes.link_states)
    harness.deliver((1, 1, 2, "delete", 7, timestamp_at_hour(5), timestamp_at_hour(5)))
    states = harness.deliver(
        (2, 1, 2, "upsert", 3, timestamp_at_hour(4), timestamp_at_hour(6))
    )
    assert states.drop("changed_at").collect() == [(1, 2, False, None, 1)]


def test_ranking_refresh_publishes_full_snapshot_per_batch(
    spark, tmp_path, settings_stay
):
    base_edges = create_df(spark, [(1, 2, 1, None)], EDGE_SCHEMA)
    harness = StreamJobHarness(
        spark,
        tmp_path,
        CHANGE_SCHEMA,
        partial(changes.ranking_refresh, edges=base_edges, iterations=1),
    )
    first = harness.deliver(
        (1, 3, 4, "upsert", 1, timestamp_at_hour(1), timestamp_at_hour(1))
    )
    second = harness.deliver(
        (2, 1, 2, "delete", None, timestamp_at_hour(2), timestamp_at_hour(2))
    )
    assert first.count() == 4
    assert_same_rows(second.collect(), [(3, 1.0, 0.0), (4, 0.0, 1.0)])


def test_small_batch_reads_only_matching_buckets(spark, tmp_path, bucket_reads):
    scores = spark.range(80_000).selectExpr("id", "id / 8 AS hub")
    cases = {
        partial(edges.threshold_crossings, threshold=3): (
            "degree > 2",
            [(7, 12), (9, 12)],
        ),
        partial(edges.provisional_authorities, scores=scores): (
            "edge_count > 1",
            [(9, 11, 0, 9.875)],
        ),
    }
    for index, (job_factory, (changed_filter, expected)) in enumerate(cases.items()):
        harness = StreamJobHarness(
            spark, tmp_path / str(index), EDGE_SCHEMA, job_factory
        )
        harness.deliver(*((n, n, 1, timestamp_at_hour(1)) for n in range(40_000)))
        bucket_reads.clear()
        result = harness.deliver(*[(7, 9, 1, timestamp_at_hour(2))] * 10)
        *lookups, _ = bucket_reads
        assert lookups and all(fraction <= 1 / 32 for _, fraction in lookups)
        assert_same_rows(
            result.filter(changed_filter).drop("reached_at").collect(), expected
        )


def test_ranking_refresh_uses_block_matrix_for_large_graph(
    spark, tmp_path, only_packed
):
    base_edges = create_df(spark, [(1, 2, 1, None)], EDGE_SCHEMA)
    harness = StreamJobHarness(
        spark,
        tmp_path,
        CHANGE_SCHEMA,
        partial(changes.ranking_refresh, edges=base_edges, iterations=1),
    )
    scores = harness.deliver(
        (1, 3, 4, "upsert", 1, timestamp_at_hour(1), timestamp_at_hour(1)),
        (2, 1, 2, "delete", None, timestamp_at_hour(2), timestamp_at_hour(2)),
    )
    assert_same_rows(scores.collect(), [(3, 1.0, 0.0), (4, 0.0, 1.0)])


def test_apply_changes_joins_only_potentially_changed_edges(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_input_counts = []
    original_join = skew.salted_join
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    base_edges = [(n % 1500, -(n % 1500), n, None) for n in range(2000)]
    latest_states = [(n, -n, n % 2 == 0, 7, None) for n in range(-10, 100)]
    actual = apply_changes(
        create_df(spark, [*base_edges, (None, 1, 1, None)], EDGE_SCHEMA),
        create_df(
            spark,
            latest_states,
            "src bigint, dst bigint, is_live boolean, attr int, changed_at timestamp",
        ),
    )
    upserted = [
        (src, dst, attr, None)
        for src, dst, is_live, attr, _ in latest_states
        if is_live
    ]
    assert_same_rows(
        actual.collect(), [row for row in base_edges if row[0] >= 100] + upserted
    )
    assert 200 <= sum(join_input_counts) < 400
