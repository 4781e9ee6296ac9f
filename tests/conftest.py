import os
import threading

import pytest
from pyspark.sql import SparkSession

from linkloom.plans.buckets import BUCKET_BYTES_SETTING, BucketedTable
from linkloom.plans.matrix import LARGE_CELLS_SETTING, MatrixVectorProduct
from linkloom.plans.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from linkloom.plans.workspace import Workspace

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_crawl():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_crawl():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_crawl():
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def odd_crawl():
    """Return the directory of tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(folder := _tables("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return folder


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the large-input code paths: hot keys, many tasks and no broadcasts."""
    configure(HOT_ROWS_SETTING, "3")
    configure(BROADCAST_BYTES_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_many_cells(configure):
    """Force small graphs through the code paths for graphs with millions of edges."""
    configure(LARGE_CELLS_SETTING, "1")


@pytest.fixture
def only_packed(as_if_many_cells, monkeypatch):
    """Fail if any matrix-vector product joins and sums its cells row by row."""
    monkeypatch.setattr(
        MatrixVectorProduct,
        "gather",
        lambda *_, **__: pytest.fail("a product was not packed"),
    )


@pytest.fixture
def counted_in_blocks(only_packed, monkeypatch):
    """Extend ``only_packed`` to fail if edges are aggregated into a table of cells before being packed."""
    original_store = Workspace.store

    def checked_store(workspace, df):
        assert "weight" not in df.columns, "the edges were counted outside their blocks"
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", checked_store)


@pytest.fixture
def bucket_reads(configure, monkeypatch):
    """Use small buckets, and record the columns and the fraction of buckets read by each table lookup."""
    configure(BUCKET_BYTES_SETTING, "4096")
    reads, original_read = [], BucketedTable.read

    def spy_read(table, keys=None):
        df = original_read(table, keys)
        if table.buckets > 1:
            reads.append(
                (
                    df.columns,
                    len({path.rpartition("/")[0] for path in df.inputFiles()})
                    / table.buckets,
                )
            )
        return df

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    return reads


@pytest.fixture
def settings_stay(spark):
    """Fail if the session's query planning config changes during the test or differs after it."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.enabled",
        "spark.sql.autoBroadcastJoinThreshold",
    )
    snapshots = {tuple(map(spark.conf.get, conf_keys))}
    stop_event = threading.Event()

    def poll_conf():
        while not stop_event.wait(0.02):
            snapshots.add(tuple(map(spark.conf.get, conf_keys)))

    poll_thread = threading.Thread(target=poll_conf)
    poll_thread.start()
    yield
    stop_event.set()
    poll_thread.join()
    assert snapshots == {tuple(map(spark.conf.get, conf_keys))}
