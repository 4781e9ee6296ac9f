"""Joins that keep partitions balanced when keys are skewed.

Hot keys, those too large for one task, are detected first and salted across shards; other keys are
not salted. Which keys are treated as hot affects only how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.workspace import Workspace, measure, store

HOT_ROWS_SETTING = "spark.linkloom.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.linkloom.broadcastBytes"
SHARD_COL = "_shard"

_DEFAULT_HOT_ROWS = 50_000
_DEFAULT_BROADCAST_BYTES = 16 * 2**20
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SHARDS_PER_LIMIT = 4
_KEYS_PER_WORD = 6


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for the hot values of the ``key`` columns, indexed by key hash."""

    key: tuple[str, ...]
    shards: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.shards)

    def on(self, *key: str) -> HotKeys:
        """Return the same hot keys bound to different column names."""
        return HotKeys(key, self.shards)

    def shard_count(self) -> Column:
        """Return an expression for the shard count of each row's key, which is 1 unless the key is hot."""
        if not self:
            return F.lit(1)
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.shards.items():
            hashes_by_count[count].append(f"{key_hash}L")
        hash_sql = "xxhash64({})".format(", ".join(f"`{name}`" for name in self.key))
        cases = (
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def spread(
        self, df: DataFrame, salt_cols: Sequence[str] = (), name: str = SHARD_COL
    ) -> DataFrame:
        """Assign each row to one shard of its key, using the hash of ``salt_cols`` as the salt.

        Without ``salt_cols``, the input partition ID is the salt. This also splits identical rows
        and, unlike a random salt, is deterministic across task retries.
        """
        salt = F.xxhash64(*salt_cols) if salt_cols else F.spark_partition_id()
        return df.withColumn(name, F.pmod(salt, self.shard_count()).cast("int"))

    def replicate(self, df: DataFrame, name: str = SHARD_COL) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return df.withColumn(
            name, F.explode(F.sequence(F.lit(0), self.shard_count() - 1))
        )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``table`` given its size estimate, making salting unnecessary."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], rows: int | None = None
) -> list[HotKeys]:
    """For each set of key columns, find the values that would fill over half a shuffle partition.

    A single sampling pass covers all sets, and each set yields fewer than two hot keys per partition.
    ``rows`` is an optional upper bound on the row count, used to skip scanning a small DataFrame.
    """
    min_rows = _hot_key_threshold(df.sparkSession)
    if rows is not None and rows <= min_rows:
        return [HotKeys(tuple(key), {}) for key in key_sets]
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    hashes = F.array(*(F.xxhash64(*key) for key in key_sets))
    key_sizes_df = (
        df.select(*sorted({name for key in key_sets for name in key}))
        .sample(fraction=fraction, seed=0)
        .select(F.posexplode(hashes).alias("key_no", "key_hash"))
        .groupBy("key_no", "key_hash")
        .agg((F.count("*") / fraction).alias("size"))
    )
    hot_key_rows = _collect_oversized_keys(key_sizes_df, len(key_sets))
    return [
        HotKeys(
            tuple(key),
            {row.key_hash: row.shards for row in hot_key_rows if row.key_no == key_no},
        )
        for key_no, key in enumerate(key_sets)
    ]


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``table`` with few rows per key, salting any hot keys in ``facts``.

    ``hot`` may cover a subset of the join columns. If omitted, hot keys are detected from ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    if hot is None:
        [hot] = find_hot_keys(facts, on)
    if not hot:
        return facts.join(table, list(on), how)
    return (
        hot.spread(facts)
        .join(hot.replicate(table), [*on, SHARD_COL], how)
        .drop(SHARD_COL)
    )


def split_by_bloom_filter(
    facts: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches of ``keys_df``, without shuffling it.

    Builds a Bloom filter from the keys, capped at the broadcast size limit. ``keys_df`` is read twice.
    """
    join_cols = keys_df.columns
    # Equal values of different types hash differently.
    if facts.select(*join_cols).dtypes != keys_df.dtypes:
        return facts, facts.limit(0)
    word_count = max(
        1,
        min(
            broadcast_bytes(facts.sparkSession) // 16, keys_df.count() // _KEYS_PER_WORD
        ),
    )
    hash_sql = "xxhash64({})".format(", ".join(f"`{name}`" for name in join_cols))
    word_index = F.expr(f"pmod({hash_sql}, {word_count})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_df = store(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined_df = facts.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def bloom_anti_join(
    facts: DataFrame, keys_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Run an exact anti join on the columns of ``keys_df``, prefiltering with a Bloom filter.

    Only the ``facts`` rows that :func:`split_by_bloom_filter` reports as possible matches are shuffled.
    Both inputs are read more than once, so they should be materialized or cheap to recompute.
    See :func:`salted_join` for ``hot``.
    """
    if is_auto_broadcast(keys_df):
        return salted_join(facts, keys_df, keys_df.columns, "left_anti", hot)
    if hot is None:
        [hot] = find_hot_keys(facts, keys_df.columns)
    candidates_df, unmatched_df = split_by_bloom_filter(facts, keys_df)
    return salted_join(
        candidates_df, keys_df, keys_df.columns, "left_anti", hot
    ).unionByName(unmatched_df)


def with_group_total(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    name: str,
    rows: int | None = None,
) -> DataFrame:
    """Add ``name``, the sum of ``value_col`` per ``group``, using a join to avoid a window over hot keys.

    ``df`` is read more than once, so it should be materialized. See :func:`find_hot_keys` for ``rows``.
    """
    [hot] = find_hot_keys(df, group, rows=rows)
    return salted_join(
        df, df.groupBy(*group).agg(F.sum(value_col).alias(name)), group, hot=hot
    )


def lookup_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if its measured size allows and salting the join otherwise."""
    table, metrics = measure(
        store, table, bytes="sum(octet_length(to_json(struct(*))))"
    )
    if metrics["bytes"] <= broadcast_bytes(facts.sparkSession):
        return facts.join(F.broadcast(table), list(on), how)
    return salted_join(facts, table, on, how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of two DataFrames with distinct rows.

    A key with too many output rows for one task is split into a grid of tiles, each holding a subset
    of both sides. Both inputs are read twice, so they should be materialized or cheap to recompute.
    """
    key_hash = F.xxhash64(*on).alias("key_hash")
    join_sizes_df = (
        left.select(key_hash, F.lit(1.0).alias("is_left"))
        .union(right.select(key_hash, F.lit(0.0)))
        .groupBy("key_hash")
        .agg(F.expr("sum(is_left) * sum(1 - is_left) AS size"))
    )
    hot = HotKeys(
        tuple(on),
        {
            row.key_hash: math.ceil(math.sqrt(row.shards))
            for row in _collect_oversized_keys(join_sizes_df)
        },
    )
    tile_cols = ["_left_tile", "_right_tile"] if hot else []
    if hot:
        left = hot.replicate(hot.spread(left, left.columns, tile_cols[0]), tile_cols[1])
        right = hot.replicate(
            hot.spread(right, right.columns, tile_cols[1]), tile_cols[0]
        )
    # A fixed partition count stops AQE from coalescing small inputs that produce a large output.
    num_partitions = shuffle_partitions(left.sparkSession)
    join_cols = [*on, *tile_cols]
    left = left.repartition(num_partitions, *join_cols)
    right = right.repartition(num_partitions, *join_cols)
    return left.join(right.hint("merge"), join_cols).drop(*tile_cols)


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def _collect_oversized_keys(
    key_sizes_df: DataFrame, num_key_sets: int = 1
) -> list[Row]:
    """Collect the rows whose ``size`` exceeds half a partition's share, adding a power-of-two ``shards`` count.

    Filtering runs on the executors, so fewer than two rows per partition and key set reach the driver.
    """
    spark = key_sizes_df.sparkSession
    min_rows = _hot_key_threshold(spark)
    with Workspace(spark) as workspace:

        def store_candidates(rows: DataFrame) -> DataFrame:
            return workspace.store(rows.filter(f"size > {min_rows}"))

        candidates_df, metrics = measure(
            store_candidates, key_sizes_df, total="sum(size)", peak="max(size)"
        )
        threshold = max(
            min_rows, metrics["total"] / (2 * num_key_sets * shuffle_partitions(spark))
        )
        if metrics["peak"] <= threshold:
            return []
        shard_count = F.expr(
            f"int(pow(2, ceil(log2({_SHARDS_PER_LIMIT} * size / {threshold}))))"
        )
        return (
            candidates_df.filter(f"size > {threshold}")
            .withColumn("shards", shard_count)
            .collect()
        )
