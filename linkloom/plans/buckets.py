"""Parquet tables bucketed by key hash, so that looking up a few keys reads only a few buckets.

Updates are written as layers: each later table holds upserts to the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.filesystem import HadoopPath, OwnedFolder
from linkloom.plans.frames import union_by_name, summary_table
from linkloom.plans.skew import broadcast_bytes, find_hot_keys
from linkloom.plans.workspace import measure, store

BUCKET_BYTES_SETTING = "spark.linkloom.bucketBytes"

_DEFAULT_BUCKET_BYTES = 32 * 2**20
# Bucket counts are powers of two, so a key's bucket at this count determines its bucket in every table.
_MAX_BUCKETS = 2**16
_MAX_LAYERS = 11
_GROWTH_PER_LAYER = 4
_BUCKET_COL = "_bucket"
_COUNT_MARKER = "_buckets-"


def bucket_bytes(spark: SparkSession) -> int:
    """Return the on-disk size in bytes above which a bucket is split."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))


@dataclass(frozen=True)
class LookupKeys:
    """Materialized ``rows`` of ``key`` values to look up, with their count, total key size in bytes and bucket ids."""

    rows: DataFrame
    key: Sequence[str]
    count: int
    size: int
    buckets: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        materialize: Callable[[DataFrame], DataFrame],
    ) -> LookupKeys:
        """Store ``df`` using ``materialize`` and collect key statistics in the same pass."""
        size_expr = f"sum(octet_length(to_json(struct({', '.join(key_cols)}))))"
        df, metrics = measure(
            materialize,
            df,
            count="count(*)",
            size=size_expr,
            buckets=f"collect_set({_bucket_expr(key_cols)})",
        )
        return cls(
            df,
            key_cols,
            int(metrics["count"]),
            int(metrics["size"]),
            metrics["buckets"] or [],
        )

    def named(self, *key_cols: str) -> LookupKeys:
        """Return the same keys with their columns renamed to ``key_cols``."""
        return replace(
            self, rows=self.rows.select(*self.key).toDF(*key_cols), key=key_cols
        )

    def select_from(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with the keys, broadcasting small key sets to avoid shuffling ``df``."""
        keys = self.rows.select(*self.key)
        can_broadcast = self.size <= broadcast_bytes(df.sparkSession)
        return df.join(
            F.broadcast(keys) if can_broadcast else keys.distinct(),
            list(self.key),
            "left_semi",
        )


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed Parquet table at ``path``. Tables that fit in one bucket or have no key are unpartitioned."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, path: str, key_cols: Sequence[str]) -> BucketedTable:
        """Write ``df`` to a new directory, choosing the bucket count from its staged size."""
        spark = df.sparkSession
        staging_dir = OwnedFolder(spark, f"{path}.draft")
        try:
            staged_df = store(df, f"{staging_dir}/rows")
            num_buckets = (
                min(
                    1 << (staging_dir.size() // bucket_bytes(spark)).bit_length(),
                    _MAX_BUCKETS,
                )
                if key_cols
                else 1
            )
            if num_buckets == 1:
                HadoopPath(spark, f"{staging_dir}/rows").move_to(
                    HadoopPath(spark, path)
                )
            else:
                _write_buckets(staged_df, path, key_cols, num_buckets)
        finally:
            staging_dir.remove()
        return cls(spark, path, df.schema)

    @cached_property
    def buckets(self) -> int:
        markers = HadoopPath(self.spark, f"{self.path}/{_COUNT_MARKER}*").matches()
        return int(markers[0].rpartition("-")[2]) if markers else 1

    @cached_property
    def size(self) -> int:
        return HadoopPath(self.spark, self.path).size()

    def read(self, keys: LookupKeys | None = None) -> DataFrame:
        """Read all rows, or only the buckets for ``keys``. Pruned buckets are skipped during file listing too."""
        paths = [self.path]
        if (
            keys
            and len(
                bucket_ids := {str(bucket % self.buckets) for bucket in keys.buckets}
            )
            < self.buckets
        ):
            paths = HadoopPath(
                self.spark, f"{self.path}/{_BUCKET_COL}={{{','.join(bucket_ids)}}}"
            ).matches()
        if not paths:
            return summary_table(self.spark, [], self.schema.toDDL())
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )


def merge_layers(
    layers: Sequence[BucketedTable],
    key_cols: Sequence[str],
    keys: LookupKeys | None = None,
) -> DataFrame:
    """Return each key's row from the latest layer that contains it, restricted to ``keys`` if given."""
    base_df, *deltas = layer_dfs = [layer.read(keys) for layer in layers]
    if not deltas:
        return keys.select_from(base_df) if keys else base_df

    def get_latest_records(df: DataFrame) -> DataFrame:
        aggregates = (
            F.min_by(name, "_age").alias(name)
            for name in base_df.columns
            if name not in key_cols
        )
        return df.groupBy(*key_cols).agg(*aggregates).select(*base_df.columns)

    versioned_dfs = [
        df.withColumn("_age", F.lit(-index)) for index, df in enumerate(layer_dfs)
    ]
    if keys:
        return get_latest_records(keys.select_from(union_by_name(versioned_dfs)))
    upserts = get_latest_records(union_by_name(versioned_dfs[1:]))
    return upserts.unionByName(base_df.join(upserts, list(key_cols), "left_anti"))


def first_layer_to_compact(layers: Sequence[BucketedTable]) -> int | None:
    """Return the index from which layers should be compacted, or None if the layer limit is not exceeded.

    A layer is rewritten only when the newer layers add up to a significant fraction of its size, so
    frequent small updates do not force rewrites of a large table.
    """
    if len(layers) <= _MAX_LAYERS:
        return None
    start = len(layers) - 2
    while start and layers[start - 1].size <= _GROWTH_PER_LAYER * sum(
        layer.size for layer in layers[start:]
    ):
        start -= 1
    return start


def _bucket_expr(key_cols: Sequence[str], num_buckets: int = _MAX_BUCKETS) -> str:
    return f"pmod(xxhash64({', '.join(key_cols)}), {num_buckets})"


def _write_buckets(
    df: DataFrame, path: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, salting hot keys across several files to parallelize their writes and reads."""
    [hot_keys] = find_hot_keys(df, key_cols)
    bucketed_df = df.withColumn(
        _BUCKET_COL, F.expr(_bucket_expr(key_cols, num_buckets))
    )
    bucketed_df = bucketed_df.repartition(
        _BUCKET_COL,
        (
            F.pmod(F.xxhash64(*df.columns), hot_keys.shard_count())
            if hot_keys
            else F.lit(0)
        ),
    )
    bucketed_df.sortWithinPartitions(_BUCKET_COL, *key_cols).write.partitionBy(
        _BUCKET_COL
    ).parquet(path)
    HadoopPath(df.sparkSession, f"{path}/{_COUNT_MARKER}{num_buckets}").touch()
