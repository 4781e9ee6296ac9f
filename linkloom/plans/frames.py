"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the full outer join of DataFrames that are unique on ``key_cols`` and share no other columns.

    Implemented as an aggregation because Spark multiplies size estimates across a join. In a loop, the
    number of digits in the estimate would double with every iteration, even across checkpoints.
    """
    union_df = union_by_name(dfs)
    aggregates = [
        F.expr(f"max({name}) AS {name}")
        for name in union_df.columns
        if name not in key_cols
    ]
    return union_df.groupBy(*key_cols).agg(*aggregates)


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
