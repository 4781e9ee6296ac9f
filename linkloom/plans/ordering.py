"""Row numbers, running totals and top-N queries that never sort a table or a hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.skew import HotKeys, find_hot_keys
from linkloom.plans.workspace import store
from linkloom.validation import require_integer

PIECE_SIZE = 1_000

_SLICE_COL = "_slice"
_POSITION_COL = "_position"
_INPUT_PARTITION_COL = "_origin"
# monotonically_increasing_id stores the position within the partition in its low 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based global row number in the given order."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = store(
        _range_partition(df, order_by).withColumn(_POSITION_COL, position)
    )
    [offset] = _slice_offsets(sorted_df, [F.lit(1)])
    return sorted_df.withColumn(output_col, offset + F.col(_POSITION_COL)).drop(
        _SLICE_COL, _POSITION_COL
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **count_cols: str
) -> DataFrame:
    """For each ``name=column``, add the running total of that integer column, including the current row."""
    sorted_df = store(_range_partition(df, order_by))
    offsets = _slice_offsets(
        sorted_df, [F.col(column) for column in count_cols.values()]
    )
    running_window = (
        Window.partitionBy(_SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offset + F.sum(column).over(running_window)
        for (name, column), offset in zip(count_cols.items(), offsets)
    }
    return sorted_df.withColumns(totals).drop(_SLICE_COL)


def number_rows_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group in the given order.

    Regular groups use a window function. Hot groups are sorted across multiple tasks instead.
    """
    if hot_keys is None:
        [hot_keys] = find_hot_keys(df, [group_col])
    position = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    if not hot_keys:
        return df.withColumn(output_col, position)
    is_hot = hot_keys.shard_count() > 1
    numbered_df = number_rows(df.filter(is_hot), [group_col, *order_by], output_col)
    # Safe to broadcast: one row per hot key, and fewer than two hot keys per shuffle partition.
    offsets_df = F.broadcast(
        numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    )
    hot_df = numbered_df.join(offsets_df, group_col).withColumn(
        output_col, F.col(output_col) - F.col("_start")
    )
    return (
        df.filter(~is_hot)
        .withColumn(output_col, position)
        .unionByName(hot_df.drop("_start"))
    )


def assign_pieces(
    df: DataFrame,
    group_col: str,
    order_by: Column | str,
    piece_size: int | None,
    sized_like: DataFrame,
) -> DataFrame:
    """Add ``piece_no``, splitting each group's sorted rows into chunks of ``piece_size`` (one chunk if None).

    Hot keys are detected in ``sized_like``, a cheaper DataFrame with similar group sizes.
    """
    if piece_size is None:
        return df.withColumn("piece_no", F.lit(0).cast("bigint"))
    require_integer("piece_size", piece_size, minimum=1)
    [hot_keys] = find_hot_keys(sized_like, [group_col])
    numbered_df = number_rows_per_group(df, group_col, [order_by], "piece_no", hot_keys)
    return numbered_df.withColumn("piece_no", F.expr(f"piece_no DIV {piece_size}"))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a one-based row number in ``place``.

    Each task applies the limit before the shuffle, so hot groups do not cause skew. Spark does this
    automatically for small limits; larger ones get an explicit first pass per input partition.
    """

    def limit_per_group(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn(_INPUT_PARTITION_COL, F.spark_partition_id()),
            _INPUT_PARTITION_COL,
            *group_cols,
        )
    return limit_per_group(df, *group_cols).drop(_INPUT_PARTITION_COL)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows. The input partition ID breaks ties, so equal rows can be split."""
    return (
        df.withColumn(_INPUT_PARTITION_COL, F.spark_partition_id())
        .repartitionByRange(*order_by, _INPUT_PARTITION_COL)
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.spark_partition_id().alias(_SLICE_COL))
    )


def _slice_offsets(sorted_df: DataFrame, count_cols: Sequence[Column]) -> list[Column]:
    """Return each count column's sum over all preceding range partitions. Collects one row per partition."""
    rows = (
        sorted_df.groupBy(_SLICE_COL)
        .agg(*(F.sum(column) for column in count_cols))
        .collect()
    )
    offsets = []
    for index in range(1, len(count_cols) + 1):
        totals = {row[0]: row[index] for row in rows}
        starts = accumulate(
            (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
        )
        offsets.append(
            F.expr(f"array({', '.join(f'{start}L' for start in starts)})[{_SLICE_COL}]")
        )
    return offsets
