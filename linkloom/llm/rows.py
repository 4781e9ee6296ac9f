"""Adding results to the caller's rows, whatever other columns those have.

Every operator follows one rule for names: a result column replaces an input column of the same name,
and no other input column is touched or confused with a working column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.arrays import chunk_by_size


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as empty, and bytes that are not UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """A join key that is never null and parts different texts under one ``doc_id``.

    Keys sort by ``doc_id``, with null ids last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def pack_rows(frame: DataFrame, **working: Column) -> DataFrame:
    """Each row as one struct ``row``, beside the named working columns; ``row.*`` unpacks it."""
    return frame.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items()),
    )


def sample_by_lowest_hash(
    frame: DataFrame, hashed: str, rows: int, count: int
) -> DataFrame:
    """The ``count`` rows, of about ``rows``, in which the 64-bit hash ``hashed`` is lowest.

    A generous cut comes first, so that not every partition sends its own ``count`` rows to one task.
    """
    cut = (2 * count + 100) * 2**64 // max(rows, 1) - 2**63
    return (
        frame.where(F.col(hashed) <= min(cut, 2**63 - 1)).orderBy(hashed).limit(count)
    )


def add_computed_columns(
    frame: DataFrame,
    source: Column,
    compute: Callable[..., Sequence],
    fields: str,
    portion: int,
    *more: Column,
) -> DataFrame:
    """Add the columns ``fields``, which ``compute`` derives from whole values of ``source`` and ``more``.

    Only those values go to Python. ``compute`` gets about ``portion`` bytes of ``source`` at a time,
    which bounds its working memory, and returns one array or list per field.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in chunk_by_size(batch.field(0), portion):
                yield pa.record_batch(
                    list(compute(*batch[part].flatten())), schema=schema
                ).to_struct_array()

    # Longer than every present name, so it cannot be one of them.
    found = "_" * (1 + max(map(len, frame.columns)))
    # The marking keeps the optimizer from computing the result a second time inside a later filter.
    result = F.arrow_udf(in_portions, struct).asNondeterministic()(
        F.struct(source, *more)
    )
    columns = {name: F.col(found)[name] for name in struct.names}
    return frame.withColumn(found, result).withColumns(columns).drop(found)


def map_batches(
    frame: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    fields: str,
) -> DataFrame:
    """Replace each partition by what ``compute`` yields for it: one array or list per field at a time."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=schema)

    return frame.mapInArrow(typed, struct)
