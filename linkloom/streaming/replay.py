"""Backfill: replay a stored table through a streaming job in several batches of files.

The job is rebuilt for each batch and resumes from its checkpoints, as a scheduled run would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.filesystem import HadoopPath
from linkloom.streaming.job import StreamJob, read_text_stream, read_parquet_stream
from linkloom.validation import require_integer

JobBuilder = Callable[[DataFrame, str], StreamJob]


def replay_table(
    df: DataFrame, schema: str, build_job: JobBuilder, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` as Parquet files in ``<folder>/inbox`` and return the job's final result."""

    def resume_job() -> StreamJob:
        return build_job(
            read_parquet_stream(df.sparkSession, f"{folder}/inbox", schema), folder
        )

    return _replay(df, "parquet", resume_job, folder, num_batches)


def replay_lines(
    lines_df: DataFrame, build_job: JobBuilder, folder: str, num_batches: int = 3
) -> DataFrame:
    """Like :func:`replay_table`, but replay the ``line_text`` column as text files."""

    def resume_job() -> StreamJob:
        return build_job(
            read_text_stream(lines_df.sparkSession, f"{folder}/inbox"), folder
        )

    return _replay(
        lines_df.select("line_text"), "text", resume_job, folder, num_batches
    )


def _replay(
    df: DataFrame,
    file_format: str,
    resume_job: Callable[[], StreamJob],
    folder: str,
    num_batches: int,
) -> DataFrame:
    require_integer("deliveries", num_batches, minimum=1)
    spark = df.sparkSession
    batched_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    batched_df.write.partitionBy("delivery").format(file_format).save(
        f"{folder}/pending"
    )
    HadoopPath(spark, f"{folder}/inbox").make_folder()
    pending_dirs = HadoopPath(spark, f"{folder}/pending/delivery=*").matches()
    for batch_index in range(max(len(pending_dirs), 1)):
        if pending_dirs:
            HadoopPath(spark, pending_dirs[batch_index]).move_to(
                HadoopPath(spark, f"{folder}/inbox/{batch_index}")
            )
        job = resume_job()
        job.catch_up()
    return job.read()
