"""Convert raw documents to training tokens: filter by language, deduplicate, decontaminate, redact PII, tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, regardless of their names or nulls. Text is never truncated,
only the second stage removes duplicate rows, and empty input produces empty output.

    spark-submit --py-files linkloom.zip corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.filesystem import require_new_paths
from linkloom.llm import decontamination, language, pii, segmentation, simhash
from linkloom.plans.workspace import Workspace, store
from linkloom.session import build_session
from linkloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``, then drop documents with no letters or no dominant language.

    Null and empty texts are dropped. Rows with a null ``lang`` are classified by their text like any other.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the smallest ``doc_id``. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return pii.redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``segmentations`` and the first segmentation's ``n_tokens`` to every row. Null text has no tokens."""
    segmented = segmentation.sample_segmentations(docs)
    return segmented.withColumn(
        "n_tokens", F.expr("bigint(size(segmentations[0].ids))")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    A stage's input is released as soon as its output is written, so at most two copies exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
        for stage in initial_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        docs = store(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    require_new_paths(spark, output=args.output)
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
