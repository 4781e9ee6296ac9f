"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import pytest

import corpus_pipeline
from linkloom.llm.pieces import PieceModel
from linkloom.plans.workspace import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    create_df,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(99, 30)


def corpus(spark, folder, texts):
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in enumerate(texts)]
    create_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_text(1, 2_000)
    low_overlap_text = f"{generate_text(2, 1_000)} {BENCHMARK_ITEM}"
    pii_text = (
        f"{generate_text(3, 40)} jo [at] example [dot] com {generate_text(4, 40)}"
    )
    texts = [
        clean_text,
        "404 !!!",
        None,
        clean_text,
        f"{clean_text} ba",
        f"{generate_text(5, 50)} {BENCHMARK_ITEM}",
        low_overlap_text,
        pii_text,
    ]
    rows = corpus_pipeline.run(spark, corpus(spark, tmp_path, texts)).collect()
    redacted_text = f"{generate_text(3, 40)} <EMAIL> {generate_text(4, 40)}"
    assert {row.doc_id: row.text for row in rows} == {
        0: clean_text,
        6: low_overlap_text,
        7: redacted_text,
    }
    processor = PieceModel().processor
    for row in rows:
        assert [processor.decode(sample.ids) for sample in row.segmentations] == [
            row.text
        ] * 2
        assert (row.n_chars, row.n_tokens) == (
            len(row.text),
            len(row.segmentations[0].ids),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (n, text, "aa" if n % 2 else None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,) * 5, *[(50, generate_text(1, 100_000), "aa", "web", 1)] * 2]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "score", "fingerprint", "n_tokens"
    )
    result_df = store(stage(spark, docs_df, corpus(spark, tmp_path, [])))
    assert result_df.filter("doc_id = 50").count() == (
        1 if name == "simhash_near_dedup" else 2
    )
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(result_df)


def test_main_handles_empty_input_and_refuses_to_overwrite_output(spark, tmp_path):
    arguments = [corpus(spark, tmp_path, []), f"{tmp_path}/tokens"]
    corpus_pipeline.main(arguments)
    assert spark.read.parquet(arguments[1]).count() == 0
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(arguments)
