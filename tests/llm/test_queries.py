"""End-to-end tests for the built-in corpus report queries on full tables."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.cross_polytope import normalize_rows
from linkloom.llm.pieces import PieceModel
from linkloom.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_by_id, reference_components, create_df
from tests.llm.test_importance import expected_sample
from tests.llm.test_pii import reference_plain_spans
from tests.llm.test_simhash import fingerprint

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def texts(spark, medium_crawl):
    return collect_by_id(read_table(spark, medium_crawl, "documents"), "text")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_benchmark_overlap_matches_sql_without_python_udfs(
    spark, medium_crawl, capsys, monkeypatch
):
    def explain_and_write(df):
        df.explain()
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_write))
    report_df = queries.benchmark_overlap(spark, medium_crawl)
    assert_matches_sql(report_df, queries.BENCHMARK_OVERLAP_SQL, medium_crawl)
    assert not report_df.where("contaminated").isEmpty()
    report_df.explain()
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans and not re.search(
        "Python|Arrow|Pandas|ExistingRDD", plans
    )


def test_archived_pages_round_trip(spark, medium_crawl, tmp_path):
    source_df = read_table(spark, medium_crawl, "pages")
    duplicates_df = source_df.where("page_id % 3 = 0").withColumn(
        "page_id", -1 - F.col("page_id")
    )
    source_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    pages = collect_by_id(read_table(spark, str(tmp_path), "pages"), "html", "page_id")
    response_id_by_html = {pages[page_id]: page_id for page_id in sorted(pages)}

    def build_expected_row(page_id, html):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_fields = (
            ("response", None)
            if response_id_by_html[html] == page_id
            else ("revisit", response_id_by_html[html])
        )
        return page_id, len(html.encode()), digest, *record_fields

    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)).collect(),
        map(build_expected_row, pages, pages.values()),
    )


def test_detects_held_out_toxic_documents(spark, large_crawl):
    scored_df = queries.toxicity_scores(spark, large_crawl).join(
        read_table(spark, large_crawl, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.held_out and row.toxic == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.93
    assert (toxic_scores >= 0.3).mean() > 0.85 and (clean_scores >= 0.3).mean() < 0.03


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_crawl, tmp_path
):
    docs_df = read_table(spark, medium_crawl, "documents")
    true_labels = {
        doc_id: lang
        for doc_id, lang in collect_by_id(docs_df, "lang").items()
        if is_held_out(doc_id)
    }
    relabelled_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(*true_labels), "xx").otherwise(F.col("lang")),
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_by_id(
        queries.language_mixtures(spark, str(tmp_path)).where("held_out"), "lang_pred"
    )
    assert predictions.keys() == true_labels.keys()
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, lang in true_labels.items()])
        > 0.97
    )


def test_pii_report_matches_reference_plain_spans(spark, medium_crawl, texts):
    def build_expected_row(doc_id, text):
        spans = reference_plain_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_same_rows(
        queries.personal_data_spans(spark, medium_crawl).collect(),
        map(build_expected_row, texts, texts.values()),
    )


def test_token_counts_match_sentencepiece(spark, medium_crawl, texts):
    counts = dict(
        zip(texts, map(len, PieceModel().processor.encode(list(texts.values()))))
    )
    expected = [
        (n, len(text.encode()), counts[n], counts[n] > 4_096)
        for n, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, medium_crawl).collect(), expected)


def test_sampled_segmentations_decode_to_original_text(spark, medium_crawl, texts):
    rows = queries.sampled_segmentations(spark, medium_crawl).toArrow().to_pylist()
    processor = PieceModel().processor
    assert {row["doc_id"] for row in rows} == texts.keys()
    assert all(
        processor.decode(row["ids"]) == texts[row["doc_id"]] and row["round_trip"]
        for row in rows
    )


def test_exact_duplicates_share_fingerprint_and_component(spark, medium_crawl, texts):
    rows = queries.text_duplicates(spark, medium_crawl).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        n: f"{fingerprint(t):016x}" for n, t in texts.items()
    }
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def test_embedding_duplicates_match_brute_force(spark, medium_crawl, tmp_path):
    base_vectors = np.array(
        list(
            collect_by_id(
                read_table(spark, medium_crawl, "embeddings"), "embedding", "vec_id"
            ).values()
        )
    )
    noise = np.random.default_rng(0).standard_normal((300, 64)) * base_vectors.std() / 5
    vectors = np.vstack(
        [base_vectors, base_vectors[np.arange(300) % 100] + noise]
    ).astype(np.float32)
    create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_id, n == component_id)
        for n, component_id in components.items()
    ]
    assert adjacency.sum() > len(vectors) + 1_000
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)).collect(), expected
    )


def test_shards_are_balanced_by_byte_size(spark, medium_crawl, texts):
    loads = [
        load
        for _, load in queries.balanced_shards(spark, medium_crawl)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert (len(loads), sum(loads)) == (
        16,
        sum(len(text.encode()) + 1 for text in texts.values()),
    )
    assert max(loads) - min(loads) < min(loads) / 1_000


def test_importance_sample_matches_brute_force(spark, medium_crawl, texts):
    target_texts = [
        row.text for row in read_table(spark, medium_crawl, "benchmark").collect()
    ]
    sample_df = queries.importance_sample(spark, medium_crawl)
    assert {dtype for _, dtype in sample_df.dtypes} == {"bigint"}
    assert_same_rows(
        sample_df.collect(), expected_sample(list(texts.items()), target_texts)
    )


def test_repeated_passages_match_sql(spark, medium_crawl):
    report_df = queries.repeated_passages(spark, medium_crawl)
    assert_matches_sql(report_df, queries.REPEATED_WORDS_SQL, medium_crawl)
    assert not report_df.where("n_removed BETWEEN 1 AND n_words - 1").isEmpty()


def test_whitened_embeddings_match_numpy_reference(spark, medium_crawl, tmp_path):
    vectors = collect_by_id(
        read_table(spark, medium_crawl, "embeddings"), "embedding", "vec_id"
    )
    vectors |= {-n: vectors[0] for n in range(1, 200)}
    invalid_rows = [(-200, None), (-201, [None] * 64), (-202, [float("nan")] * 64)]
    create_df(spark, [*vectors.items(), *invalid_rows], EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    ids, components, count, deviation, whitened, explained, error = (
        c.to_numpy().reshape(-1, 4) for c in result_df.toArrow()
    )

    quantized = np.floor(256 * np.array([vectors[n] for n in sorted(vectors)])).astype(
        np.int64
    )
    points = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = (
        (quantized - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]
    assert (
        (ids.T == sorted(vectors)).all()
        and (components == [1, 2, 3, 4]).all()
        and (count == len(points)).all()
    )
    assert (
        deviation.T
        == np.square(len(points) * quantized - points.sum(axis=0)).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10
    )
    assert (
        np.allclose(
            explained, eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12, atol=0
        )
        and error.max() < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "deviations"),
    [([], []), ([[0.5]], []), ([[3e38], [-1.0]], [None, None])],
)
def test_whitening_handles_zero_variance_and_extreme_values(
    spark, tmp_path, vectors, deviations
):
    create_df(spark, enumerate(vectors), EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert [
        row.deviation
        for row in queries.whitened_embeddings(spark, str(tmp_path)).collect()
    ] == deviations
