"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

The SQL constants are the DuckDB equivalents of the queries that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import (
    decontamination,
    embeddings,
    importance,
    language,
    pii,
    repeats,
    segmentation,
    sharding,
    simhash,
    toxicity,
    warc,
    whitening,
)
from linkloom.llm.rows import text_or_empty
from linkloom.llm.token_counts import count_tokens
from linkloom.plans.workspace import Workspace, scratch_path
from linkloom.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 4_096
SHARDS = 16
GRID_STEPS = 256
COMPONENTS = 4

BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[n + 1 : n + 13], ' ') FOR n IN range(greatest(len(words) - 12, 1))])
            AS phrase
    FROM split WHERE is_item AND len(words) > 0),
runs AS (
    SELECT id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)])
            AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item"""

REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS start,
        unnest([array_to_string(words[n + 1 : n + 35], ' ') FOR n IN range(len(words) - 34)]) AS phrase
    FROM split),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split)
        ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read back each record's metadata."""
    path = scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all spans, obfuscated or not."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    plain_spans = F.expr("filter(pii_spans, span -> NOT span.disguised)")
    return (
        pii.detect_pii(_read_documents(spark, data_dir))
        .withColumn("plain", plain_spans)
        .select(
            "doc_id",
            *(
                F.expr(
                    f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
                )
                for kind in pii.PII_KINDS
            ),
            F.sha2(format_spans("plain"), 256).alias("base_sha256"),
            format_spans("pii_spans").alias("spans"),
            F.expr("bigint(size(pii_spans) - size(plain)) AS n_disguised"),
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(n_hit) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and sampled segmentation, with token ids, scores and a round-trip check."""
    sampled = segmentation.sample_segmentations(_read_documents(spark, data_dir))
    exploded = sampled.select(
        "doc_id", F.posexplode("segmentations").alias("sample_no", "sample")
    )
    return exploded.selectExpr(
        "doc_id", "sample_no", "bigint(size(sample.ids)) AS n_tokens", "sample.*"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language mixture (as JSON); training excludes the holdout set."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~_is_held_out()))
    )
    mixture = F.to_json("languages").alias("mixture")
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", mixture
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, colocating identical texts.

    Balancing by bytes does not guarantee stable assignments when a shard is added, so ``grown_shard`` is null.
    """
    manifest = sharding.build_shard_manifest(_read_documents(spark, data_dir), SHARDS)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if in the 5% sample."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = importance.fit_importance_model(
        docs, read_table(spark, data_dir, "benchmark")
    )
    sampled = importance.sample_documents(
        importance.add_importance_weights(docs, model).drop("text")
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = repeats.remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten the finite embeddings, returning one row per embedding and leading component.

    The model is fitted on the ``n`` distinct quantized vectors, so duplicates do not bias it. ``deviation``
    is the exact squared distance from their mean, times ``n`` squared; it is null on 64-bit overflow.
    ``identity_error`` measures how far their covariance after whitening is from the identity matrix.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * GRID_STEPS)
    )
    vectors = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_finite_vector()
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    with Workspace(spark) as workspace:
        distinct_vectors = workspace.store(vectors.select("embedding").distinct())
        model = whitening.fit_whitening(distinct_vectors, COMPONENTS)
        whitened_vectors = workspace.store(
            whitening.whiten(distinct_vectors, model).select("whitened")
        )
        identity_error = whitening.vector_moments(
            whitened_vectors, "whitened"
        ).identity_error
    count = F.lit(model.moments.count).cast("bigint")
    sums = F.lit(model.moments.sums).try_cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(count, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        whitening.whiten(vectors.withColumn("deviation", deviation), model)
        .select(
            "vec_id",
            "deviation",
            "whitened",
            F.posexplode(F.lit(model.explained)).alias("index", "explained"),
        )
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            F.get("whitened", "index").alias("whitened"),
            "explained",
            F.lit(identity_error).alias("identity_error"),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is excluded from training."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
