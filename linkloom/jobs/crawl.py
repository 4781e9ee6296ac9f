"""Prepare crawl data for ranking by extracting links from pages and resolving redirects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.filesystem import require_new_paths
from linkloom.functions.markup import decode_attribute_value, extract_href_attributes
from linkloom.functions.urls import resolve_url, trim_url, canonicalize_url
from linkloom.graph import ENDPOINT_COLUMNS, Graph, drop_null_endpoints
from linkloom.operators.structure import triplets
from linkloom.plans.chains import follow_pointers
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import find_hot_keys, lookup_join, salted_join
from linkloom.plans.workspace import Workspace, materialize_and_count, store
from linkloom.sources.edge_files import read_edge_list, write_edge_list
from linkloom.sources.quarantine import set_aside
from linkloom.validation import require_columns

DICTIONARY_SCHEMA = "id bigint, url string"


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the canonical ``src_url, dst_url`` of every link between HTTP(S) URLs.

    ``pages`` must have ``url, html`` columns. Each ``<a>`` tag's ``href`` is resolved against the page URL,
    ignoring any ``<base>`` tag. Duplicate links and self-links are kept. No shuffle is required.
    """
    require_columns(pages, "pages", url="string", html="string")
    anchors = pages.filter(_is_valid_page()).select(
        _canonical_page_url().alias("src_url"),
        F.explode(extract_href_attributes(F.col("html"))),
    )
    hrefs = anchors.select(
        "src_url", trim_url(decode_attribute_value(F.col("col"))).alias("href")
    )
    # Use a generator so each URL is evaluated once; a filter would re-evaluate the expression.
    targets = hrefs.select(
        "src_url",
        F.explode(F.array(resolve_url(F.col("src_url"), F.col("href")))).alias(
            "target"
        ),
    )
    return targets.select(
        "src_url",
        F.explode(F.array_compact(F.array(canonicalize_url(F.col("target"))))).alias(
            "dst_url"
        ),
    )


def write_crawl_graph(pages: DataFrame, folder: str) -> None:
    """Write the links from :func:`extract_page_links` to ``<folder>/edges`` as edge-list files for ranking.

    ``<folder>/dictionary`` maps each ``id`` to its ``url``. Ids are assigned from 0 in URL order,
    so pages from the same site get adjacent ids. Pages with an invalid URL or null HTML are written to
    ``<folder>/quarantine``. ``folder`` must not already exist.
    """
    spark = pages.sparkSession
    links = extract_page_links(pages)
    require_new_paths(spark, folder=folder)
    set_aside(
        pages.filter(~_is_valid_page()),
        f"{folder}/quarantine",
        "page has no web address or no HTML",
    )
    with Workspace(spark) as workspace:
        links, link_count = materialize_and_count(workspace.store, links)
        urls = links.select(F.explode(F.array(*links.columns)).alias("url")).distinct()
        dictionary = store(
            number_rows(urls, ["url"], "id").select("id", "url"), f"{folder}/dictionary"
        )
        for endpoint, hot_keys in zip(
            ENDPOINT_COLUMNS,
            find_hot_keys(links, ["src_url"], ["dst_url"], rows=link_count),
        ):
            links = salted_join(
                links,
                dictionary.toDF(endpoint, *hot_keys.key),
                hot_keys.key,
                hot=hot_keys,
            ).drop(*hot_keys.key)
        write_edge_list(links, f"{folder}/edges")


def read_crawl_graph(spark: SparkSession, folder: str) -> Graph:
    """Read a graph written by :func:`write_crawl_graph`, including each vertex's ``url``."""
    dictionary = spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{folder}/dictionary")
    return Graph(dictionary, read_edge_list(spark, f"{folder}/edges"))


def find_redirect_targets(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return the final target of each ``id`` in ``redirects`` that has an out-edge, as ``id, target, hops``.

    Each redirect follows its latest edge by ``seen_at``, treating null as earliest and breaking ties by the
    smallest ``dst``. ``hops`` counts the redirects followed. ``target`` and ``hops`` are null if the chain loops.
    """
    require_columns(redirects, "redirects", id="bigint")
    redirect_edges = lookup_join(
        drop_null_endpoints(edges),
        redirects.selectExpr("id AS src"),
        ["src"],
        "left_semi",
    )
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    latest_target = F.expr("~max(struct(seen_at, ~dst AS reversed)).reversed AS target")
    return follow_pointers(
        redirect_edges.groupBy(F.expr("src AS id")).agg(latest_target)
    )


def resolve_redirects(edges: DataFrame, redirects: DataFrame, folder: str) -> DataFrame:
    """Point edges at their final redirect targets, write them to ``<folder>/edges``, and read them back.

    Replaces ``dst`` with the target from :func:`find_redirect_targets` and adds ``original_dst`` and ``hop_count``.
    Edges from redirects are dropped, and edges leading into a redirect loop go to ``<folder>/quarantine``. All others
    are kept with their columns, even if they become duplicates or self-loops. ``folder`` must not already exist.
    """
    require_new_paths(edges.sparkSession, folder=folder)
    chains = find_redirect_targets(edges, redirects).select(
        "id", F.struct("target", "hops").alias("chain")
    )
    attribute_cols = [
        name
        for name in edges.columns
        if name not in (*ENDPOINT_COLUMNS, "original_dst", "hop_count")
    ]
    with Workspace(edges.sparkSession) as workspace:
        joined = workspace.store(
            triplets(Graph(chains, drop_null_endpoints(edges)))
            .filter("src_chain IS NULL")
            .drop("src_chain")
        )
        is_redirect_loop = F.expr("dst_chain IS NOT NULL AND dst_chain.target IS NULL")
        set_aside(
            joined.filter(is_redirect_loop).drop("dst_chain"),
            f"{folder}/quarantine",
            "redirects never end",
        )
        resolved_edges = joined.filter(~is_redirect_loop).select(
            "src",
            F.expr("coalesce(dst_chain.target, dst) AS dst"),
            F.expr("dst AS original_dst"),
            F.expr("coalesce(dst_chain.hops, 0) AS hop_count"),
            *attribute_cols,
        )
        return store(resolved_edges, f"{folder}/edges")


def _canonical_page_url() -> Column:
    return canonicalize_url(trim_url(F.col("url")))


def _is_valid_page() -> Column:
    return _canonical_page_url().isNotNull() & F.col("html").isNotNull()
