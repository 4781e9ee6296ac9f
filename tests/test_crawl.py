"""The pages and URLs in this module are synthetic test data."""

from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit

import pytest

from linkloom.cli import main
from linkloom.jobs.crawl import (
    extract_page_links,
    read_crawl_graph,
    resolve_redirects,
    write_crawl_graph,
)
from linkloom.plans.chains import follow_pointers
from linkloom.queries import jobs
from linkloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.graphs import HIGHEST, LOWEST, create_df, utc_datetime

PAGE_SCHEMA = "url string, html string"
TIMESTAMPED_EDGE_SCHEMA = "src bigint, dst bigint, seen_at timestamp"

# Examples from RFC 3986, section 5.4 (base URL http://a/b/c/d;p?q), plus additional cases.
URL_RESOLUTION_CASES = {
    "g": "http://a/b/c/g",
    "./g/.": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g/",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g/.g./g..": "http://a/b/c/..g/.g./g..",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "x//../y//z": "http://a/b/c/x/y//z",
    "g?": "http://a/b/c/g?",
    " \tHTTPS://Jo:Pw@ÉX.Org:80?Q=%C3%a9#top\n": "https://Jo:Pw@Éx.org:80/?Q=%C3%a9",
    "http://[FE80::1]:8/A/../É": "http://[fe80::1]:8/É",
    "http:g": None,
    "http:///g": None,
    "http://user@:80/": None,
    "ftp://a/": None,
    "mailto:jo@example.com": None,
}
LINK_EXTRACTION_CASES = {
    "<A class=x HREF = '/1' href=/2><a\nhref=/3/><a/href=\"/4\"/>": ["/1", "/3/", "/4"],
    "<a href><a name=href><abbr href=/1><area href=/2><a data-href=/3 title=' href=/4'>": [
        "/"
    ],
    "<!-- <a href=/1> --><!--><a href=/2><!-- <a href=/3>": ["/2"],
    "<SCRIPT>'</scripts><a href=/1>'</script ><a href=/2><style><a href=/3></style><title><a href=/4>": [
        "/2"
    ],
    "<img alt='><a href=/1>'>1 < 2 <a title='>' href=/2></a href=/3><a href='/4": [
        "/2"
    ],
    "<a href='/?a&amp;amp;b'><a href='/?a=1&copy=2&notit&eacute;&#x41;&#66&amp;lt;&#32;'>": [
        "/?a&amp;b",
        "/?a=1&copy=2&notitéAB&lt;",
    ],
    f"<p {'x=y ' * 100_000}>{'<' * 100_000}<a href=/1><a href=/1>{'<a ' * 100_000}": [
        "/1",
        "/1",
    ],
}


def test_resolves_and_canonicalises_urls(spark):
    html = "".join(f'<a href="{href}">' for href in URL_RESOLUTION_CASES)
    links = extract_page_links(
        create_df(spark, [(" HTTP://A/b/c/d;p?q#f ", html)], PAGE_SCHEMA)
    ).collect()
    assert links == [
        ("http://a/b/c/d;p?q", target)
        for target in URL_RESOLUTION_CASES.values()
        if target
    ]


def test_extracts_links_only_from_anchor_elements(spark):
    links = extract_page_links(
        create_df(
            spark,
            [(f"http://h{n}", html) for n, html in enumerate(LINK_EXTRACTION_CASES)],
            PAGE_SCHEMA,
        )
    ).collect()
    assert links == [
        (f"http://h{n}/", f"http://h{n}{path}")
        for n, paths in enumerate(LINK_EXTRACTION_CASES.values())
        for path in paths
    ]


def test_crawl_graph_matches_stdlib_parsers(spark, medium_crawl):
    def canonicalise_url(url):
        parts = urlsplit(urldefrag(url).url)
        return parts._replace(
            netloc=parts.netloc.lower(), path=parts.path or "/"
        ).geturl()

    expected = Counter()
    for page in read_table(spark, medium_crawl, "pages").collect():
        parser, tags = HTMLParser(), []
        parser.handle_starttag = (
            lambda tag, attrs, parsed_tags=tags: parsed_tags.append((tag, dict(attrs)))
        )
        parser.feed(page.html)
        targets = (
            urljoin(page.url, attrs["href"])
            for tag, attrs in tags
            if tag == "a" and "href" in attrs
        )
        expected.update(
            (canonicalise_url(page.url), canonicalise_url(target)) for target in targets
        )
    rows = jobs.crawl_graph_job(spark, medium_crawl).collect()
    assert {(row.src_url, row.dst_url): row.edge_count for row in rows} == expected
    id_url_pairs = sorted(
        {
            pair
            for row in rows
            for pair in ((row.src, row.src_url), (row.dst, row.dst_url))
        }
    )
    assert id_url_pairs == list(
        enumerate(sorted({url for pair in expected for url in pair}))
    )


def test_quarantines_invalid_pages_and_assigns_one_id_per_url_under_skew(
    spark, tmp_path, as_if_large
):
    invalid_pages = [
        (None, "<a href=http://x/>"),
        ("file:///a", ""),
        ("http://", ""),
        ("http://b/", None),
    ]
    pages = [("http://a", f"<a href=/><a href=/{n % 2}>") for n in range(20)] + [
        ("http://c/", "")
    ]
    create_df(spark, pages + invalid_pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages"
    )
    assert main(["extract-links", f"{tmp_path}/pages", f"{tmp_path}/graph"]) == 0
    graph = read_crawl_graph(spark, f"{tmp_path}/graph")
    assert_same_rows(
        graph.vertices.collect(), enumerate(["http://a/", "http://a/0", "http://a/1"])
    )
    assert Counter(graph.edges.select("src", "dst").collect()) == {
        (0, 0): 20,
        (0, 1): 10,
        (0, 2): 10,
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/graph/quarantine").collect(), invalid_pages
    )
    assert main(["extract-links", f"{tmp_path}/pages", f"{tmp_path}/graph"]) == 1


def test_follow_pointers_resolves_long_chains_and_returns_null_for_cycles(spark):
    cyclic_pointers = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *((-n - 1, -n) for n in range(4, 100)),
    ]
    pointers_df = create_df(
        spark,
        [*((n, n + 1) for n in range(3_000)), *cyclic_pointers],
        "id bigint, target bigint",
    )
    expected = [(n, 3_000, 3_000 - n) for n in range(3_000)] + [
        (n, None, None) for n, _ in cyclic_pointers
    ]
    assert_same_rows(follow_pointers(pointers_df).collect(), expected)


def test_resolves_link_destinations_using_latest_redirects(
    spark, tmp_path, as_if_large
):
    early = utc_datetime(2025, 1, 1)
    late = utc_datetime(2025, 2, 1)
    redirects = [
        (10, 1, None),
        (10, 2, early),
        (10, 11, late),
        (11, HIGHEST, late),
        (11, LOWEST, late),
    ]
    redirects += [
        (12, 13, None),
        (13, 12, None),
        (14, 1, None),
        *((n, 10, None) for n in range(20, 30)),
    ]
    edges = [
        *[(1, 10, None)] * 9,
        (1, 14, None),
        (2, 15, None),
        (2, 12, None),
        (3, 25, None),
        (15, None, late),
    ]
    create_df(spark, redirects + edges, TIMESTAMPED_EDGE_SCHEMA).write.parquet(
        f"{tmp_path}/edges"
    )
    spark.range(10, 30).write.parquet(f"{tmp_path}/ids")
    assert (
        main(
            [
                "resolve-redirects",
                f"{tmp_path}/edges",
                f"{tmp_path}/out",
                "--redirects",
                f"{tmp_path}/ids",
            ]
        )
        == 0
    )
    expected = [
        *[(1, LOWEST, 10, 2)] * 9,
        (1, 1, 14, 1),
        (2, 15, 15, 0),
        (3, LOWEST, 25, 3),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/edges").drop("seen_at").collect(), expected
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").collect() == [(2, 12, None)]


def test_empty_input_yields_empty_graph_and_existing_output_raises(spark, tmp_path):
    write_crawl_graph(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/graph")
    assert read_crawl_graph(spark, f"{tmp_path}/graph").edges.collect() == []
    assert (
        resolve_redirects(
            create_df(spark, [], TIMESTAMPED_EDGE_SCHEMA),
            spark.range(0),
            f"{tmp_path}/out",
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        resolve_redirects(
            create_df(spark, [], TIMESTAMPED_EDGE_SCHEMA),
            spark.range(0),
            f"{tmp_path}/out",
        )
