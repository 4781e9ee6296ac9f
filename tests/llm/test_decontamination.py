import re

import pytest

from linkloom.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    remove_benchmark_spans,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = generate_text(1, 13)
ITEMS = [
    (1, generate_text(2, 40)),
    (2, PASSAGE),
    (10, f"{PASSAGE} and more"),
    (10, f"{PASSAGE} and more"),
    (3, "Short, ÉCOLE item"),
    (4, "solitary"),
    (5, None),
    (6, "?!"),
    (None, "an item without id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    PASSAGE.upper().replace(" ", "_\n"),
    generate_text(1, 12),
    f"{generate_text(3, 247)} {PASSAGE}",
    f"{generate_text(3, 248)} {PASSAGE}",
    f"{generate_text(2, 20)} solitary {generate_text(2, 40)} solitary",
    "short ÉCOLE-item; short école item",
    "solitary",
    "just an item without id",
    f"{generate_text(4, 60_000)} {PASSAGE}",
]


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_row(doc_id, text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[n : n + ngram_size]) for n in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("large", [False, True])
def test_report_matches_brute_force_with_and_without_broadcast(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS))
    benchmark_df = with_conflicting_columns(create_df(spark, ITEMS, ITEM_SCHEMA))
    assert_same_rows(
        contamination_report(docs_df, benchmark_df).collect(),
        map(expected_row, range(len(TEXTS)), TEXTS),
    )


def test_drops_only_contaminated_documents(spark):
    rows = [*enumerate(TEXTS), (0, PASSAGE), (4, "a"), (None, PASSAGE), (None, "clean")]
    clean_df = drop_contaminated(
        with_conflicting_columns(create_df(spark, rows)),
        create_df(spark, ITEMS, ITEM_SCHEMA),
    )
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [row for row in rows if not expected_row(*row)[-1]],
    )
    assert_conflicting_columns_preserved(clean_df)


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    texts = [
        f" (Before) {PASSAGE.upper()}.\nAfter, solitary end ",
        PASSAGE,
        "Clean  text.",
        None,
        TEXTS[-1],
    ]
    clean_df = remove_benchmark_spans(
        with_conflicting_columns(create_documents_df(spark, texts)),
        create_df(spark, ITEMS, ITEM_SCHEMA),
    )
    expected = [
        " (Before) After, end ",
        "",
        "Clean  text.",
        None,
        f"{generate_text(4, 60_000)} ",
    ]
    assert collect_by_id(clean_df, "text") == dict(enumerate(expected))
    assert_conflicting_columns_preserved(clean_df)


def test_report_handles_empty_inputs_and_duplicate_rows(spark):
    assert (
        contamination_report(
            create_documents_df(spark, []), create_df(spark, ITEMS, ITEM_SCHEMA)
        ).count()
        == 0
    )
    report_df = contamination_report(
        create_df(spark, [(1, PASSAGE)] * 2), create_df(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(report_df.collect(), [(1, 13, 0, [], [], False)] * 2)


def test_report_includes_duplicate_rows_and_null_ids(spark, as_if_large):
    rows = [
        *[(1, PASSAGE)] * 20,
        (1, "solitary"),
        *[(2, "clean")] * 2,
        *[(None, PASSAGE), (None, None)] * 2,
    ]
    report_df = contamination_report(
        create_df(spark, rows), create_df(spark, ITEMS, ITEM_SCHEMA)
    )
    assert_same_rows(report_df.collect(), [expected_row(*row) for row in rows])


def test_span_removal_handles_duplicate_rows_and_empty_input(spark):
    benchmark_df = create_df(spark, ITEMS, ITEM_SCHEMA)
    assert (
        remove_benchmark_spans(
            create_df(spark, [(1, "a solitary b")] * 2), benchmark_df
        ).collect()
        == [(1, "a b")] * 2
    )
    assert (
        remove_benchmark_spans(create_documents_df(spark, []), benchmark_df).collect()
        == []
    )


def test_shared_boilerplate_does_not_duplicate_item_ids_per_hit(spark):
    # Otherwise, each of the 60,000 hits would hold 10,000 item IDs.
    boilerplate = generate_text(5, 24)
    benchmark_df = create_df(
        spark, [(n, f"{boilerplate} q{n}") for n in range(10_000)], ITEM_SCHEMA
    )
    report_df = contamination_report(
        create_documents_df(spark, [f"{boilerplate} " * 5_000, boilerplate, "clean"]),
        benchmark_df,
    )
    assert collect_by_id(report_df, "item_ids") == {
        0: list(range(10_000)),
        1: list(range(10_000)),
        2: [],
    }
    assert collect_by_id(report_df, "n_hit") == {0: 120_000, 1: 24, 2: 0}
