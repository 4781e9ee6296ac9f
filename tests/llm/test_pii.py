"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.deobfuscation import TRANSDUCERS, Deobfuscator, prefilter_texts
from linkloom.llm.pii import detect_pii, find_spans, redact_pii
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)

DEOBFUSCATOR = Deobfuscator()
CARD = "4111 1111 1111 1111"
PLAIN_PARTS = [
    "a",
    "B",
    "@",
    ".",
    "_",
    "-",
    "+",
    " ",
    "(",
    "é",
    "🙂",
    "0",
    "25",
    "256",
    "1.2.",
    "12345678",
    CARD,
]
OBFUSCATED_PARTS = [
    "jo",
    "x.y",
    "com",
    ".",
    " ",
    "_",
    " at ",
    " AT ",
    "(at)",
    "_at_",
    " dot ",
    "[dot]",
    " . ",
    "[.]",
]
OBFUSCATED_PARTS += [
    "one",
    " two ",
    "uno",
    "plus ",
    "l",
    "O",
    " point ",
    "-",
    "five five five five ",
    " arroba ",
]
OBFUSCATED_PARTS += [
    "\t",
    "7",
    "(",
    ") ",
    "mail ",
    " @ ",
    "-at-",
    "%40",
    "&#64;",
    "\n",
    " c o m",
    "double ",
    " hundred",
]
hypothesis_settings = settings(
    max_examples=3_000, deadline=None, derandomize=True, database=None
)


def detect_spans(text):
    return find_spans(pa.array(["x", text]), DEOBFUSCATOR)[1]


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@hypothesis_settings
@given(
    st.lists(st.sampled_from([*PLAIN_PARTS, "x@y.z"]), min_size=4, max_size=25).map(
        "".join
    )
)
def test_plain_spans_match_reference_regexes(text):
    assert [
        span for span in detect_spans(text) if not span.disguised
    ] == reference_plain_spans(text)


@hypothesis_settings
@given(
    st.lists(st.sampled_from(OBFUSCATED_PARTS), min_size=3, max_size=10).map("".join)
)
def test_transducer_prefilters_have_no_false_negatives(text):
    for transducer in TRANSDUCERS:
        rewritten, _ = transducer(text)
        assert rewritten == text or list(
            prefilter_texts(pa.array([text]), transducer.hint)
        )
        text = rewritten


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail(DOT)example(.)org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo.48 at mail9.example.com"),
        ("email", "jo AT example.com"),
        ("email", "jo @ example . com"),
        ("email", "jo arroba ejemplo punto es"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}hn@ex\N{GREEK SMALL LETTER ALPHA}mple.com",
        ),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jo\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.com"),
        ("email", f"x.{'a' * 33} at example.com"),
        ("email", f"x.{'a' * 500} at example.com"),
        ("email", "jo  [at]  example  [dot]  com"),
        ("email", "jo\t[at] example [ dot ] com"),
        ("email", "jo at gmail.com"),
        ("email", "jo @ example.de"),
        ("email", "Jo . Doe @ example . co . uk"),
        ("email", "jo at example dot com dot au"),
        ("email", "jo-at-my-example-dot-com"),
        ("email", "jo_at_example.com"),
        ("email", "12345 [at] example [dot] travel"),
        ("email", "jo [at]\nexample [dot] com"),
        ("email", "j o . d @ e x a m p l e . c o m"),
        ("email", "&#106;o&#x40;example&period;co&#109;"),
        ("email", "jo%40example.com"),
        ("ip", "one hundred ninety-two dot zero dot two dot two hundred and five"),
        ("phone", "plus four four double seven double oh nine triple zero one two"),
        ("phone", "plus one, eight hundred, five five five, oh one thirty-four"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 111 one"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1l11–1111"),
        ("phone", "plus one five five five, two oh two, five five five nine"),
        ("phone", "+1 (2O2) five five five-0143"),
        ("phone", "+1 (2OO) 555-OOOO"),
        ("phone", "+l 2OOOOO 555 OlOO"),
        ("card", "4lll llll llll llll"),
        ("phone", "+49 drei null eins zwei drei vier fünf"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    prefix = "🙂 seven, eight (dot) things\N{ZERO WIDTH JOINER}: "
    spans = detect_spans(f"{prefix}{disguise}; bye")
    assert [span for span in spans if span.disguised] == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot com boom, or at example.com.",
        "We met at noon. One or two came at 5.30, three at one point later.",
        "Un deux trois, version 1.2.3 at last. Dot the i.",
        "Buy for $5 at shop.com",
        "see page 12 at wikipedia.org",
        "Released in 2024 at example.com",
        "Doors open 7.30pm at venue.org, and v2.1 at example.org is 3rd at charts.net.",
        "Get report.pdf at example.com, or python3 at python.org/downloads",
        "Find us at example dot com, or contact me at example.org. Tickets at www dot example dot org.",
        "We sold mp3 at 4.99 and I owe 192.0.2. I think +1 202 555 lol",
        "Привет, как дела?",
        "Buy 10 @ 4.99 each, and meet @ 5.30pm. Photo [at] 5.30",
        "Follow us @ example.com, where y = x @ np.eye(3) + b @ W.T",
        "See stay-at-home.com, www.cook-at-home.com or https://example.com/a-day-at-sea.html",
        "Select created_at_utc.value, then open my_photo_at_beach.jpg",
        "He sat at home . Then he left . She slept at school . it was late .",
        "100 plus 20000000 is more than twenty plus thirty",
        "She taught at two dot com firms and worked at example dot com. Aim at red dot sights.",
        "a b c @ d e f . g, Tom&#39;s ten or twelve",
        "See Section 1 . 2 . 3 . 4 and § 10 . 4 . 1 . 2 of version 2 . 0 . 0 . 1",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert detect_spans(text) == []


@pytest.mark.parametrize(
    ("lead", "found"), [("Email: ", True), ("Write to ", True), ("We sell ", False)]
)
def test_ambiguous_email_detection_depends_on_preceding_context(lead, found):
    text = f"{lead}tickets at example.com"
    assert detect_spans(text) == [("email", len(lead), len(text), True)] * found


@pytest.mark.parametrize(
    "address", ["jo@example.com", "jo at example dot com", "jo @ example . de"]
)
@pytest.mark.parametrize("rest", [" . Then he left", " . it was late", " . I left"])
def test_span_ends_at_sentence_boundary(address, rest):
    assert [span[:3] for span in detect_spans(address + rest)] == [
        ("email", 0, len(address))
    ]


@pytest.mark.parametrize(
    "rest",
    [" two times", " twenty minutes before", " twenty-four hours a day", " One moment"],
)
def test_phone_span_excludes_trailing_quantity(rest):
    assert detect_spans(f"+1 202 555 0143{rest}") == [("phone", 0, 15, False)]


@pytest.mark.parametrize(
    "number",
    ["+1 202 555 014 three", "+44 20 7946 twelve thirty-four", "192 . 0 . 2 . 17"],
)
def test_number_span_includes_obfuscated_suffix(number):
    assert detect_spans(f"Try {number}, thanks")[-1][1:] == (4, 4 + len(number), True)


@pytest.mark.parametrize(
    "unit", ["a-at-", "a_at_b.cd", "a%40", "a . ", "a @ ", "a ", "\n", "ten ", "&#64;"]
)
def test_repeated_separators_are_scanned_in_linear_time(unit):
    text = f"a{unit * 20_000}; jo [at] example.com"
    assert detect_spans(text)[-1] == ("email", len(text) - 19, len(text), True)


def test_detection_handles_edge_cases_and_very_long_texts(spark):
    long_prefixes = [
        unit * 200_000
        for unit in (
            "a",
            "7",
            "a@",
            "1.",
            "+1",
            "one ",
            " at a.",
            " ",
            "O-",
            "1O",
            "l.",
        )
    ]
    long_prefixes += [
        f"a{prefix}1 at a [dot] bc" for prefix in long_prefixes[:2] + long_prefixes[7:]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prefix}; jo@example.com" for prefix in long_prefixes),
    ]
    pii_df = detect_pii(
        with_conflicting_columns(create_documents_df(spark, texts), "pii_spans")
    )
    spans = collect_by_id(pii_df, "pii_spans")
    assert not any(spans[n] for n in range(len(EDGE_CASE_TEXTS)))
    for n, prefix in enumerate(long_prefixes, start=len(EDGE_CASE_TEXTS)):
        assert ("email", len(prefix) + 2, len(texts[n]), False) in spans[n]
    assert_conflicting_columns_preserved(pii_df)
    assert detect_pii(create_documents_df(spark, [])).count() == 0


def test_redaction_masks_only_pii(spark):
    rows = [
        (1, f"Pay {CARD} or mail jo [at] example [dot] com 🙂", 0),
        (2, "root@192.0.2.17, +1 (202) 555-0143", 0),
        *[(None, "clean", 99)] * 2,
        (3, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    redacted_df = redact_pii(docs_df, "n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (1, "Pay <CARD> or mail <EMAIL> 🙂", 28),
        (2, "<EMAIL>, <PHONE>", 16),
        *rows[2:],
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect(), expected
    )
    assert_conflicting_columns_preserved(redacted_df)
