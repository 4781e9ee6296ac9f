"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

The detectors run on both the original and the deobfuscated text. Spans from the deobfuscated text are mapped
back to source offsets and added to the results; they never replace a span found in the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.address_context import LOCAL_PART_CHARS
from linkloom.llm.deobfuscation import Deobfuscator, prefilter_texts
from linkloom.llm.rows import add_computed_columns, pack_rows, text_or_empty

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# Anchoring to the start of a digit run gives the same matches and avoids quadratic time on long numbers.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CHUNK_BYTES = 2**22


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``, containing the ``kind, start, end, disguised`` of each PII match in the full ``text``.

    Spans are sorted by kind in ``PII_KINDS`` order, then by start and end, and may overlap. IP octets must
    be at most 255, card numbers need 16 to 19 digits that pass the Luhn check, and phone numbers need a
    leading plus and 8 to 15 digits. Null and empty texts have no spans, and runtime is linear in text length.
    All rows are preserved, including duplicates, and empty input gives empty output. An existing
    ``pii_spans`` column is overwritten; other columns are preserved.
    """
    deobfuscator = Deobfuscator()
    schema = "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    return add_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [find_spans(texts, deobfuscator)],
        schema,
        _CHUNK_BYTES,
    )


def redact_pii(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the first, or of the longest if their starts are
    equal. Texts without PII, including null and empty ones, are unchanged. All rows, including duplicates,
    and all other columns are preserved. Long texts are redacted in full in linear time, and empty input
    gives empty output. ``length_column`` names a character count column to update for redacted rows.
    """
    deobfuscator = Deobfuscator()

    def redact(texts: pa.Array) -> list[list]:
        spans_by_row = find_spans(texts, deobfuscator)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_by_row)
            ]
        ]

    masked_df = add_computed_columns(
        pack_rows(docs),
        text_or_empty("row.text"),
        redact,
        "masked string",
        _CHUNK_BYTES,
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length("masked"), F.col("row")[length_column])
        )
    return masked_df.select(row.alias("row")).select("row.*")


def find_spans(texts: pa.Array, deobfuscator: Deobfuscator) -> list[list[Span]]:
    """Return each text's plain PII spans, plus obfuscated spans not covered by a plain span of the same kind."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    deobfuscated = deobfuscator(texts)
    changed_texts = pc.if_else(
        pc.equal(deobfuscated.texts, texts), "", deobfuscated.texts
    )
    for kind, (prefilter_pattern, detect) in _DETECTORS.items():
        plain_matches = {
            row: list(detect(text))
            for row, text in prefilter_texts(texts, prefilter_pattern)
        }
        spans_by_row = {
            row: [Span(kind, *match) for match in matches]
            for row, matches in plain_matches.items()
        }
        for row, text in prefilter_texts(changed_texts, prefilter_pattern):
            matches = plain_matches.get(row, [])
            for start, end in (
                deobfuscated.source_span(row, *match) for match in detect(text)
            ):
                insertion_point = bisect_left(matches, (start + 1,))
                if not insertion_point or matches[insertion_point - 1][1] < end:
                    spans_by_row.setdefault(row, []).append(
                        Span(kind, start, end, disguised=True)
                    )
        for row, row_spans in spans_by_row.items():
            spans[row] += sorted(row_spans)
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans in linear time by matching each domain, then scanning backwards for the local part."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        cursor += len(text[cursor : domain.start()].rstrip(LOCAL_PART_CHARS))
        if cursor < domain.start():
            yield cursor, domain.end()
            cursor = domain.end()


def _find_valid_matches(
    pattern: re.Pattern[str], is_sound: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_sound(match[0]))


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


# Per PII kind: a prefilter pattern present in every match, and a detector of leftmost non-overlapping matches.
_DETECTORS = {
    "email": ("@", _find_emails),
    "ip": (r"\.[0-9]+\.[0-9]+\.[0-9]", partial(_find_valid_matches, _IP, _is_ip)),
    "card": ("[0-9](?:[ -]?[0-9]){15}", partial(_find_valid_matches, _CARD, _is_card)),
    "phone": (r"\+[0-9]", partial(_find_valid_matches, _PHONE, _is_phone)),
}
PII_KINDS = tuple(_DETECTORS)
