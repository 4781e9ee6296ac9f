"""Normalise obfuscated addresses and numbers while tracking character offsets into the original text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm import spoken_numbers
from linkloom.llm.address_context import (
    ANY_DOT,
    OBFUSCATED_AT,
    OBFUSCATED_DOT,
    is_email_address,
    is_obfuscated_email,
    is_obfuscated_dot,
)

# Cyrillic and Greek homoglyphs of Latin letters, then dashes and full stops that NFKC does not fold to ASCII.
_HOMOGLYPHS = {
    "аеорсухіјѕԁАВЕКМНОРСТХІЈЅ": "aeopcyxijsdABEKMHOPCTXIJS",
    "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aikvopuABEZHIKMNOPTYX",
    "‐‑‒–—−。": "------.",
}
# The soft hyphen, zero-width and direction marks, joiners, the keycap, and variation selectors.
_INVISIBLE_CHARS = "\xad\u200b-\u200f\u2060-\u2064\u20e3\ufe00-\ufe0f\ufeff"
# The digits from 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    " ".join(spoken_numbers.DIGITS),
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in _DIGIT_NAMES
    for digit, word in enumerate(words.split())
} | {"oh": "0"}

_DIGIT_WORD = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
# A label ends at a hyphenated "at" or "dot" to avoid rescanning the same text for many separators.
_DOMAIN_LABEL = "[a-z0-9]++(?:(?!-(?:at|dot)-)-++[a-z0-9]++)*+"
_HTML_ENTITY = "(?i)&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);"
_SPACED_EMAIL = "(?i)[a-z0-9] @ [a-z0-9] [a-z0-9.-] "
_DIGIT_LIKE_RUN = "[0-9OolI]++(?![A-Za-z])"
_NON_LATIN_CHAR = r"[^\x00-\x7F\xC0-\xFF]"


@dataclass
class OffsetMap:
    """Output and input offsets of the spans rewritten by one transducer."""

    starts: list[int] = field(default_factory=lambda: [0])
    rewrites: list[tuple[int, int, int]] = field(default_factory=lambda: [(0, 0, 0)])

    def source(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        end, source_start, source_end = self.rewrites[
            bisect_right(self.starts, position) - 1
        ]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replace each match of ``pattern`` with the result of ``rewrite``, leaving other text unchanged.

    ``hint`` is a simpler pattern for :func:`prefilter_texts`. It must match every text this transducer would change.
    """

    hint: str
    pattern: str
    rewrite: Callable[[re.Match[str]], str]

    def __call__(self, text: str) -> tuple[str, OffsetMap]:
        offsets = OffsetMap()

        def replace(match: re.Match[str]) -> str:
            replacement = self.rewrite(match)
            # A same-length replacement maps characters one-to-one, so offsets are unchanged.
            if len(replacement) != len(match[0]):
                end, _, source_end = offsets.rewrites[-1]
                offsets.starts.append(end + match.start() - source_end)
                offsets.rewrites.append(
                    (offsets.starts[-1] + len(replacement), *match.span())
                )
            return replacement

        return re.sub(self.pattern, replace, text), offsets


@dataclass(frozen=True)
class NormalizedTexts:
    """Deobfuscated texts, with the offset maps of the transducers applied to each row."""

    texts: pa.Array
    maps: dict[int, list[OffsetMap]]

    def source_span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of normalised text back to its span in the original."""
        for offsets in reversed(self.maps.get(row, ())):
            start = offsets.source(start)[0]
            end = offsets.source(end - 1)[1]
        return start, end


class Deobfuscator:
    """Fold homoglyphs to ASCII one-to-one, which preserves offsets, then apply ``TRANSDUCERS``."""

    def __init__(self) -> None:
        self._glyphs = _build_ascii_folding_table()

    def __call__(self, texts: pa.Array) -> NormalizedTexts:
        texts = _replace_rows(
            texts,
            {
                row: text.translate(self._glyphs)
                for row, text in prefilter_texts(texts, _NON_LATIN_CHAR)
            },
        )
        offset_maps = defaultdict(list)
        for transducer in TRANSDUCERS:
            replacements = {}
            for row, text in prefilter_texts(texts, transducer.hint):
                replacements[row], offsets = transducer(text)
                offset_maps[row].append(offsets)
            texts = _replace_rows(texts, replacements)
        return NormalizedTexts(texts, offset_maps)


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` pairs for texts matching an RE2 pattern. RE2 is much faster than backtracking."""
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def _replace_rows(texts: pa.Array, replacements: dict[int, str]) -> pa.Array:
    if not replacements:
        return texts
    is_replaced = np.isin(np.arange(len(texts)), list(replacements))
    return pc.replace_with_mask(
        texts, is_replaced, pa.array(replacements.values(), texts.type)
    )


def _build_ascii_folding_table() -> dict[int, str]:
    """Map full-width and styled forms, Unicode digits and homoglyphs to single ASCII characters."""
    table = {}
    for character in map(chr, range(0x80, 0x20000)):
        normalized = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        table |= zip(map(ord, homoglyphs), ascii_chars, strict=True)
    return table


def _words_to_digits(match: re.Match[str]) -> str:
    """Convert digit words to digits. A lone word must be an English digit name, as "un" and "oh" are ambiguous."""
    words = re.findall(r"\w+", match[0].lower())
    if len(words) == 1 and (
        words[0] not in spoken_numbers.DIGITS
        or spoken_numbers.is_quantity_after_phone(match)
    ):
        return match[0]
    return "".join(_WORD_TO_DIGIT.get(word, word) for word in words)


def _homoglyphs_to_digits(match: re.Match[str]) -> str:
    """Convert letters that resemble 0 and 1 to digits if the match contains at least one real digit.

    Short words like "I" and "lol" at either end of the number are preserved if separated from it by a space.
    """
    words = match[0].split(" ")
    numeric_indices = [
        i for i, word in enumerate(words) if not re.fullmatch("[OolI][ol]{0,2}", word)
    ]
    if not numeric_indices or not re.search("[0-9]", match[0]):
        return match[0]
    number = " ".join(words[numeric_indices[0] : numeric_indices[-1] + 1]).translate(
        str.maketrans("OolI", "0011")
    )
    return " ".join(
        [*words[: numeric_indices[0]], number, *words[numeric_indices[-1] + 1 :]]
    )


def _collapse_spaced_email(match: re.Match[str]) -> str:
    """Remove the spaces between single characters if the result is an email address."""
    collapsed = match[0].replace(" ", "")
    return collapsed if is_email_address(collapsed) else match[0]


TRANSDUCERS = (
    Transducer(_HTML_ENTITY, _HTML_ENTITY, lambda match: html.unescape(match[0])),
    Transducer(f"[{_INVISIBLE_CHARS}]", f"[{_INVISIBLE_CHARS}]+", lambda _: ""),
    Transducer(
        spoken_numbers.NUMBER_GROUP_PREFILTER,
        spoken_numbers.NUMBER_GROUP_PATTERN,
        spoken_numbers.digit_by_digit,
    ),
    Transducer(
        rf"(?i)\b(?:{_DIGIT_NAMES[0].replace(' ', '|')}|{_DIGIT_WORD}[, -]+{_DIGIT_WORD})\b",
        rf"(?i)\b{_DIGIT_WORD}\b(?:(?:, |[ -]){_DIGIT_WORD}\b)*+",
        _words_to_digits,
    ),
    Transducer(
        "[0-9][ ().-]*[OolI]+(?:[^A-Za-z]|$)|(?:^|[^A-Za-z])[OolI]+[ ().-]*[0-9]",
        rf"(?<![A-Za-z0-9])\+?{_DIGIT_LIKE_RUN}(?:(?:[ .-]| ?\(|\) ?){_DIGIT_LIKE_RUN})*+",
        _homoglyphs_to_digits,
    ),
    # Between two plain numbers, "plus" is treated as arithmetic and left unchanged.
    Transducer(
        "(?i)plus ?[0-9]",
        r"(?i)\b(?:(?<![0-9] )plus ?(?=[0-9])|plus ?(?=[0-9]{1,3}[ (-]))",
        lambda _: "+",
    ),
    Transducer(
        _SPACED_EMAIL,
        r"(?i)(?<![\w'])[a-z0-9](?:(?: [@._+-])? [a-z0-9](?![\w']))++",
        _collapse_spaced_email,
    ),
    Transducer(
        f"(?i){OBFUSCATED_AT}[a-z0-9-]+{ANY_DOT}[a-z0-9]",
        f"(?i)(?<=[a-z0-9_]){OBFUSCATED_AT}(?=(?P<domain>{_DOMAIN_LABEL}(?:{ANY_DOT}{_DOMAIN_LABEL})++))",
        lambda match: "@" if is_obfuscated_email(match) else match[0],
    ),
    Transducer(
        f"(?i){OBFUSCATED_DOT}",
        f"(?i)(?<=[a-z0-9]){OBFUSCATED_DOT}(?=[a-z0-9])",
        lambda match: "." if is_obfuscated_dot(match) else match[0],
    ),
    # "point" is a common word, so without brackets it is only replaced between digits.
    Transducer(
        "(?i)[0-9] point [0-9]", "(?i)(?<=[0-9]) point (?=[0-9])", lambda _: "."
    ),
)
