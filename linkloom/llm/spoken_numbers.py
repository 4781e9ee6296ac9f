"""Normalize spoken English numbers such as "double seven", "twelve thirty-four" and "eight hundred"."""

from __future__ import annotations

import re

DIGITS = "zero one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_WORD_VALUES = dict(
    zip([*DIGITS, *_TEENS, *_TENS], [*range(20), *range(20, 100, 10)], strict=True)
)
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_UNIT = f"(?:{'|'.join(DIGITS[1:])})"
_TWO_DIGITS = (
    rf"(?:{'|'.join(_TEENS)}|(?:{'|'.join(_TENS)})(?:[ -]{_UNIT}\b(?! hundred))?)"
)
# A single digit after "hundred" starts a new group, as in "eight hundred five five five", unless preceded by "and".
_HUNDREDS = f"{_UNIT} hundred(?:(?: and)? {_TWO_DIGITS}| and {_UNIT})?"
_REPEATED = f"(?:{'|'.join(_REPEAT_COUNTS)})[ -](?:{_UNIT}|zero|oh)"

NUMBER_GROUP_PATTERN = rf"(?ai)\b(?:{_HUNDREDS}|{_TWO_DIGITS}|{_REPEATED})\b"
NUMBER_GROUP_PREFILTER = (
    rf"(?i)\b(?:{'|'.join([*_TEENS, *_TENS])}|{_UNIT} hundred|{_REPEATED})\b"
)

_LOOKBEHIND_CHARS = 40
_AFTER_PHONE = re.compile(r"\+(?:[0-9][ ().-]*+){8,}$")
_COUNTED_WORD = re.compile(
    rf"(?i) (?!(?:{'|'.join([*_WORD_VALUES, *_REPEAT_COUNTS])}|oh|[oli]+)\b)[a-z]"
)


def is_quantity_after_phone(match: re.Match[str]) -> bool:
    """Whether a number stands between a whole phone number and a word, as in "+1 202 555 0143 two times"."""
    text, start, end = match.string, *match.span()
    return bool(
        _COUNTED_WORD.match(text, end)
        and _AFTER_PHONE.search(text, max(start - _LOOKBEHIND_CHARS, 0), start)
    )


def digit_by_digit(match: re.Match[str]) -> str:
    """Expand a ``NUMBER_GROUP_PATTERN`` match into digit words, e.g. "thirty-four" to "three four"."""
    if is_quantity_after_phone(match):
        return match[0]
    words, value = re.findall("[a-z]+", match[0].lower()), 0
    if words[0] in _REPEAT_COUNTS:
        return " ".join(words[1:] * _REPEAT_COUNTS[words[0]])
    for word in words:
        value = value * 100 if word == "hundred" else value + _WORD_VALUES.get(word, 0)
    return " ".join(DIGITS[int(digit)] for digit in str(value))
