"""Context heuristics that distinguish obfuscated e-mail addresses from ordinary prose.

"jo.doe at example.com" and "tickets at example.com" match the same pattern, as do "jo @ example.com" and
"10 @ 4.99", so no single rule is decisive. Each matching context rule adds a positive or negative weight,
and the separator is treated as "@" if the total reaches a threshold. A dot surrounded by spaces is also
ambiguous, as it may end a sentence.
"""

from __future__ import annotations

import re
import string

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"

_AT = "(?:at|arroba|arobase|@)"
_DOT = "(?:dot|punto|punkt)"
_GAP, _BLANK = r"[ \t]", r"[ \t\r\n]"
_OPEN = rf"{_BLANK}*[\[({{<]{_GAP}*"
_CLOSE = rf"{_GAP}*[\])}}>]{_BLANK}*"
OBFUSCATED_AT = f"(?:{_OPEN}{_AT}{_CLOSE}|{_GAP}+{_AT}{_GAP}+|_at_|-at-|%40)"
OBFUSCATED_DOT = (
    rf"(?:{_OPEN}(?:{_DOT}|point|\.){_CLOSE}|{_GAP}+(?:{_DOT}|\.){_GAP}+|_dot_|-dot-)"
)
ANY_DOT = rf"(?:\.|{OBFUSCATED_DOT})"

# Common top-level domains, and country codes excluding those that are usually file extensions.
_GENERIC_TLD = "(?:com|org|net|edu|gov|mil|int|info|biz)"
_COUNTRY_TLD = "(?!js|py|md|gz|sh)[a-z]{2}"
_TLD = f"(?:{_GENERIC_TLD}|{_COUNTRY_TLD}|name|pro|dev|app|xyz|online|site|tech|email|cloud|museum|example|test|invalid)"
_SHORT_WORDS = (
    "(?:an|as|at|be|by|do|go|he|if|in|is|it|me|my|no|of|oh|ok|on|or|so|to|up|we)"
)
# Words after which "at" introduces a location.
_LOCATION_CONTEXT_WORDS = (
    "me us it them him her you is are was were here now more look looked looking found online available "
    "stay stayed work works worked working shop shopping buy bought sold sale hosted published posted arrived"
).split()
# Words after which dot-separated numbers are section or version numbers.
_NUMBERING_CONTEXT_WORDS = "section subsection chapter clause paragraph article item step figure table version release".split()

_MIN_CONTEXT_SCORE = 2
_LEFT_CONTEXT_CHARS = 40
_AFTER_UNSPACED_AT = re.compile("(?i)(?<=_at_|-at-)|(?<=%40)")

# Each rule is (context field, regex pattern, weight).
_CONTEXT_RULES = (
    ("mailbox", r"[A-Za-z][._+][A-Za-z0-9]|[0-9][._+][A-Za-z]|[A-Za-z]{2}[0-9]", 2),
    (
        "lead",
        r"(?i)\b(?:e-?mail|mail|contact|write to|reach)(?: (?:me|us|address|is|to|at|on))*\W+$",
        2,
    ),
    ("lead", rf"(?i)[ \[({{<]{_DOT}[ \])}}>]+$", 1),
    ("joint", r"^[a-z0-9]\s+AT\s+[a-z]$|[@_-]", 2),
    ("domain", rf"(?i)[\W_](?:{_DOT}|point)[\W_]|[\[({{<]|\s\.\s+{_GENERIC_TLD}\b", 2),
    ("host", r"(?i)^(?:gmail|hotmail|outlook|yahoo|protonmail|icloud|gmx)\.", 2),
    ("host", rf"(?i)^(?!.*\.{_TLD}(?![^.]))", -2),
    # Prices, times, ordinals, sizes, versions and file names.
    (
        "mailbox",
        r"(?i)^(?:v|no\.|pp?\.)?[0-9][0-9.-]*+(?:[ap]\.?m|st|nd|rd|th|[kmgt]b?)?$",
        -4,
    ),
    ("mailbox", r"(?i)\.(?:pdf|html?|txt|csv|json|zip|gz|png|jpe?g|js|py|md)$", -4),
    (
        "host",
        r"(?i)\.(?:pdf|html?|txt|csv|json|zip|gz|png|jpe?g|js)$|^[0-9]{1,2}\.",
        -4,
    ),
    ("lead", r"[$€£¥#/]$", -4),
    # Locations and URLs.
    ("mailbox", rf"(?i)^(?:(?:{'|'.join(_LOCATION_CONTEXT_WORDS)})$|www\.)", -4),
    ("domain", r"(?i)^(?:www\b|(?:the|an?|this|that) )", -4),
    ("trail", r"^/", -4),
)


def is_obfuscated_email(match: re.Match[str]) -> bool:
    """Return whether a matched "at" separator is part of an obfuscated e-mail address.

    ``match`` spans the separator and its whitespace, and captures ``domain`` in a lookahead. The domain
    must have an alphabetic label after a dot. If so, bracketed and percent-encoded separators are always
    accepted. Any other separator also requires a letter in the local part, regardless of its context score.
    """
    host = re.sub(f"(?i){OBFUSCATED_DOT}", ".", match["domain"])
    if not re.search(r"\.[A-Za-z]{2,}(?![^.])", host):
        return False
    if re.search(r"[\[({<%]", match[0]):
        return True
    text, start = match.string, match.start()
    while (
        start
        and text[start - 1] in LOCAL_PART_CHARS
        and not _AFTER_UNSPACED_AT.match(text, start)
    ):
        start -= 1
    context = {
        "lead": text[max(start - _LEFT_CONTEXT_CHARS, 0) : start],
        "mailbox": text[start : match.start()],
        "joint": text[match.start() - 1 : match.end() + 1],
        "domain": match["domain"],
        "host": host,
        "trail": text[match.end("domain") : match.end("domain") + 1],
    }
    score = sum(
        weight
        for field, pattern, weight in _CONTEXT_RULES
        if re.search(pattern, context[field])
    )
    return score >= _MIN_CONTEXT_SCORE and bool(
        re.search("[A-Za-z]", context["mailbox"])
    )


def is_obfuscated_dot(match: re.Match[str]) -> bool:
    """Return whether an obfuscated dot joins two parts of an identifier.

    Only a "." surrounded by spaces is ambiguous. It ends a sentence if it follows a complete domain, or
    precedes a capitalised word that is not a local part. After a word like "section", it separates the
    levels of a section number.
    """
    text, start, end = match.string, *match.span()
    if match[0].strip() != "." or re.compile(
        rf"(?i){_GENERIC_TLD}\b|[a-z0-9]++@"
    ).match(text, end):
        return True
    left_context = text[max(start - _LEFT_CONTEXT_CHARS, 0) : start]
    if re.search(
        rf"(?i)(?:\b(?:{'|'.join(_NUMBERING_CONTEXT_WORDS)})s?|§) ?[0-9][0-9 .]*$",
        left_context,
    ):
        return False
    if re.search(
        rf"(?i){ANY_DOT}(?:{_GENERIC_TLD}|(?!co|ac){_COUNTRY_TLD})$", left_context
    ):
        return bool(
            re.compile(rf"(?i)(?!{_SHORT_WORDS}){_COUNTRY_TLD}\b").match(text, end)
        )
    return not re.compile(r"[A-Z](?:[a-z]|\b)").match(text, end)


def is_email_address(text: str) -> bool:
    """Return whether ``text`` is a single e-mail address with a plausible top-level domain."""
    return bool(re.fullmatch(rf"(?i)[^@]+@(?:[a-z0-9-]++\.)+{_TLD}", text))
