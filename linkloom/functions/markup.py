"""Column expressions that extract links from HTML, following the HTML standard's tokenization rules."""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r" \t\n\f\r"
_VALUE = rf"""(?:[{_SPACE}]*+=[{_SPACE}]*+(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+))?+"""
_ATTRIBUTE = rf"(?:[{_SPACE}/]++|[^{_SPACE}/>][^{_SPACE}/>=]*+{_VALUE})"
_HREF = rf"href(?=[{_SPACE}/>=])"
# Elements whose content is parsed as text, even if it looks like markup.
_RAW_TEXT = "script|style|title|textarea|xmp|iframe|noembed|noframes"
# Also match comments, raw text and other tags so that their contents are not mistaken for links.
_MARKUP = "|".join(
    (
        r"!--(?:-?>|.*?(?:--!?>|\z))",
        rf"a(?=[{_SPACE}/])(?:(?!{_HREF}){_ATTRIBUTE})*+({_HREF}{_VALUE}){_ATTRIBUTE}*+>",
        rf"({_RAW_TEXT})(?=[{_SPACE}/>]){_ATTRIBUTE}*+>.*?(?:</\2(?=[{_SPACE}/>])|\z)",
        rf"/?[a-z][^{_SPACE}/>]*+{_ATTRIBUTE}*+",
        r"[!?/][^>]*+",
    )
)


def extract_href_attributes(page_html: Column) -> Column:
    """Extract the raw text of the first ``href`` attribute of each ``<a>`` start tag."""
    return F.array_remove(
        F.regexp_extract_all(page_html, F.lit(f"(?is)<(?:{_MARKUP})"), 1), ""
    )


def decode_attribute_value(attribute: Column) -> Column:
    """Return an attribute's value with character references decoded, or an empty string if it has no value.

    Only the rare values containing a reference other than ``&amp;`` are sent to the Python UDF.
    """

    def decode_reference(match: re.Match[str]) -> str:
        # Inside an attribute, "?a=1&copy=2" and "&copyright" are not treated as character references.
        return (
            html.unescape(match[0])
            if match[1].startswith("#")
            else html5.get(match[1], match[0])
        )

    def decode(values: pa.Array) -> pa.Array:
        pattern = re.compile("&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")
        return pa.array(
            [
                value and pattern.sub(decode_reference, value)
                for value in values.to_pylist()
            ],
            pa.string(),
        )

    value = F.regexp_extract(attribute, rf"""(?s)=[{_SPACE}]*+(["']?+)(.*)\1\z""", 2)
    udf_decoded = F.arrow_udf(decode, "string")(
        F.when(value.rlike("&(?!amp;|[a-zA-Z0-9]*+=)"), value)
    )
    return F.coalesce(udf_decoded, F.replace(value, F.lit("&amp;"), F.lit("&")))
