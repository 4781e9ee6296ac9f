"""Parse and format lines of edge lists and score files. Fields that fail to parse are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.numeric import finite_or_null

# In Java regexes, \d and \s match ASCII only, and \z matches only at the end of the input.
_EDGE_LINE = r"^([+-]?\d++)\s++([+-]?\d++)(?:\s|\z)"
_SHORT_EDGE_LINE = r"^[+-]?\d{1,18}+\s++[+-]?\d{1,18}+(?:\s|\z)"
_PLAIN_EDGE_LINE = r"^[+-]?\d++[ \t]++[+-]?\d++(?:[ \t]|\z)"
_ID = r"(-?\d++)"
_UNSIGNED_SCORE = r"(\d++\.\d++(?:E-?\d++)?)"
_SIGNED_SCORE = r"(-?\d++\.\d++(?:E-?\d++)?)"


def is_blank_or_comment(line: str) -> Column:
    """Check whether an edge-list line is empty or a ``#`` comment."""
    return (F.col(line) == "") | F.col(line).startswith("#")


def is_short_edge_line(line: str) -> Column:
    """Check for ids of up to 18 digits, which always fit in 64 bits. This fast path covers most edge lines."""
    return F.col(line).rlike(_SHORT_EDGE_LINE)


def parse_edge(line: str) -> Column:
    """Parse a line starting with two 64-bit integers into a ``src, dst`` struct.

    Space- or tab-delimited lines, the common case, need one regex match and are then split on the delimiter.
    Non-matching lines are never cast, because each failed cast incurs the cost of an exception.
    """
    text = F.col(line)
    normalized = F.replace(text, F.lit("\t"), F.lit(" "))
    rest = F.ltrim(F.substr(normalized, F.instr(normalized, " ")))
    return (
        F.when(
            text.rlike(_PLAIN_EDGE_LINE),
            _ends(*(F.substring_index(part, " ", 1) for part in (normalized, rest))),
        )
        .when(
            text.rlike(_EDGE_LINE),
            _extract_fields(line, _EDGE_LINE, src="bigint", dst="bigint"),
        )
        .otherwise(_ends(F.lit(None), F.lit(None)))
    )


def parse_score_pair(line: str, signed: bool = False) -> Column:
    """Parse an ``(id,(hub,authority))`` line into an ``id, hub, authority`` struct."""
    score_pattern = _SIGNED_SCORE if signed else _UNSIGNED_SCORE
    pattern = rf"^\({_ID},\({score_pattern},{score_pattern}\)\)\z"
    return _extract_fields(line, pattern, id="bigint", hub="double", authority="double")


def parse_score(line: str) -> Column:
    """Parse an ``(id,score)`` line into an ``id, score`` struct."""
    text = F.col(line)
    vertex_id = F.substr(F.substring_index(text, ",", 1), F.lit(2)).try_cast("bigint")
    score = F.substring_index(F.substring_index(text, ",", -1), ")", 1).try_cast(
        "double"
    )
    parsed = F.struct(vertex_id.alias("id"), finite_or_null(score).alias("score"))
    null_fields = F.expr("struct(bigint(NULL) AS id, double(NULL) AS score)")
    return F.when(text.rlike(rf"^\({_ID},{_SIGNED_SCORE}\)\z"), parsed).otherwise(
        null_fields
    )


def unpack(parsed: Column) -> Column:
    """Expand a parsed struct into one column per field.

    The generator blocks predicate pushdown, which would repeat the regex matching in downstream filters.
    """
    return F.inline(F.array(parsed))


def format_tuple(*columns: Column) -> Column:
    """Format columns as ``(a,b)``. Doubles round-trip without loss of precision."""
    joined = F.concat_ws(",", *(column.cast("string") for column in columns))
    return F.concat(F.lit("("), joined, F.lit(")"))


def _ends(src: Column, dst: Column) -> Column:
    return F.struct(
        src.try_cast("bigint").alias("src"), dst.try_cast("bigint").alias("dst")
    )


def _extract_fields(line: str, pattern: str, **field_types: str) -> Column:
    fields = []
    for group, (name, sql_type) in enumerate(field_types.items(), start=1):
        value = F.regexp_extract(line, pattern, group).try_cast(sql_type)
        fields.append(
            (finite_or_null(value) if sql_type == "double" else value).alias(name)
        )
    return F.struct(*fields)
