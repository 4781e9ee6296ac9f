"""Column expressions for URLs (RFC 3986)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\x0b\x0c\r"
# Captures a URI reference's scheme, authority, path and query with their delimiters; absent parts are empty.
_URI_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*+:)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+"
# Captures an HTTP(S) URL's scheme, userinfo, host, port, and combined path and query.
_HTTP_URL_PATTERN = (
    r"^((?i:https?)://)([^/?#]*@)?+(\[[^/?#\]]*+\]|[^/?#:]++)([^/?#]*+)([^#]*+)"
)


def trim_url(url: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from a URL."""
    return F.btrim(url, F.lit(_WHITESPACE))


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null unless it is an HTTP(S) URL with a host.

    Removes the fragment, lowercases ASCII letters in the scheme and host, and replaces an empty path with ``/``.
    No further normalization is applied, since a server may treat any other difference as significant.
    """
    scheme, user, host, port, rest = (
        F.regexp_extract(url, _HTTP_URL_PATTERN, group) for group in range(1, 6)
    )
    slash = F.when(rest.startswith("/"), "").otherwise("/")
    return F.when(
        url.rlike(_HTTP_URL_PATTERN),
        F.concat(_ascii_lower(scheme), user, _ascii_lower(host), port, slash, rest),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URI reference against the canonical URL ``base``, dropping the fragment.

    Returns null for a reference with a scheme but no host, such as ``mailto:``.
    """
    scheme, authority, path, query = (
        F.regexp_extract(reference, _URI_PATTERN, group) for group in range(1, 5)
    )
    base_scheme, base_authority, base_path = (
        F.regexp_extract(base, _URI_PATTERN, group) for group in range(1, 4)
    )
    is_relative = (scheme == "") & (authority == "")
    host = F.when(is_relative, base_authority).otherwise(authority)
    origin = F.concat(F.when(scheme == "", base_scheme).otherwise(scheme), host)
    base_dir = F.when(
        is_relative & ~path.startswith("/"), F.regexp_extract(base_path, "(?s)^.*/", 0)
    ).otherwise("")
    base_path_url = F.when(query == "", base).otherwise(
        F.concat(origin, base_path, query)
    )
    merged_path_url = F.concat(
        origin, _remove_dot_segments(F.concat(base_dir, path)), query
    )
    return F.when(is_relative & (path == ""), base_path_url).when(
        host != "", merged_path_url
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)
