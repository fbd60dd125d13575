"""URL splitting by the mart's patterns.

The patterns are unanchored and decode nothing; they are not a URL parser. A bare '/' home
page has no path, and a query or fragment may be empty. No match gives NULL, never ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path: first '/...' run after a host-like run, ending at '?', '#', ';' or '&'.
PAGE_PATH_PATTERN = r"(?:[A-Za-z]+://)?[A-Za-z0-9.-]+(/[^?#;&]+)"
# The same path, found by looking back one character. The pattern above would be tried from each letter
# of a long word in turn, which takes time with the square of its length.
_PATH = r"(?<=[A-Za-z0-9.-])(/[^?#;&]+)"
# Campaign content: the run of non-'&' characters after the first non-empty 'utm_content='.
UTM_CONTENT_PATTERN = r"utm_content=([^&]+)"
# Sharing medium: value of a 'share' parameter that directly follows '?' or '&'.
SHARE_PATTERN = r"[?&]share=([^&#]*)"
# Host of an absolute link: after '://' up to '/', '?', '#', ':' or the end.
HOST_PATTERN = r"://([^/?#:]*)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_match(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Group of the first match of a Java regex, or NULL when nothing matches.

    The text behind the first match is never searched.
    """
    text = _c(col)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def page_path(url: Column | str) -> Column:
    return first_match(url, _PATH)


def query_params(url: Column | str) -> Column:
    """Text after the first '?' up to the next '#' or the end; NULL without '?'."""
    u = _c(url)
    pos = F.instr(u, "?")
    return F.when(pos > 0, F.substring_index(F.substr(u, pos + 1), "#", 1))


def url_fragment(url: Column | str) -> Column:
    """Text after the first '#' to the end; NULL without '#'."""
    u = _c(url)
    pos = F.instr(u, "#")
    return F.when(pos > 0, F.substr(u, pos + 1))


def utm_content(url: Column | str) -> Column:
    return first_match(url, UTM_CONTENT_PATTERN)


def sharing_source(url: Column | str) -> Column:
    return first_match(url, SHARE_PATTERN)


def url_host(url: Column | str) -> Column:
    return F.lower(first_match(url, HOST_PATTERN))
