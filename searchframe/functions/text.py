"""Text analysis: the tokeniser shared by every text field, and query-side helpers.

A text field is searched as the array of its tokens: the value is lower-cased and every maximal
run of letters, marks, digits and underscores is taken, where an apostrophe or a dot between two
such runs keeps them together ("12.9" and "l'été" stay whole, "QX-5210M1" splits into "qx" and
"5210m1"). There is no stemming and there are no stop words. A keyword field is never analysed:
its whole value is its only term.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern of text fields: letters, marks, digits and underscore, joined by ' or . inside.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['.][\p{L}\p{M}\p{N}_]+)*"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def tokens(col: Column | str) -> Column:
    """Tokens of a text column; null and empty text give an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), F.lit(0)), empty_tokens())


def keyword_terms(col: Column | str) -> Column:
    """Terms of a keyword field: the whole value, or nothing when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), empty_tokens()).otherwise(F.array(c))


def strip_ws(col: Column | str) -> Column:
    """The value without surrounding white space (spaces, tabs, line breaks, form feeds)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\n\r\f\u000b"))


def token_sequence(text: str | None) -> list[str]:
    """Tokens of a query string in order, repeats included (driver-side, for parameters)."""
    return _TOKEN_RE.findall(text.lower()) if text else []


def analyze(text: str | None) -> list[str]:
    """Distinct tokens of a query string, in first-seen order (driver-side, for parameters)."""
    return list(dict.fromkeys(token_sequence(text)))


def term_count(tok: Column, term: str | Column) -> Column:
    """Occurrences of ``term`` in a token array."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.size(F.filter(tok, lambda x: x == t))


def glob_to_like(pattern: Column) -> Column:
    """Translate a glob (``*`` any run, ``?`` one character) into a LIKE pattern.

    Every other character is literal, so LIKE's own ``%``, ``_`` and escape character ``\\``
    are escaped first.
    """
    escaped = F.regexp_replace(pattern, r"([\\%_])", r"\\$1")
    return F.translate(escaped, "*?", "%_")


def has_token_like(tok: Column, like_pattern: Column | str) -> Column:
    """Some token matches a LIKE pattern as a whole."""
    p = F.lit(like_pattern) if isinstance(like_pattern, str) else like_pattern
    return F.exists(tok, lambda t: F.like(t, p))


def has_token_prefix(tok: Column, prefix: Column | str) -> Column:
    """Some token starts with ``prefix`` (case-sensitive, not analysed)."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.exists(tok, lambda t: F.startswith(t, p))
