"""Column expressions for survey text: blank tests, normalising and scrubbing.

All are built-in Spark expressions, so they run inside whole-stage code generation.
Java regular expressions with ``(?U)`` treat every Unicode white-space character
(tabs, no-break spaces, ...) as white space, which plain ``trim`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_NOT_ASCII_WORD = r"[^a-zA-Z0-9 ]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the value holds a character that is not Unicode white space.

    NULL, empty and white-space-only values give false (never NULL).
    """
    return F.coalesce(_col(c).rlike(r"(?U)\S"), F.lit(False))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize(c: str | Column) -> Column:
    """Strip outer Unicode white space and lower-case; inner text stays."""
    return F.lower(strip_space(c))


def scrub(c: str | Column) -> Column:
    """Keep only ASCII letters, digits and spaces, lower-case, trim outer spaces.

    ``'$15,000 - $24,999'`` becomes ``'15000  24999'``; inner spaces stay.
    """
    return F.trim(F.lower(F.regexp_replace(_col(c), _NOT_ASCII_WORD, "")))


def contains_any(cols: list[str], keywords: list[str]) -> Column:
    """True when any column holds any keyword as a literal, case-sensitive substring.

    A NULL column does not veto a match in another (``NULL OR TRUE`` is true); with no
    match the result is false or NULL, which a filter drops alike. Kept free of
    ``coalesce`` so the ``StringContains`` terms can be pushed into the Parquet scan.
    """
    terms = [F.col(c).contains(k) for c in cols for k in keywords]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def matches_ignore_case(c: str | Column, pattern: str) -> Column:
    """Unanchored, case-insensitive regular-expression match; NULL gives false."""
    return F.coalesce(_col(c).rlike("(?i)" + pattern), F.lit(False))
