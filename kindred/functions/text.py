"""Tokenisation of item text, as JVM-side column expressions.

A term is a maximal run of two or more Unicode letters, numbers or underscores
in the lower-cased text.  The class is spelled with Unicode properties because
Java's plain ``\\w`` only knows ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, numbers and underscore; runs of one character do not match.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default stop words removed before vocabulary selection (the content model's list).
DEFAULT_STOP_WORDS = (
    "a an and as at by for from in is its of on that the this to with".split()
)


def terms(text: Column) -> Column:
    """Array of the terms of ``text`` in order, repeats kept; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)


def joined_text(*parts: str, sep: str = " ") -> Column:
    """Text fields joined by ``sep`` with a null part taken as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(F.col(p), F.lit("")) for p in parts])
