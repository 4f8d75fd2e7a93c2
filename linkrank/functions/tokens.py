"""Column expressions that parse one link-dump line.

A dump line is shaped ``<src> <predicate> <dst> .``.  Lines are split on the
single space character only; empty tokens between adjacent spaces or at the
ends are kept, and tabs or carriage returns are ordinary characters.  The
predicate is ignored: any predicate gives a link.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters that wrap an IRI in N-Triples.
ANGLE_BRACKETS = "<>"


def tokens(value: Column | str) -> Column:
    """Split a line on U+0020, keeping empty tokens (a blank line has one)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, " ", -1)


def token_count(value: Column | str) -> Column:
    """Number of space-separated tokens of a line."""
    return F.size(tokens(value))


def token(value: Column | str, position: int) -> Column:
    """Token at a 1-based position, or null when the line is shorter.

    ``get`` is used instead of indexing so that short lines give null rather
    than an error when ANSI mode is on.
    """
    return F.get(tokens(value), position - 1)


def scrub(tok: Column) -> Column:
    """Delete every angle bracket of a token, wherever it sits."""
    return F.translate(tok, ANGLE_BRACKETS, "")


def strip(tok: Column) -> Column:
    """Remove leading and trailing runs of angle brackets; inner ones stay."""
    return F.btrim(tok, F.lit(ANGLE_BRACKETS))


def non_empty(col: Column) -> Column:
    """True when a string is non-null and holds at least one character."""
    return col.isNotNull() & (F.length(col) > 0)
