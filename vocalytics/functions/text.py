"""Text normalisation as built-in Spark expressions.

No Python UDF is involved: every function returns a ``Column`` that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Removes leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def trim_lower(c) -> Column:
    """Trimmed and lower-cased, as categories and emails are compared."""
    return F.lower(trim_ws(c))


def collapse_ws(c) -> Column:
    """Trimmed, with each inner run of white space made one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def normalize_text(c) -> Column:
    """Command text as it is counted: white space collapsed, lower case."""
    return F.lower(collapse_ws(c))


def status_label(c) -> Column:
    """'success', 'failure' or null, from a free-text status."""
    s = trim_lower(c)
    return F.when(s.isin("success", "failure"), s)


def is_failure(c) -> Column:
    return F.coalesce(trim_lower(c) == F.lit("failure"), F.lit(False))


def is_success(c) -> Column:
    return F.coalesce(trim_lower(c) == F.lit("success"), F.lit(False))


def char_length(c) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.char_length(_col(c))


def ntz_literal(value) -> Column:
    """A timestamp without time zone from a naive ``datetime``.

    Built from ISO text, so neither the Python process's nor the
    session's time zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
