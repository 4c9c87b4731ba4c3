"""Text expressions shared by profiling, checks and cleaning.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's ``str.isspace`` is true (29 of them):
# the set that ``str.strip()`` removes.  Spark's ``trim`` only removes spaces.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Cell values that a CSV reader in the pandas tradition turns into nulls,
# compared exactly and untrimmed.
CSV_NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "#N/A", "#NA",
)

# Values that become null after trimming when a table is cleaned.
CLEAN_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")


def col_of(c: str | Column) -> Column:
    """A column by name (quoted, so dots and spaces are safe) or as given."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def _sql(builder: str, name: str) -> Column:
    """The expression from :mod:`landfall.functions.sqltext`, in one JVM call."""
    from landfall.functions import sqltext
    return F.expr(getattr(sqltext, builder)(sqltext.ident(name)))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    if isinstance(c, str):
        return _sql("strip", c)
    return F.btrim(c, F.lit(WHITESPACE))


def csv_nulls(c: str | Column) -> Column:
    """Null for an empty cell or an untrimmed missing-value token."""
    if isinstance(c, str):
        return _sql("csv_nulls", c)
    return F.when((c == "") | c.isin(*CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: str | Column) -> Column:
    """Trim Unicode white space; empty values and missing tokens become null."""
    if isinstance(c, str):
        return _sql("clean_text", c)
    t = strip_ws(c)
    return F.when((t == "") | t.isin(*CLEAN_NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def city_key_basic(c: str | Column) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased.

    Accent folding is added by :func:`landfall.functions.unicode.fold_accents`.
    """
    return F.lower(F.regexp_replace(strip_ws(c), ws_class_regex(), " "))


def ws_class_regex() -> str:
    """A Java regex character class matching one or more Unicode white spaces."""
    return "[" + "".join("\\x{%x}" % ord(ch) for ch in WHITESPACE) + "]+"


def is_blank(c: str | Column) -> Column:
    """Non-empty text made only of Unicode white space."""
    c = col_of(c)
    return (c != "") & (strip_ws(c) == "")
