"""Report arithmetic and formatting shared by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import col_of


def pct(k: str | Column, n: str | Column) -> Column:
    """``round(k / n * 100, 2)`` rounding the exact binary value, 0.0 if n is 0.

    ``round`` and ``bround`` disagree with Python's ``round`` on many ties;
    ``format_number`` formats the exact value and matches it.
    """
    ratio = F.try_divide(col_of(k).cast("double"), col_of(n).cast("double")) * F.lit(100.0)
    return F.coalesce(F.format_number(ratio, 2).try_cast("double"), F.lit(0.0))


def status_of(failed: str | Column) -> Column:
    """``PASS`` when nothing failed, whatever the severity, else ``FAIL``."""
    return F.when(col_of(failed) == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def double_text(c: str | Column) -> Column:
    """A double printed like Python's ``str(float)`` but never with an exponent.

    Whole values keep a trailing ``.0`` (``10000000.0``, not ``1.0E7``).
    """
    c = col_of(c)
    plain = c.cast("string")
    whole = F.concat(c.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    fraction = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(~plain.contains("E"), plain)
        .when((c % 1 == 0) & (F.abs(c) < 1e38), whole)
        .otherwise(F.coalesce(fraction, plain))
    )


def json_string_array(arr: str | Column) -> Column:
    """A JSON array of strings joined with ``", "``, non-ASCII kept: ``["a", "b"]``.

    ``to_json`` writes ``["a","b"]``; each element is encoded on its own and the
    pieces are joined with the separator Python's ``json.dumps`` uses.
    """
    def encode(x: Column) -> Column:
        j = F.to_json(F.array(x))
        return j.substr(F.lit(2), F.length(j) - 2)

    encoded = F.transform(col_of(arr), encode)
    return F.concat(F.lit("["), F.array_join(encoded, ", "), F.lit("]"))
