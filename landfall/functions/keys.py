"""Derived keys and values used by the table-level queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import strip_ws

EARTH_RADIUS_KM = 6371.0


def key_text(c: str | Column) -> Column:
    """An id as matched across tables: trimmed of Unicode white space, empty is null."""
    if isinstance(c, str):
        from landfall.functions import sqltext
        return F.expr(sqltext.key_text(sqltext.ident(c)))
    t = strip_ws(c)
    return F.when(t != "", t)


def status_text(c: str | Column) -> Column:
    """A status or type label trimmed and lower-cased; empty is null."""
    return F.lower(key_text(c))


def with_timestamps(df: DataFrame, parsed: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add parsed timestamps: ``parsed`` maps each new column to a raw text column.

    Text is trimmed and missing tokens nulled in one projection, then parsed
    from that column in the next.  Catalyst keeps the two apart (merging would
    repeat the trimming inside every check of the parser), which keeps the
    generated code small.  ``keep`` lists the columns to carry (default all).
    """
    from landfall.functions import sqltext
    carry = list(df.columns) if keep is None else list(keep)
    staged = df.select(*[F.col(sqltext.ident(c)) for c in carry],
                       *[F.expr(sqltext.clean_text(sqltext.ident(raw))).alias(f"__t_{new}")
                         for new, raw in parsed.items()])
    return staged.select(*[F.col(sqltext.ident(c)) for c in carry],
                         *[F.expr(sqltext.parse_timestamp(sqltext.ident(f"__t_{new}"))).alias(new)
                           for new in parsed])


def finite(c: str | Column) -> Column:
    """A double with NaN as null."""
    if isinstance(c, str):
        from landfall.functions import sqltext
        return F.expr(sqltext.finite(sqltext.ident(c)))
    return F.when(~F.isnan(c), c)


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in days, fractional, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest row, comparing the other columns in order
    with nulls first.

    Rows sharing a key are normally copies; when they are not, the choice is
    still the same on every run and partitioning.  The aggregate shuffles on
    the key (ids, not skewed) and keeps one row per key and task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in others])).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key`` (see :func:`one_row_per_key`); rows with a
    null key are all kept."""
    return one_row_per_key(df.where(F.col(key).isNotNull()), [key]).select(*df.columns).unionByName(
        df.where(F.col(key).isNull()))


def join_on_hot_key(rows: DataFrame, sides: DataFrame, key: str, spread: str, how: str = "inner",
                    parts: int = 16) -> DataFrame:
    """Join ``rows`` with one ``sides`` row per ``key``, where some keys may hold a large share of the rows.

    A key's rows are dealt to ``parts`` sub-keys by the hash of ``spread``, and
    the other side's row is repeated for each, so no task gets a whole hot key.
    Both sides are shuffled: Spark estimates the repeated rows at the size of
    the single ones, and would collect far more than it takes for small.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    repeated = sides.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return dealt.join(repeated, [key, "__part"], how).drop("__part")
