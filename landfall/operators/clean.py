"""Cleaning: trimmed text, typed timestamps and numbers, lineage columns.

Cleaning is two projections and no shuffle.  Text is trimmed of Unicode white
space and empty or missing-token values become null; then timestamp and
numeric columns are parsed from that, so a blank cell ends up null rather than
invalid.
Every row and every column is kept; three lineage columns are appended.

The invalid counts (cells non-null before parsing and null after) are taken
with ``observe`` between the two projections while the snapshot is written,
so the write is the only pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import contracts as C
from landfall.functions import sqltext as S


@dataclass
class CleanPlan:
    """The cleaned DataFrame and the expressions that count what was lost."""

    frame: DataFrame
    invalid_timestamp: Column
    invalid_numeric: Column
    timestamp_columns: int
    numeric_columns: int
    staged: DataFrame
    outputs: list


_TIME_TYPES = (T.TimestampNTZType, T.TimestampType, T.DateType)
_FLOAT_TYPES = (T.DoubleType, T.FloatType)
_INT_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _column_sql(name: str, dtype: T.DataType, table: C.TableContract) -> tuple[str, str, str]:
    """(value before parsing, cleaned value, kind) for one column as SQL text.

    The cleaned value refers to the before-value as ``__b``, so that the
    trimmed text is computed once per cell and parsed from there.  ``kind``
    says which invalid count the column feeds: ``ts``, ``num`` or ``""``.
    """
    e = S.ident(name)
    text = isinstance(dtype, T.StringType)
    floats = isinstance(dtype, _FLOAT_TYPES)
    before = S.clean_text(e, checked=True) if text else (S.finite(e) if floats else e)
    b = "__b"
    if name in table.timestamps:
        if isinstance(dtype, _TIME_TYPES):
            return e, f"CAST({b} AS TIMESTAMP_NTZ)", ""
        return before, S.parse_timestamp(b if text else f"CAST({b} AS STRING)"), "ts"
    if name in table.decimals:
        after = S.parse_double_text(b) if text else (b if floats else f"CAST({b} AS DOUBLE)")
        return before, after, "num"
    if name in table.whole_numbers or name in table.passthrough_longs:
        if text:
            after = S.parse_long_text(b)
        elif floats:
            after = S.long_from_double(b)
        else:
            after = f"CAST({b} AS BIGINT)"
        return before, after, "" if name in table.passthrough_longs else "num"
    return before, b, ""


def _count(flags: list[str]) -> Column:
    if not flags:
        return F.lit(0).cast("bigint")
    return F.expr("coalesce(sum(" + " + ".join(f"CAST({f} AS INT)" for f in flags) + "), 0)")


def plan_clean(df: DataFrame, table: C.TableContract, run_date: dt.date,
               ingested_at: dt.datetime, source_file: str | None = None) -> CleanPlan:
    """Build the cleaning projection of ``df`` under ``table``'s contract.

    Two projections: the first trims text and folds NaN (the value before
    parsing), the second parses from it.  Catalyst keeps them apart because
    merging would repeat the trimming inside every check of the parser.
    Columns named in the contract but absent from ``df`` are skipped; columns
    not named pass through (text ones are trimmed as well).  Existing lineage
    columns are replaced.
    """
    fields = [f for f in df.schema.fields if f.name not in C.LINEAGE_COLUMNS]
    specs = [_column_sql(f.name, f.dataType, table) for f in fields]
    staged = df.select(*[F.expr(before).alias(f"__b{i}") for i, (before, _, _) in enumerate(specs)])
    out: list[Column] = []
    bad_ts: list[str] = []
    bad_num: list[str] = []
    for i, (f, (_, after, kind)) in enumerate(zip(fields, specs)):
        value = after.replace("__b", f"__b{i}")
        out.append(F.expr(value).alias(f.name))
        flag = f"(__b{i} IS NOT NULL AND ({value}) IS NULL)"
        if kind == "ts":
            bad_ts.append(flag)
        elif kind == "num":
            bad_num.append(flag)
    n_ts = sum(f.name in table.timestamps for f in fields)
    n_num = sum(f.name in table.decimals or f.name in table.whole_numbers for f in fields)
    out += [
        F.lit(source_file or table.file_name).alias("source_file_name"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(run_date).cast("date").alias("run_date"),
    ]
    return CleanPlan(staged.select(*out), _count(bad_ts), _count(bad_num), n_ts, n_num, staged, out)


def clean_table(df: DataFrame, table: C.TableContract, run_date: dt.date,
                ingested_at: dt.datetime, source_file: str | None = None) -> DataFrame:
    """The cleaned DataFrame alone (no counting)."""
    return plan_clean(df, table, run_date, ingested_at, source_file).frame


def observed_clean(df: DataFrame, table: C.TableContract, run_date: dt.date,
                   ingested_at: dt.datetime, name: str, source_file: str | None = None):
    """Cleaned DataFrame whose invalid counts are collected by the first action on it.

    Returns ``(frame, observation, timestamp_columns, numeric_columns)``; read
    ``observation.get`` after writing the frame.  The counts are observed
    between the two projections, so they add no pass over the data.
    """
    plan = plan_clean(df, table, run_date, ingested_at, source_file)
    obs = Observation(name)
    watched = plan.staged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        plan.invalid_timestamp.cast("bigint").alias("invalid_timestamp"),
        plan.invalid_numeric.cast("bigint").alias("invalid_numeric"),
    )
    return watched.select(*plan.outputs), obs, plan.timestamp_columns, plan.numeric_columns
