"""Raw-data quality checks: presence, not-null, non-negative, timestamps, accepted values.

All value rules of one table are counted in a single aggregate, so each table
is scanned once however many rules it has; the per-rule counts are then
turned into report rows with ``inline``.  Only one row per task leaves the
map side.  Checks look at untrimmed values: a blank string is not null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import contracts as C
from landfall import schemas
from landfall.functions import sqltext as S
from landfall.functions.metrics import pct, status_of

FILE_EXISTS = "file_exists"
REQUIRED_COLUMN = "required_column_exists"

# Report text per rule type: message on PASS, message on FAIL (%d = failed count).
MESSAGES = {
    FILE_EXISTS: ("Expected file exists", "Expected file is missing: %s"),
    REQUIRED_COLUMN: ("Required column exists", "Required column is missing: %s"),
    C.NOT_NULL: ("Column has no null values", "Column contains %d null values"),
    C.NON_NEGATIVE: ("Column values are numeric and non-negative",
                     "Column contains %d negative or non-numeric values"),
    C.PARSEABLE_TIMESTAMP: ("Non-null values are parseable as timestamps",
                            "Column contains %d non-parseable timestamp values"),
    C.ACCEPTED_VALUES: ("Column values are within the accepted set",
                        "Column contains %d values outside the accepted set"),
}

# Word used in the message when a rule's column is absent.
ABSENT_KIND = {
    C.NOT_NULL: "not-null",
    C.NON_NEGATIVE: "non-negative",
    C.PARSEABLE_TIMESTAMP: "timestamp",
    C.ACCEPTED_VALUES: "accepted-values",
}

# Intermediate row shape, before scoring.
COUNTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("message", T.StringType()),
])


_FLOATS = (T.DoubleType, T.FloatType)
_TIMES = (T.TimestampNTZType, T.TimestampType, T.DateType)


def rule_tests(rule: C.Rule, schema: T.StructType) -> tuple[str, str]:
    """(fails, counts) as SQL conditions on a row: whether its value breaks the rule, and whether it is one to check.

    NaN in a floating column counts as null.  A column that already holds
    times has nothing left to parse.
    """
    dtype = schema[rule.column].dataType
    e = S.ident(rule.column)
    v = S.finite(e) if isinstance(dtype, _FLOATS) else e
    if rule.kind == C.NOT_NULL:
        return f"{v} IS NULL", "true"
    if rule.kind == C.NON_NEGATIVE:
        num = S.parse_double_text(v) if isinstance(dtype, T.StringType) else f"CAST({v} AS DOUBLE)"
        return f"{v} IS NOT NULL AND ({num} IS NULL OR {num} < 0)", "true"
    if rule.kind == C.PARSEABLE_TIMESTAMP:
        if isinstance(dtype, _TIMES):
            return "false", f"{v} IS NOT NULL"
        return f"{v} IS NOT NULL AND {S.parse_timestamp(f'CAST({v} AS STRING)')} IS NULL", f"{v} IS NOT NULL"
    if rule.kind == C.ACCEPTED_VALUES:
        return f"{v} IS NOT NULL AND NOT CAST({v} AS STRING) IN ({S.in_list(rule.allowed)})", f"{v} IS NOT NULL"
    raise ValueError(f"unknown rule kind: {rule.kind}")


def rule_counts(rule: C.Rule, df: DataFrame) -> tuple[Column, Column]:
    """(failed, total) aggregate expressions of a rule on a table holding its column."""
    fails, counts = rule_tests(rule, df.schema)
    return F.expr(f"count_if({fails})"), F.expr(f"count_if({counts})")


def _row(seq, rule_id, source_file, column, rule_type, severity, failed, total, message) -> Column:
    return F.struct(
        F.lit(seq).cast("bigint").alias("seq"),
        F.lit(rule_id).alias("rule_id"),
        F.lit(source_file).alias("source_file"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(rule_type).alias("rule_type"),
        F.lit(severity).alias("severity"),
        failed.cast("bigint").alias("failed_count"),
        total.cast("bigint").alias("total_count"),
        message.alias("message"),
    )


def _message(rule_type: str, failed: Column, detail: str | None = None) -> Column:
    ok, bad = MESSAGES[rule_type]
    fail = F.lit(bad % detail) if detail is not None else F.format_string(bad, failed)
    return F.when(failed == 0, F.lit(ok)).otherwise(fail)


def value_rule_counts(df: DataFrame, source_file: str, rules, seq0: int = 0) -> DataFrame:
    """One aggregate over ``df`` for all ``rules``; one count row per rule.

    A rule whose column is absent fails 1 of 1 without touching the data.
    Column names are matched case-sensitively.
    """
    present = set(df.columns)
    aggs, rows = [F.count(F.lit(1)).alias("__n")], []
    for i, rule in enumerate(rules):
        if rule.column in present:
            failed, total = rule_counts(rule, df)
            aggs += [failed.alias(f"__f{i}"), total.alias(f"__t{i}")]
    one = df.agg(*aggs)
    for i, rule in enumerate(rules):
        seq = seq0 + i
        if rule.column in present:
            failed, total = F.col(f"__f{i}"), F.col(f"__t{i}")
            rows.append(_row(seq, rule.rule_id, source_file, rule.column, rule.kind, rule.severity,
                             failed, total, _message(rule.kind, failed)))
        else:
            text = f"Column not found for {ABSENT_KIND[rule.kind]} check: {rule.column}"
            rows.append(_row(seq, rule.rule_id, source_file, rule.column, rule.kind, rule.severity,
                             F.lit(1), F.lit(1), F.lit(text)))
    if not rows:
        return df.sparkSession.createDataFrame([], COUNTS)
    return one.select(F.inline(F.array(*rows)))


def file_presence_rows(expected_files, landed_names, seq0: int = 0) -> list[tuple]:
    """One row per expected file: failed 1 of 1 when it did not land."""
    landed = set(landed_names)
    ok, bad = MESSAGES[FILE_EXISTS]
    rows = []
    for i, name in enumerate(expected_files):
        missing = name not in landed
        rows.append((seq0 + i, f"DQ_FILE_EXISTS_{name}", name, None, FILE_EXISTS, C.ERROR,
                     int(missing), 1, bad % name if missing else ok))
    return rows


def required_column_rows(source_file: str, expected, header, seq0: int = 0) -> list[tuple]:
    """One row per expected column: failed 1 of 1 when no header name equals it.

    Extra columns, column order and types are ignored; names are case-sensitive.
    """
    have = set(header)
    ok, bad = MESSAGES[REQUIRED_COLUMN]
    rows = []
    for i, col in enumerate(expected):
        missing = col not in have
        rows.append((seq0 + i, f"DQ_REQUIRED_COLUMN_{source_file}_{col}", source_file, col,
                     REQUIRED_COLUMN, C.ERROR, int(missing), 1, bad % col if missing else ok))
    return rows


def file_presence_counts(spark: SparkSession, expected_files, landed_names, seq0: int = 0) -> DataFrame:
    return spark.createDataFrame(file_presence_rows(expected_files, landed_names, seq0), COUNTS)


def required_column_counts(spark: SparkSession, source_file: str, expected, header, seq0: int = 0) -> DataFrame:
    return spark.createDataFrame(required_column_rows(source_file, expected, header, seq0), COUNTS)


def score(counts: DataFrame, checked_at: dt.datetime) -> DataFrame:
    """Counts to report rows: status, failure percentage and check time."""
    return counts.orderBy("seq").select(
        "rule_id", "source_file", "column_name", "rule_type", "severity",
        status_of("failed_count").alias("status"),
        "failed_count", "total_count",
        pct("failed_count", "total_count").alias("failure_percentage"),
        "message",
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def quality_report(spark: SparkSession, contract: C.Contract, tables: dict[str, DataFrame],
                   headers: dict[str, list[str]], checked_at: dt.datetime) -> DataFrame:
    """The full report: file presence for every contract table, then for each
    present table its required columns and value rules.

    ``tables`` maps table name to its raw DataFrame (nulls already applied) for
    the tables that landed; ``headers`` gives their header names.  Rows that
    need no data (presence, and rules whose column is absent) form one local
    table; each present table adds one aggregate for all its rules.
    """
    static = file_presence_rows([t.file_name for t in contract.tables],
                                [contract.table(n).file_name for n in tables])
    parts = []
    seq = 1000
    for t in contract.tables:
        if t.name not in tables:
            continue
        static += required_column_rows(t.file_name, t.columns, headers[t.name], seq)
        seq += 1000
        rules = contract.rules_for(t.name)
        if rules:
            parts.append(value_rule_counts(tables[t.name], t.file_name, rules, seq))
            seq += 1000
    out = spark.createDataFrame(static, COUNTS)
    for p in parts:
        out = out.unionByName(p)
    return score(out, checked_at)

