"""The value rules on raw and cleaned data side by side: what did cleaning fix, and what did it only null?

Snapshots carry no row numbers, so a landed row is paired with the stored row
that has the content it should have become: its trimmed and parsed values, as
two 64-bit hashes over all columns.  Repeated rows share a content and count
each time.  Equal contents pass the same rules, so only landed rows with a cell
that cleaning nulled or fixed are looked up; all others are counted by their
outcome, with one character per rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall.functions import sqltext as S
from landfall.operators.clean import plan_clean
from landfall.operators.quality import rule_tests
from landfall.sources import scratch

COUNTS = ("raw_failed_count", "failed_count", "total_count", "nulled_count", "fixed_count")


def _content(columns) -> F.Column:
    values = [F.col(S.ident(c)) for c in columns]
    nulls = F.concat(*[F.when(v.isNull(), "n").otherwise("v") for v in values])  # a hash alone skips nulls
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(F.lit(1), *values, nulls).alias("b"))


def checks_before_and_after(landed: DataFrame, stored: DataFrame, table: C.TableContract, rules) -> DataFrame:
    """One row per rule: how many cells fail in the landed table and in its stored snapshot, and what became of them.

    ``nulled_count`` has the cells with a value in the landed row and none in
    the stored one, ``fixed_count`` those that fail landed and hold a passing
    value stored.  A landed row that the snapshot lacks adds to neither.  A
    rule whose column is missing on either side fails 1 of 1 on both.
    """
    absent = [r for r in rules if r.column not in landed.columns or r.column not in stored.columns]
    rules = [r for r in rules if r not in absent]
    columns = [c for c in landed.columns if c not in C.LINEAGE_COLUMNS]
    day = dt.datetime(2000, 1, 1)  # lineage isn't compared
    # Binary, as cleaning leaves that alone.
    tests = _flags([(F.expr(rule_tests(r, landed.schema)[0]), _has_value(r, landed)) for r in rules]).cast("binary")
    cleaned = plan_clean(landed.withColumn("__tests", tests), table, day.date(), day).frame
    after = _flags([(F.expr(rule_tests(r, cleaned.schema)[0]), ~_has_value(r, cleaned)) for r in rules])
    failed, changed, totals = [], [], []
    for i, r in enumerate(rules, 1):
        fails, held = f"substr(landed, {i}, 1) IN ('1', '3')", f"substr(landed, {i}, 1) IN ('2', '3')"
        empty, passes = f"substr(cleaned, {i}, 1) IN ('2', '3')", f"substr(cleaned, {i}, 1) = '0'"
        failed.append(fails)
        changed += [f"{held} AND {empty}", f"{fails} AND {passes}"]
        totals += [F.count_if(F.expr(c)) for c in rule_tests(r, stored.schema)]
    # Rows without a nulled or fixed cell need no content, which leaves one row for each of their outcomes.
    outcomes = scratch.stored(
        cleaned.select(_content(columns).alias("content"), F.col("__tests").cast("string").alias("landed"), after.alias("cleaned"))
        .select(F.expr(f"CASE WHEN {' OR '.join(changed) or 'false'} THEN content END").alias("content"), "landed", "cleaned")
        .groupBy("content", "landed", "cleaned").agg(F.count("*").alias("rows")), "rule-outcomes")
    in_snapshot = stored.select(_content(columns).alias("content")).join(outcomes, "content").distinct()

    def cells(tests: list[str]) -> list[F.Column]:
        return [F.sum(F.expr(f"IF({test}, rows, 0)")) for test in tests]

    one = (outcomes.agg(*_named("f", cells(failed)))
           .crossJoin(in_snapshot.agg(*_named("c", cells(changed))))
           .crossJoin(stored.agg(*_named("s", totals))))  # three one-row aggregates
    counted = [[F.col(c) for c in (f"f{i}", f"s{2 * i}", f"s{2 * i + 1}", f"c{2 * i}", f"c{2 * i + 1}")]
               for i in range(len(rules))]
    rows = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(table.file_name).alias("source_file"), F.lit(r.column).alias("column_name"),
                     F.lit(r.kind).alias("rule_type"), F.lit(r.severity).alias("severity"),
                     *counts) for r, counts in
            [(r, [n.alias(c) for c, n in zip(COUNTS, numbers)]) for r, numbers in zip(rules, counted)]
            + [(r, [F.lit(n).cast("bigint").alias(c) for c, n in zip(COUNTS, (1, 1, 1, 0, 0))]) for r in absent]]
    return one.select(F.inline(F.array(*rows)))


def _flags(pairs) -> F.Column:
    """One character per pair of conditions: 1 where the first holds, 2 where the second does, 3 where both do."""
    return F.concat(F.lit(""), *[(F.when(a, 1).otherwise(0) + F.when(b, 2).otherwise(0)).cast("string") for a, b in pairs])


def _named(prefix: str, sums) -> list[F.Column]:
    """The sums as whole numbers; with none, a count, as an aggregate needs one."""
    return [F.coalesce(s, F.lit(0)).cast("bigint").alias(f"{prefix}{k}") for k, s in enumerate(sums or [F.count("*")])]


def _has_value(rule: C.Rule, df: DataFrame) -> F.Column:
    """Whether the rule's column holds a value; NaN is none."""
    kind = df.schema[rule.column].dataType.typeName()
    column = S.ident(rule.column)
    return F.expr(f"({S.finite(column) if kind in ('double', 'float') else column}) IS NOT NULL")
