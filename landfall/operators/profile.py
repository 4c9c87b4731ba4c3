"""Column profiles: type, nulls, exact distinct count and first five distinct values.

Plan, per table:

1. Unpivot every column into ``(column, value, first)`` rows, where ``first``
   is the row's position in the input (file, then position in the file) packed
   into one long, so ``min(first)`` stays a hash aggregate.
2. Group by ``(column, value)``: a map-side partial aggregate collapses repeats
   before the shuffle, so a value holding a third of the rows costs one row per
   task.
3. For landed text, infer each column's type from its distinct texts (one row
   per column reaches the driver) and merge texts of one value: ``1`` and
   ``1.0`` are one number.  Columns with one text per value are left as they are.
4. Count distinct keys per column and keep the five with the earliest first
   appearance; ``row_number() <= 5`` is planned with a partial per-task limit.

All tables go through one pipeline: their cells are unioned before step 2.

Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import schemas
from landfall.functions.metrics import double_text, json_string_array, pct
from landfall.functions import sqltext as S
from landfall.sources.scratch import stored

SAMPLE_LIMIT = 5

# Text that a pandas-style reader takes as Booleans.
TRUE_TEXT = ("True", "TRUE", "true")
FALSE_TEXT = ("False", "FALSE", "false")

def _canonical_double(d: Column) -> Column:
    """A double as a grouping key: -0.0 joins 0.0, one text per value."""
    return F.when(d == 0, F.lit(0.0)).otherwise(d).cast("string")


def _file_bases(df: DataFrame, file_col: str, pos_col: str) -> DataFrame:
    """Per input file: its first position and the rows of all earlier files."""
    per_file = df.groupBy(file_col).agg(F.min(pos_col).alias("__p0"), F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(file_col, "__p0", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__base"))


def with_position(df: DataFrame, order: list[str], single_file: bool) -> DataFrame:
    """Replace the (file, position) columns by one ``__first`` long.

    With one input file the position alone orders the rows.  Otherwise each
    file's first position and row count (one row per file, a bounded
    broadcast) give it a base offset, and ``__first`` is the row's position
    in the whole input.
    """
    file_col, pos_col = order
    rest = [c for c in df.columns if c not in order]
    if single_file:
        return df.select(F.col(pos_col).cast("bigint").alias("__first"), *[F.col(f"`{c}`") for c in rest])
    bases = _file_bases(df, file_col, pos_col)
    return (df.join(F.broadcast(bases), file_col)
            .select((F.col("__base") + F.col(pos_col) - F.col("__p0")).cast("bigint").alias("__first"),
                    *[F.col(f"`{c}`") for c in rest]))


@dataclass(frozen=True)
class ProfileInput:
    """One table to profile: its report name, its rows with (file, position)
    order columns, and whether it is a single file."""

    name: str
    frame: DataFrame
    order: tuple[str, str]
    single_file: bool = True

    @property
    def columns(self) -> list[str]:
        return [c for c in self.frame.columns if c not in self.order]


def _cells(inputs: list[ProfileInput], keys_of) -> tuple[DataFrame, DataFrame]:
    """All tables' cells as one (pos, value, first) table, plus the column list.

    ``pos`` numbers the columns of all tables together, so one aggregate
    pipeline serves every table; ``first`` is the row's position in its table.
    """
    spark = inputs[0].frame.sparkSession
    parts, listing, pos = [], [], 0
    for inp in inputs:
        names = inp.columns
        keys = keys_of(inp.frame, names, pos)
        cells = F.array(*[F.struct(F.lit(pos + i).alias("pos"), k.alias("value")) for i, k in enumerate(keys)])
        framed = with_position(inp.frame, list(inp.order), inp.single_file)
        parts.append(framed.select(F.col("__first").alias("first"), F.inline(cells)))
        listing += [(pos + i, inp.name, n) for i, n in enumerate(names)]
        pos += len(names)
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    columns = spark.createDataFrame(listing, "pos int, file_name string, column_name string")
    return long, columns


def _counts(grouped: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values per column (pos) of distinct typed keys."""
    return grouped.groupBy("pos").agg(
        F.sum("cnt").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("cnt"))).alias("null_count"),
        F.count("key").alias("distinct_count"),
    )


def _finish(grouped: DataFrame, sample: Column, stats: DataFrame, dtypes: DataFrame, columns: DataFrame,
            profiled_at: dt.datetime) -> DataFrame:
    """Assemble report rows from distinct typed keys and per-column facts.

    ``grouped``: pos, key, first and what ``sample``, a key's printed form,
    needs (one row per distinct typed value; nulls have key null).  ``stats``:
    as of :func:`_counts`.  ``dtypes``: pos, column_dtype.  ``columns``: pos,
    file_name, column_name for every column, so empty tables keep rows.
    """
    ranked = grouped.where(F.col("key").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("pos").orderBy("first", "key")))
    samples = (ranked.where(F.col("rank") <= SAMPLE_LIMIT)
               .select("pos", "rank", sample.alias("sample"))
               .groupBy("pos")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "sample"))).alias("s"))
               .select("pos", json_string_array(F.transform("s", lambda x: x["sample"])).alias("sample_values")))
    # All three are one row per column: bounded broadcasts.
    out = (columns.join(F.broadcast(dtypes), "pos", "left")
           .join(F.broadcast(stats), "pos", "left")
           .join(F.broadcast(samples), "pos", "left"))
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    return out.orderBy("pos").select(
        F.col("file_name"),
        F.col("column_name"),
        F.coalesce(F.col("column_dtype"), F.lit("str")).alias("column_dtype"),
        rows.alias("row_count"),
        nulls.alias("null_count"),
        pct(nulls, rows).alias("null_percentage"),
        (rows - nulls).alias("non_null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce(F.col("sample_values"), F.lit("[]")).alias("sample_values"),
        F.lit(profiled_at).cast("timestamp").alias("profiled_at"),
    )


def _text_type(rows: int, nulls: int, values: int, all_int: bool, all_num: bool, all_bool: bool) -> str:
    if rows == 0:
        return "str"
    if values > 0 and nulls == 0 and all_int:
        return "int64"
    if values > 0 and nulls == 0 and all_bool and not all_num:
        return "bool"
    if all_num:
        return "float64"
    return "str"


def _number_key(number: str) -> str:
    """One text per double, as SQL; -0.0 joins 0.0."""
    return f"CAST(CASE WHEN {number} = 0 THEN 0.0D ELSE {number} END AS STRING)"


def infer_text_types(texts: DataFrame) -> tuple[dict[int, str], set[int], dict[int, tuple[int, int, int]]]:
    """Inferred type per column position, the positions where one value may have several texts,
    and each column's rows, nulls and distinct texts.

    ``texts`` has pos, value and cnt.  One row per column reaches the driver.
    A number column whose texts are all spelled as Spark prints their values
    has one text per value.
    """
    v = "value"
    bools = S.in_list(TRUE_TEXT + FALSE_TEXT)
    parsed = (texts.select("pos", v, "cnt", F.expr(f"CASE WHEN {S.number_shape(v)} THEN try_cast({v} AS DOUBLE) END").alias("number"))
              .select("*", F.expr(f"CASE WHEN number IS NOT NULL AND {S.integer_shape(v)} THEN try_cast({v} AS BIGINT) END").alias("whole")))

    def all_texts(test: str) -> Column:
        return F.expr(f"coalesce(bool_and(CASE WHEN {v} IS NOT NULL THEN {test} END), true)")

    facts = parsed.groupBy("pos").agg(
        F.sum("cnt").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(v).isNull(), F.col("cnt"))), F.lit(0)).alias("nulls"),
        F.count(v).alias("values"),
        all_texts("whole IS NOT NULL").alias("all_int"),
        all_texts("number IS NOT NULL").alias("all_num"),
        all_texts(f"{v} IN ({bools})").alias("all_bool"),
        all_texts(f"{v} <=> CAST(whole AS STRING)").alias("plain_int"),
        all_texts(f"{v} <=> {_number_key('number')}").alias("plain_num"),
    ).collect()
    types = {r["pos"]: _text_type(r["rows"], r["nulls"], r["values"], r["all_int"], r["all_num"], r["all_bool"]) for r in facts}
    plain = {"int64": "plain_int", "float64": "plain_num"}
    respelled = {r["pos"] for r in facts if (t := types[r["pos"]]) == "bool" or t in plain and not r[plain[t]]}
    return types, respelled, {r["pos"]: (r["rows"], r["nulls"], r["values"]) for r in facts}


def _respelled_values(texts: DataFrame, types: dict[int, str], respelled: set[int]) -> DataFrame:
    """Distinct typed values (pos, key, cnt, first) of the ``respelled`` columns: texts of one number or truth value become one."""
    def of(dtype: str) -> list[int]:
        return [p for p in respelled if types[p] == dtype]

    number = "try_cast(value AS DOUBLE)"  # every value of such a column was found to be a plain number
    key = (F.when(F.col("pos").isin(of("int64")), F.expr("CAST(try_cast(value AS BIGINT) AS STRING)"))
           .when(F.col("pos").isin(of("float64")), F.expr(_number_key(number)))
           .otherwise(F.expr(f"CASE WHEN value IN ({S.in_list(TRUE_TEXT)}) THEN 'True' WHEN value IS NOT NULL THEN 'False' END")))
    return (texts.where(F.col("pos").isin(sorted(respelled))).select("pos", key.alias("key"), "cnt", "first")
            .groupBy("pos", "key").agg(F.sum("cnt").alias("cnt"), F.min("first").alias("first")))


def profile_text_tables(inputs: list[ProfileInput], profiled_at: dt.datetime) -> DataFrame:
    """Profile landed tables read as text (missing tokens already null).

    Types are inferred per column: int64 when every cell is a non-null
    integer, float64 when every non-null cell is numeric or all are null, bool
    when all are true/false text, else str.  Distinct values and samples are
    taken on the typed value, so ``1`` and ``1.0`` are one number.  The files
    are parsed once, into the distinct texts of every column; types and counts
    come from one pass over those, samples from another.
    """
    long, columns = _cells(inputs, lambda df, names, start: [F.col(f"`{n}`") for n in names])
    texts = stored(long.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("cnt"), F.min("first").alias("first")),
                   "column-texts")
    types, respelled, counts = infer_text_types(texts)
    spark = inputs[0].frame.sparkSession
    typed = texts.select("pos", F.col("value").alias("key"), "first")
    stats = spark.createDataFrame([(p, *n) for p, n in sorted(counts.items()) if p not in respelled],
                                  "pos int, row_count bigint, null_count bigint, distinct_count bigint")
    if respelled:
        merged = stored(_respelled_values(texts, types, respelled), "column-values")
        typed = typed.where(~F.col("pos").isin(sorted(respelled))).unionByName(merged.drop("cnt"))
        stats = stats.unionByName(_counts(merged))
    floats = [p for p, t in types.items() if t == "float64"]
    sample = F.when(F.col("pos").isin(floats), double_text(F.col("key").cast("double"))).otherwise(F.col("key"))
    dtypes = spark.createDataFrame(sorted(types.items()), "pos int, column_dtype string")
    return _finish(typed, sample, stats, dtypes, columns, profiled_at)


def profile_text_table(df: DataFrame, file_name: str, order: list[str], profiled_at: dt.datetime,
                       single_file: bool = True) -> DataFrame:
    """:func:`profile_text_tables` for one table."""
    return profile_text_tables([ProfileInput(file_name, df, tuple(order), single_file)], profiled_at)


def _typed_dtype(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "int64"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "float64"
    if isinstance(dtype, T.BooleanType):
        return "bool"
    if isinstance(dtype, T.TimestampNTZType):
        return "datetime64[ns]"
    return "str"


def _typed_keys(df: DataFrame, names: list[str]) -> list[Column]:
    keys = []
    for n in names:
        c = F.col(f"`{n}`")
        base = _typed_dtype(df.schema[n].dataType)
        if base == "float64":
            d = c.cast("double")
            keys.append(F.when(~F.isnan(d), _canonical_double(d)))
        elif base == "bool":
            keys.append(F.when(c, F.lit("True")).when(~c, F.lit("False")))
        else:
            keys.append(c.cast("string"))
    return keys


def profile_stored_tables(inputs: list[ProfileInput], profiled_at: dt.datetime) -> DataFrame:
    """Profile tables with their own column types (no inference, no missing tokens).

    Only SQL null, and NaN in doubles, is null.  A bigint column that holds a
    null is reported as float64, and its samples print as floats.
    """
    long, columns = _cells(inputs, lambda df, names, start: _typed_keys(df, names))
    grouped = long.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("cnt"), F.min("first").alias("first"))
    has_null = grouped.groupBy("pos").agg(F.max(F.col("value").isNull()).alias("has_null"))
    spark = inputs[0].frame.sparkSession
    bases, pos = [], 0
    for inp in inputs:
        for n in inp.columns:
            bases.append((pos, _typed_dtype(inp.frame.schema[n].dataType)))
            pos += 1
    base = spark.createDataFrame(bases, "pos int, base string")
    dtypes = (base.join(has_null, "pos", "left")
              .select("pos", F.when((F.col("base") == "int64") & F.coalesce(F.col("has_null"), F.lit(False)),
                                    F.lit("float64")).otherwise(F.col("base")).alias("column_dtype")))
    t = F.col("column_dtype")
    typed = (grouped.withColumnRenamed("value", "key")
             .join(F.broadcast(dtypes), "pos")
             .withColumn("sample", F.when(t == "float64", double_text(F.col("key").cast("double")))
                         .otherwise(F.col("key"))))
    return _finish(typed, F.col("sample"), _counts(typed), dtypes, columns, profiled_at)
