"""One-pass estimates for very large inputs: distinct counts, quantiles,
frequent values and sampled null rates.

Every estimate is a mergeable sketch or an aggregate that Spark combines
partially on the map side, so each table is read once and the shuffle carries
one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import col_of

# HyperLogLog++ relative standard deviation (about 1%: the 5% bound is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_VALUES = 10


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _value(df: DataFrame, name: str):
    c = col_of(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def approx_distinct_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-null values of every column (NaN counts as null).

    Cells are unpivoted to (column, value text) so that one HyperLogLog++
    aggregate, grouped by column, serves all columns: each task ships one
    sketch per column.
    """
    parts = []
    for t, df in tables.items():
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), _value(df, c).cast("string").alias("v"))
            for c in df.columns])
        # Every row gives one cell per column, so a column's cell count is the
        # table's exact row count: one pass yields both.
        sketches = (df.select(F.inline(cells)).groupBy("column_name")
                    .agg(F.approx_count_distinct("v", DISTINCT_RSD).alias("approx_distinct"),
                         F.count(F.lit(1)).alias("exact_rows")))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(F.broadcast(names).join(sketches, "column_name", "left").select(
            F.lit(t).alias("table_name"), "column_name",
            F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
            F.coalesce(F.col("exact_rows"), F.lit(0)).cast("bigint").alias("exact_rows")))
    return _union(parts)


MARKETPLACE_MEASURES = (
    ("order_lines", ("price", "freight_value")),
    ("order_payments", ("payment_value", "payment_installments")),
    ("order_reviews", ("review_score",)),
    ("products", ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                  "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
    ("geo_points", ("geolocation_lat", "geolocation_lng")),
)

QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_numeric_quantiles(tables: dict[str, DataFrame], measures=MARKETPLACE_MEASURES) -> DataFrame:
    parts = []
    for t, cols in measures:
        df = tables[t]
        aggs, rows = [], []
        for i, c in enumerate(cols):
            v = _value(df, c).cast("double")
            aggs += [F.count(v).alias(f"n{i}"),
                     F.percentile_approx(v, list(QUANTILES), QUANTILE_ACCURACY).alias(f"q{i}")]
            q = F.col(f"q{i}")
            rows.append(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.col(f"n{i}").alias("n"),
                                 q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), q[3].alias("p99")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return _union(parts)


MARKETPLACE_HOT_KEYS = (
    ("geo_points", "geolocation_zip_code_prefix"),
    ("order_lines", "seller_id"),
    ("order_lines", "product_id"),
)


def approx_top_values(tables: dict[str, DataFrame], columns=MARKETPLACE_HOT_KEYS, k: int = TOP_VALUES) -> DataFrame:
    """The k most frequent raw values per column.

    Counts are exact: a grouped count combines partially per task (a hot value
    is one row per task), and the top k is taken with a bounded ordered limit.
    """
    parts = []
    for t, c in columns:
        counts = (tables[t].where(col_of(c).isNotNull())
                  .groupBy(col_of(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("approx_count")))
        top = counts.orderBy(F.desc("approx_count"), "value").limit(k)
        parts.append(top.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                "value", "approx_count"))
    out = _union(parts)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("approx_count"), "value")
    return out.select("table_name", "column_name", F.row_number().over(w).cast("int").alias("rank"),
                      "value", "approx_count").orderBy("table_name", "column_name", "rank")


def sampled_null_profile(tables: dict[str, DataFrame], fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Null percentages estimated from a Bernoulli sample (same seed, same rows)."""
    parts = []
    for t, df in tables.items():
        s = df.sample(withReplacement=False, fraction=fraction, seed=seed)
        aggs, rows = [F.count(F.lit(1)).alias("n")], []
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(_value(df, c).isNull()).alias(f"z{i}"))
            rows.append(F.struct(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("n").alias("sample_rows"), F.col(f"z{i}").alias("sample_nulls"),
                F.coalesce(F.try_divide(F.col(f"z{i}") * F.lit(100.0), F.col("n").cast("double")),
                           F.lit(0.0)).alias("est_null_percentage")))
        parts.append(s.agg(*aggs).select(F.inline(F.array(*rows))))
    return _union(parts)
