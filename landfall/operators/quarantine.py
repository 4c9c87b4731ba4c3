"""Set aside rows that lack a value which later models need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import col_of

# Columns without which a cleaned row is of no use to analytical models.
MARKETPLACE_REQUIRED = {
    "shop_orders": ("order_id", "customer_id"),
    "buyers": ("customer_id",),
    "order_lines": ("order_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_value"),
    "products": ("product_id",),
    "merchants": ("seller_id",),
}


def split_by_required(cleaned: DataFrame, required: tuple[str, ...], path: str) -> DataFrame:
    """Write the rows with all ``required`` values to ``path``/ready, the others to ``path``/held.

    Held rows also get ``missing_columns``, the names of what they lack.
    Returns one row, counted from what was written: row_count, ready_rows,
    held_rows and missing_values.
    """
    spark = cleaned.sparkSession
    missing = F.array_compact(F.array(*[F.when(col_of(c).isNull(), F.lit(c)) for c in required]))
    marked = cleaned.withColumn("missing_columns", missing)
    marked.where(F.size("missing_columns") == 0).drop("missing_columns").write.parquet(f"{path}/ready")
    marked.where(F.size("missing_columns") > 0).write.parquet(f"{path}/held")
    ready = spark.read.parquet(f"{path}/ready").agg(F.count(F.lit(1)).alias("ready_rows"))
    held = spark.read.parquet(f"{path}/held").agg(
        F.count(F.lit(1)).alias("held_rows"),
        F.coalesce(F.sum(F.size("missing_columns")), F.lit(0)).cast("bigint").alias("missing_values"))
    return ready.crossJoin(held).select(  # one row each
        (F.col("ready_rows") + F.col("held_rows")).alias("row_count"), "ready_rows", "held_rows", "missing_values")
