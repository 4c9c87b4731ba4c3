"""How orders and buyers move on: lifecycle steps, returning buyers, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.keys import days_between, key_text, with_timestamps
from landfall.operators.orders import ORDER_TIMES

STEPS = (("purchased", "purchase_ts"), ("approved", "approved_ts"), ("shipped", "carrier_ts"),
         ("delivered", "delivered_ts"))


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """One row per order and lifecycle step it reached, with the time since the step before."""
    times = {new: ORDER_TIMES[new] for _, new in STEPS}
    rows = with_timestamps(orders.select(key_text("order_id").alias("order_id"), *times.values()), times, ["order_id"])
    # An order is one row after this, however often its rows repeat.
    reached = (rows.where("order_id IS NOT NULL").groupBy("order_id").agg(*[F.min(c).alias(c) for c in times])
               .select("order_id", F.inline(F.array(*[
                   F.struct(F.lit(n).alias("step_no"), F.lit(step).alias("step"), F.col(c).alias("reached_at"))
                   for n, (step, c) in enumerate(STEPS, start=1)])))
               .where("reached_at IS NOT NULL"))
    before = Window.partitionBy("order_id").orderBy("step_no")
    return reached.select(
        "order_id", "step_no", "step", "reached_at", F.lag("step").over(before).alias("previous_step"),
        days_between(F.lag("reached_at").over(before), F.col("reached_at")).alias("days_since_previous"))


def buyer_retention_cohorts(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """How many persons buy again in the months after their first purchase, per month of that purchase."""
    bought = with_timestamps(orders.select(key_text("customer_id").alias("customer_id"), "order_purchase_timestamp"),
                             {"purchase_ts": "order_purchase_timestamp"}, ["customer_id"])
    persons = buyers.select(key_text("customer_id").alias("customer_id"), F.col("customer_unique_id").alias("person"))
    months = (bought.where("purchase_ts IS NOT NULL").join(persons.where("customer_id IS NOT NULL"), "customer_id")
              .select("person", (F.year("purchase_ts") * 12 + F.month("purchase_ts")).alias("month")).distinct())
    first = Window.partitionBy("person")  # one row per person and month
    active = (months.withColumn("cohort", F.min("month").over(first))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_persons")))
    sizes = active.where("months_since = 0").select("cohort", F.col("active_persons").alias("cohort_size"))
    year, month = F.floor((F.col("cohort") - 1) / 12), (F.col("cohort") - 1) % 12 + 1
    return active.join(sizes, "cohort").select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"), "months_since", "cohort_size",
        "active_persons", (F.col("active_persons") / F.col("cohort_size")).alias("retention"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (lift).

    Pairs are formed inside one order, which holds a handful of products.
    """
    held = (lines.select(key_text("order_id").alias("order_id"), key_text("product_id").alias("product"))
            .where("order_id IS NOT NULL AND product IS NOT NULL").distinct())
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_list("product")).alias("products"))
    pairs = (baskets.where(F.size("products") > 1).select(F.posexplode("products").alias("i", "product_a"), "products")
             .select("product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    per_product = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    return (pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
            .join(per_product.toDF("product_b", "orders_b"), "product_b")
            .crossJoin(total)  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.col("total").cast("double")
                     / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))
