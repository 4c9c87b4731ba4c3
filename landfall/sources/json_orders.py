"""A semi-structured order source: one JSON document per order, with its lines
and payments nested as arrays.

The source is read with an explicit schema (no inference pass) and flattened
back into the raw table shapes with ``explode``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

ITEM = T.StructType([
    T.StructField("order_item_id", L), T.StructField("product_id", S), T.StructField("seller_id", S),
    T.StructField("shipping_limit_date", S), T.StructField("price", D), T.StructField("freight_value", D),
])
PAYMENT = T.StructType([
    T.StructField("payment_sequential", L), T.StructField("payment_type", S),
    T.StructField("payment_installments", L), T.StructField("payment_value", D),
])
ORDER_FIELDS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
ORDER_DOCUMENT = T.StructType(
    [T.StructField(c, S) for c in ORDER_FIELDS]
    + [T.StructField("items", T.ArrayType(ITEM)), T.StructField("payments", T.ArrayType(PAYMENT))])


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines of order documents, with the documented schema."""
    return spark.read.schema(ORDER_DOCUMENT).option("mode", "PERMISSIVE").json(path)


def flatten_orders(docs: DataFrame) -> DataFrame:
    return docs.select(*ORDER_FIELDS)


def flatten_lines(docs: DataFrame) -> DataFrame:
    return docs.select("order_id", F.explode("items").alias("i")).select(
        "order_id", "i.order_item_id", "i.product_id", "i.seller_id", "i.shipping_limit_date", "i.price",
        "i.freight_value")


def flatten_payments(docs: DataFrame) -> DataFrame:
    return docs.select("order_id", F.explode("payments").alias("p")).select(
        "order_id", "p.payment_sequential", "p.payment_type", "p.payment_installments", "p.payment_value")



def land_documents(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Flatten the order documents in ``source`` into ``store`` as shop_orders, order_lines and order_payments.

    Returns the rows per table, read back from storage.
    """
    docs = read_order_documents(spark, source)
    counts = None
    for name, flatten in (("shop_orders", flatten_orders), ("order_lines", flatten_lines),
                          ("order_payments", flatten_payments)):
        path = f"{store.rstrip('/')}/{name}.parquet"
        flatten(docs).write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts
