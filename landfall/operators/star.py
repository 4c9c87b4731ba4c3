"""A star schema of sales: one fact table of order lines and four dimensions, stored together.

Every key in the fact table occurs once in its dimension, so joins with the
dimensions neither lose nor repeat lines.  That is checked on the stored tables
before they are handed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall.functions.keys import join_on_hot_key, one_row_per_key

UNKNOWN = "unknown"

# The dimensions, their key columns, and the fact table's columns of the same names.
DIMENSIONS = {"persons": "person_id", "products": "product_id", "sellers": "seller_id", "dates": "purchase_date"}
FACTS = "sales"


def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """One row per known ``key`` (the smallest), and one for all unknown ones, whose other columns are null."""
    known = one_row_per_key(dimension.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN)), [key])
    row = dimension.sparkSession.range(1).select(*[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name)
                                                    for f in known.schema])
    return known.unionByName(row)


def person_dimension(buyers: DataFrame) -> DataFrame:
    """One row per person, with the smallest of the addresses that their buyer rows give."""
    return _with_unknown(buyers.select(F.col("customer_unique_id").alias("person_id"), "customer_zip_code_prefix", "customer_city",
                                       "customer_state"), "person_id")


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product, with its category's English name where there is one."""
    english = (categories.where("product_category_name IS NOT NULL").groupBy("product_category_name")
               .agg(F.min("product_category_name_english").alias("product_category_name_english")))
    columns = [c for c in products.columns if c not in C.LINEAGE_COLUMNS]
    return _with_unknown(products.select(*columns).join(english, "product_category_name", "left"), "product_id")


def seller_dimension(merchants: DataFrame) -> DataFrame:
    return _with_unknown(merchants.drop(*C.LINEAGE_COLUMNS), "seller_id")


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every day from the first purchase to the last."""
    days = facts.agg(F.min("purchase_date").alias("low"), F.max("purchase_date").alias("high")).where("low IS NOT NULL")
    day = F.col("purchase_date")
    return days.select(F.explode(F.sequence("low", "high")).alias("purchase_date")).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday"))


def _orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Purchase date and person of every order, however many rows it has."""
    persons = buyers.select("customer_id", F.col("customer_unique_id").alias("person")).where("customer_id IS NOT NULL AND person IS NOT NULL")
    return (orders.where("order_id IS NOT NULL").select("order_id", "customer_id", "order_purchase_timestamp")
            .join(persons, "customer_id", "left").groupBy("order_id")
            .agg(F.to_date(F.min("order_purchase_timestamp")).alias("purchase_date"), F.min("person").alias("person_id")))


def sales_facts(lines: DataFrame, orders: DataFrame, buyers: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per distinct order line, with the keys of its dimensions."""
    facts = lines.drop(*C.LINEAGE_COLUMNS).distinct().join(_orders(orders, buyers), "order_id", "left")
    for table, key in ((products, "product_id"), (merchants, "seller_id")):
        known = table.select(key).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
        facts = join_on_hot_key(facts, known, key, "order_id", "left").withColumn(key, _or_unknown(F.when(F.col("known"), F.col(key)))).drop("known")
    return facts.select("order_id", "order_item_id", "purchase_date", _or_unknown(F.col("person_id")).alias("person_id"), "product_id",
                        "seller_id", "price", "freight_value")


def _or_unknown(key: Column) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN))


def broken_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that don't occur exactly once in their dimension: ``dimension``, ``key`` (as text) and ``times``."""
    parts = []
    for name, key in DIMENSIONS.items():
        used = facts.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
        held = dimensions[name].groupBy(F.col(key).alias("key")).agg(F.count("*").alias("times"))
        parts.append(used.join(held, "key", "left").where("times IS NULL OR times <> 1")
                     .select(F.lit(name).alias("dimension"), F.col("key").cast("string"), F.coalesce("times", F.lit(0)).alias("times")))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def read_star(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    return spark.read.parquet(f"{path}/{FACTS}"), {n: spark.read.parquet(f"{path}/{n}") for n in DIMENSIONS}


def check_star(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table, after checking its keys; a ``ValueError`` names some that are broken."""
    facts, dimensions = read_star(spark, path)
    broken = broken_keys(facts, dimensions).limit(5).collect()
    if broken:
        raise ValueError("fact keys not exactly once in their dimension: "
                         + ", ".join(f"{r['dimension']} {r['key']} ({r['times']} times)" for r in broken))
    return facts


def write_star(cleaned: dict[str, DataFrame], path: str) -> DataFrame:
    """Store the star schema of cleaned marketplace tables under ``path`` and return its fact table.

    ``cleaned`` maps table names to snapshots as cleaning stores them.  A
    person, product or seller that a line lacks, or that isn't in its table,
    is 'unknown', which is a row of each of these dimensions.  Repeated rows of
    orders, buyers, products or sellers change nothing; equal lines count once.
    """
    spark = cleaned["order_lines"].sparkSession
    sales_facts(*[cleaned[n] for n in ("order_lines", "shop_orders", "buyers", "products", "merchants")]).write.parquet(f"{path}/{FACTS}")
    person_dimension(cleaned["buyers"]).write.parquet(f"{path}/persons")
    product_dimension(cleaned["products"], cleaned["category_names"]).write.parquet(f"{path}/products")
    seller_dimension(cleaned["merchants"]).write.parquet(f"{path}/sellers")
    date_dimension(spark.read.parquet(f"{path}/{FACTS}")).write.parquet(f"{path}/dates")
    return check_star(spark, path)
