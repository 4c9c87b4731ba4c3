"""Structured Streaming jobs over order files as they land.

All three jobs read a folder as a file stream with an explicit schema, keep
their progress (and any state) in a checkpoint folder, and write through
``foreachBatch`` in a way that makes a replayed micro-batch harmless:

* daily distinct orders: the state keeps every order with the purchase days
  that its rows named, and each batch writes the pairs that are new to its own
  folder.  An order counts on the earliest of its days.  The pairs seen are
  kept for good, spread by key and on disk, as an order may be sent again
  however late.
* quality counts: one global streaming aggregate of rule counts; each batch
  replaces the result rows.
* file intake: each batch is cleaned and written to its own ``batch_id=N``
  folder with overwrite, so a batch replayed after a crash rewrites the same
  folder instead of adding rows.

``trigger(availableNow=True)`` processes what has landed and stops; running
the job again resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import contracts as C
from landfall.functions.keys import key_text, with_timestamps
from landfall.functions.metrics import pct, status_of
from landfall.functions.parse import parse_timestamp
from landfall.operators import clean as clean_ops
from landfall.sources.csv import READ_OPTIONS, with_csv_nulls

ORDERS = C.MARKETPLACE.table("shop_orders")
ORDERS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDERS.columns])

# Keeps streaming state on the executors' disks instead of in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


# --- daily distinct orders ------------------------------------------------------------

def order_days(orders: DataFrame) -> DataFrame:
    """``order_id`` and ``purchase_date`` of the order rows that have both."""
    ids = orders.select(key_text("order_id").alias("order_id"), "order_purchase_timestamp")
    o = with_timestamps(ids, {"purchase_ts": "order_purchase_timestamp"}, keep=["order_id"])
    return o.select("order_id", F.to_date("purchase_ts").alias("purchase_date")).where(
        "order_id IS NOT NULL AND purchase_date IS NOT NULL")


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders per purchase day, each on the earliest day that its rows name."""
    return _on_earliest_day(order_days(orders))


def _on_earliest_day(days: DataFrame) -> DataFrame:
    return (days.groupBy("order_id").agg(F.min("purchase_date").alias("purchase_date"))
            .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("order_count")))


def run_daily_orders(spark: SparkSession, source: str, checkpoint: str, output: str,
                     batch_bytes: int = 1 << 30) -> None:
    """Process every order file landed in ``source`` (parquet) and stop.

    A batch takes files of up to ``batch_bytes``, as each one opens and stores the
    whole state, however little it reads.
    """
    stream = (spark.readStream.schema(ORDERS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
              .parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    with _state_on_disk(spark):
        new = order_days(stream).dropDuplicates(["order_id", "purchase_date"])
        _run(new.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def daily_orders_result(spark: SparkSession, output: str) -> DataFrame:
    """purchase_date and order_count after all batches so far."""
    days = spark.read.schema("order_id string, purchase_date date, batch_id bigint").parquet(output)
    return _on_earliest_day(days).orderBy("purchase_date")


# --- streaming quality counts ------------------------------------------------------------

_ORDER_RULES = [r for r in C.MARKETPLACE.rules_for("shop_orders")]


def quality_counts_stream(stream: DataFrame) -> DataFrame:
    """Running counts for the orders table's value rules (only SQL null is null)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, r in enumerate(_ORDER_RULES):
        c = F.col(r.column)
        if r.kind == C.NOT_NULL:
            aggs += [F.count_if(c.isNull()).alias(f"f{i}"), F.count(F.lit(1)).alias(f"t{i}")]
        elif r.kind == C.PARSEABLE_TIMESTAMP:
            aggs += [F.count_if(c.isNotNull() & parse_timestamp(r.column).isNull()).alias(f"f{i}"),
                     F.count(c).alias(f"t{i}")]
        elif r.kind == C.ACCEPTED_VALUES:
            aggs += [F.count_if(c.isNotNull() & ~c.isin(*r.allowed)).alias(f"f{i}"), F.count(c).alias(f"t{i}")]
    return stream.agg(*aggs)


def _quality_rows(counts: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.column).alias("column_name"),
                     F.lit(r.kind).alias("rule_type"), F.lit(r.severity).alias("severity"),
                     F.col(f"f{i}").cast("bigint").alias("failed_count"),
                     F.col(f"t{i}").cast("bigint").alias("total_count"))
            for i, r in enumerate(_ORDER_RULES)]
    out = counts.select(F.inline(F.array(*rows)))
    return out.select("rule_id", "column_name", "rule_type", "severity", "failed_count", "total_count",
                      pct("failed_count", "total_count").alias("failure_percentage"),
                      status_of("failed_count").alias("status"))


def run_quality_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                       files_per_batch: int = 1) -> None:
    stream = (spark.readStream.schema(ORDERS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        _quality_rows(batch).write.mode("overwrite").parquet(output)

    _run(quality_counts_stream(stream).writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def quality_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).orderBy("rule_id")


# --- exactly-once file intake -------------------------------------------------------------

def run_file_intake(spark: SparkSession, watched: str, checkpoint: str, table: str,
                    ingested_at: dt.datetime, run_date: dt.date, files_per_batch: int = 1) -> None:
    """Clean each newly landed CSV order file once into ``table/batch_id=N``."""
    stream = (spark.readStream.schema(ORDERS_SCHEMA).options(**READ_OPTIONS).option("multiLine", "true")
              .option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.csv")
              .csv(watched))
    named = with_csv_nulls(stream).withColumn("__source", F.col("_metadata.file_name"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Lineage names the arriving file; the folder records which batch wrote it.
        rows = (clean_ops.clean_table(batch, ORDERS, run_date, ingested_at)
                .withColumn("source_file_name", F.col("__source")).drop("__source"))
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    _run(named.writeStream.foreachBatch(write), checkpoint)


def intake_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
