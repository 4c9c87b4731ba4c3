"""Streaming jobs and batch merges on small inputs built here (made-up orders)."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall.operators import upsert
from landfall.sources.tables import read_table, with_stored_order
from landfall.streaming import orders as streams

ORDERS = C.MARKETPLACE.table("shop_orders")
COLS = list(ORDERS.columns)


def _orders(rows):
    """Made-up order rows: (order_id, status, purchase time)."""
    data = [{c: None for c in COLS} | {"order_id": oid, "customer_id": "c" + str(i), "order_status": st,
                                       "order_purchase_timestamp": ts, "order_estimated_delivery_date": "2022-02-01"}
            for i, (oid, st, ts) in enumerate(rows)]
    return pd.DataFrame(data, columns=COLS)


BATCHES = [
    [("a1", "delivered", "2022-01-01 10:00:00"), ("a2", "canceled", "2022-01-02 11:00:00"),
     ("a1", "delivered", "2022-01-01 10:00:00")],
    [("a3", "delivered", "2022-01-20 09:00:00"), (" ", "delivered", "2022-01-20 09:00:00"),
     ("a4", "shipped", "not-a-date")],
    # late rows, 25 days behind the newest time, and a repeat across batches
    [("a5", "DELIVERED", "2021-12-27 08:00:00"), ("a2", "canceled", "2022-01-02 11:00:00"),
     (None, "created", "2022-01-21 00:00:00")],
]


def _frame(spark, rows):
    return spark.createDataFrame(_orders(rows).astype(object).where(pd.notna, None), streams.ORDERS_SCHEMA)


def _land(spark, folder, i, rows):
    _frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i}")


def test_daily_orders_stream_restarts_without_double_counting(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    _land(spark, src, 0, BATCHES[0])
    _land(spark, src, 1, BATCHES[1])
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    _land(spark, src, 2, BATCHES[2])
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    got = {r["purchase_date"]: r["order_count"] for r in streams.daily_orders_result(spark, out).collect()}
    assert got == {dt.date(2022, 1, 1): 1, dt.date(2022, 1, 2): 1, dt.date(2022, 1, 20): 1,
                   dt.date(2021, 12, 27): 1}


def test_daily_orders_count_each_id_once_however_late_it_comes(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    _land(spark, src, 0, [("a1", "created", "2022-01-01 10:00:00"), ("a2", "created", "2099-01-01 10:00:00")])
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    _land(spark, src, 1, [("a1", "created", "2022-06-01 10:00:00"), ("a3", "created", "2020-01-01 10:00:00")])
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    assert sum(r["order_count"] for r in streams.daily_orders_result(spark, out).collect()) == 3


def test_an_earlier_day_that_arrives_late_moves_the_order(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    for i, day in enumerate(("03", "01", "02")):
        _land(spark, src, i, [("a1", "created", f"2022-01-{day} 10:00:00"), (f"b{i}", "created", "2022-01-03 10:00:00")])
        streams.run_daily_orders(spark, src + "/*", ckpt, out)
    got = {r["purchase_date"].day: r["order_count"] for r in streams.daily_orders_result(spark, out).collect()}
    assert got == {1: 1, 3: 3}


def test_small_files_share_a_batch(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    for i in range(4):
        _land(spark, src, i, [(f"a{i}", "created", "2022-01-03 10:00:00"), ("b", "created", f"2022-01-0{i + 1} 10:00:00")])
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    assert len([name for name in os.listdir(out) if name.startswith("batch_id=")]) == 1
    assert {r["purchase_date"].day: r["order_count"] for r in streams.daily_orders_result(spark, out).collect()} == {1: 1, 3: 4}


def test_stream_equals_batch_on_every_day(spark, odd, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    before = spark.conf.get(streams.STATE_STORE, None)
    orders = read_table(spark, odd, "shop_orders")
    for i, part in enumerate(orders.randomSplit([1.0] * 3, seed=4)):  # rows of one order land in different files
        part.coalesce(1).write.parquet(f"{src}/part_{i}")
    streams.run_daily_orders(spark, src + "/*", ckpt, out)
    assert spark.conf.get(streams.STATE_STORE, None) == before
    assert set(map(tuple, streams.daily_orders_result(spark, out).collect())) == set(map(tuple, streams.daily_orders(orders).collect()))


def test_quality_counts_stream(spark, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    for i, rows in enumerate(BATCHES):
        _land(spark, src, i, rows)
        streams.run_quality_counts(spark, src + "/*", ckpt, out)
    got = {r["rule_id"]: (r["failed_count"], r["total_count"]) for r in streams.quality_counts_result(spark, out).collect()}
    assert got["DQ_NOT_NULL_001"] == (1, 9)
    assert got["DQ_TS_001"] == (1, 9)
    assert got["DQ_ACCEPTED_VALUES_001"] == (1, 9)
    assert got["DQ_TS_002"] == (0, 0)


def test_file_intake_processes_each_file_once(spark, scratch):
    watched, ckpt, table = (os.path.join(scratch, x) for x in ("watched", "ckpt", "table"))
    os.makedirs(watched)
    for i, rows in enumerate(BATCHES):
        _orders(rows).to_csv(os.path.join(watched, f"orders_{i + 1}.csv"), index=False)
        streams.run_file_intake(spark, watched, ckpt, table, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                                dt.date(2024, 1, 1))
    streams.run_file_intake(spark, watched, ckpt, table, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                            dt.date(2024, 1, 1))
    per_file = {r["source_file_name"]: (r["n"], r["b"]) for r in streams.intake_table(spark, table)
                .groupBy("source_file_name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("batch_id").alias("b"))
                .collect()}
    assert per_file == {"orders_1.csv": (3, 1), "orders_2.csv": (3, 1), "orders_3.csv": (3, 1)}


def test_upsert_last_write_wins_and_reapply_is_harmless(spark, scratch):
    table = os.path.join(scratch, "current")
    batches = [[("a1", "created", "2022-01-01 10:00:00"), ("a2", "created", "2022-01-02 10:00:00")],
               [("a1", "shipped", "2022-01-01 10:00:00"), ("a1", "delivered", "2022-01-01 10:00:00"),
                (" a3 ", "created", "2022-01-03 10:00:00"), ("  ", "created", "2022-01-03 10:00:00")]]
    paths = []
    for i, rows in enumerate(batches, start=1):
        p = os.path.join(scratch, f"batch_{i}")
        _frame(spark, rows).coalesce(1).write.parquet(p)
        paths.append(p)
        upsert.upsert_batch(spark, table, with_stored_order(spark.read.parquet(p)), i, ORDERS)
    first = {r["order_id"]: (r["order_status"], r["batch_no"]) for r in upsert.current_state(spark, table).collect()}
    assert first == {"a1": ("delivered", 2), "a2": ("created", 1), "a3": ("created", 2)}
    upsert.upsert_batch(spark, table, with_stored_order(spark.read.parquet(paths[1])), 2, ORDERS)
    again = {r["order_id"]: (r["order_status"], r["batch_no"]) for r in upsert.current_state(spark, table).collect()}
    assert again == first


def test_upsert_survives_a_batch_cut_short_and_compaction(spark, scratch):
    table = os.path.join(scratch, "current")

    def batch(no, rows):
        path = os.path.join(scratch, f"in_{no}_{len(rows)}")
        _frame(spark, rows).write.mode("overwrite").parquet(path)
        return with_stored_order(spark.read.parquet(path))

    def state():
        return {r["order_id"]: r["order_status"] for r in upsert.current_state(spark, table).collect()}

    upsert.upsert_batch(spark, table, batch(1, [("a1", "created", None), ("a2", "created", None)]), 1, ORDERS)
    written = upsert.upsert_batch(spark, table, batch(2, [("a1", "shipped", None)]), 2, ORDERS)
    os.remove(os.path.join(written, "_SUCCESS"))  # as if the job had stopped before its commit
    assert state() == {"a1": "created", "a2": "created"}
    upsert.upsert_batch(spark, table, batch(2, [("a1", "shipped", None)]), 2, ORDERS)
    files = sorted(os.listdir(written))
    upsert.upsert_batch(spark, table, batch(2, [("a1", "shipped", None)]), 2, ORDERS)
    assert sorted(os.listdir(written)) == files
    assert state() == {"a1": "shipped", "a2": "created"}
    upsert.compact(spark, table)
    upsert.upsert_batch(spark, table, batch(3, [("a3", "created", None)]), 3, ORDERS)
    assert state() == {"a1": "shipped", "a2": "created", "a3": "created"}
