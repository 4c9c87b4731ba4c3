"""Each kind of tampering with a stored snapshot trips its validation check."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall.plans import intake
from landfall.sources.sinks import run_path

from helpers import stage_tables

RUN_DATE = dt.date(2024, 3, 2)
RUN_TS = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
NAMES = ("category_names", "merchants", "shop_orders")
SMALL = C.Contract(tuple(C.MARKETPLACE.table(n) for n in NAMES), C.MARKETPLACE.rules)


@pytest.fixture()
def cleaned(spark, sf0001, scratch):
    landing = stage_tables(spark, sf0001, os.path.join(scratch, "landing"), NAMES)
    store = os.path.join(scratch, "store")
    intake.cleaning_job(spark, landing, store, os.path.join(scratch, "reports"), RUN_DATE, RUN_TS, SMALL).collect()
    return landing, store


def _validation_rows(spark, landing, store, table):
    rows = intake.validation_frames(spark, landing, store, RUN_DATE, RUN_TS, SMALL).collect()
    return {r["check_type"]: r for r in rows if r["source_file"] == f"{table}.csv"}


def _rewrite(spark, store, table, change):
    path = run_path(store, f"{table}_clean", RUN_DATE)
    df = spark.read.parquet(path)
    # Read fully before overwriting the files it comes from.
    changed = change(df).cache()
    changed.count()
    changed.write.mode("overwrite").parquet(path)


def test_clean_run_passes(spark, cleaned):
    landing, store = cleaned
    checks = _validation_rows(spark, landing, store, "shop_orders")
    assert len(checks) == 8 and all(r["status"] == "PASS" for r in checks.values())


def test_missing_snapshot(spark, cleaned):
    landing, store = cleaned
    shutil.rmtree(run_path(store, "merchants_clean", RUN_DATE))
    checks = _validation_rows(spark, landing, store, "merchants")
    assert set(checks) == {"raw_file_exists", "cleaned_file_exists"}
    assert checks["cleaned_file_exists"]["status"] == "FAIL"


def test_unreadable_snapshot(spark, cleaned):
    landing, store = cleaned
    path = run_path(store, "merchants_clean", RUN_DATE)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            open(os.path.join(path, f), "w").close()
    checks = _validation_rows(spark, landing, store, "merchants")
    assert len(checks) == 3
    assert checks["cleaned_file_readable"]["status"] == "FAIL"


def test_lost_rows_and_bad_lineage(spark, cleaned):
    landing, store = cleaned
    w = F.row_number().over(Window.orderBy("order_id"))

    def tamper(df):
        numbered = df.withColumn("__n", w)
        return (numbered.where(F.col("__n") > 10)
                .withColumn("run_date", F.when(F.col("__n") == 11, F.lit(None).cast("date"))
                            .when(F.col("__n") == 12, F.lit(dt.date(2020, 1, 1))).otherwise(F.col("run_date")))
                .drop("__n"))

    _rewrite(spark, store, "shop_orders", tamper)
    checks = _validation_rows(spark, landing, store, "shop_orders")
    assert checks["row_count_matches"]["status"] == "FAIL"
    assert checks["row_count_matches"]["raw_row_count"] - checks["row_count_matches"]["cleaned_row_count"] == 10
    assert checks["run_date_values_match"]["failed_count"] == 2
    assert checks["source_file_name_values_match"]["status"] == "PASS"


def test_dropped_lineage_columns(spark, cleaned):
    landing, store = cleaned
    _rewrite(spark, store, "category_names", lambda df: df.drop("run_date", "ingested_at"))
    checks = _validation_rows(spark, landing, store, "category_names")
    assert (checks["metadata_columns_exist"]["failed_count"], checks["metadata_columns_exist"]["total_count"]) == (2, 3)
    assert (checks["run_date_values_match"]["failed_count"], checks["run_date_values_match"]["total_count"]) == (1, 1)
