import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from landfall import contracts as C
from landfall import schemas
from landfall.plans import intake
from landfall.sources.sinks import read_report

from helpers import stage_tables

RUN_DATE = dt.date(2024, 3, 1)
RUN_TS = dt.datetime(2024, 3, 1, 6, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    folder = os.path.join(root, f"landfall-test-landing-{os.getpid()}-{id(tmp_path_factory)}")
    return stage_tables(spark, sf0001, folder)


@pytest.fixture(scope="module")
def run(spark, landed):
    base = landed + "-run"
    summary = intake.intake_run(spark, landed, base + "/store", base + "/reports", RUN_DATE, RUN_TS)
    return {"summary": {r["job"]: (r["report_rows"], r["failed_rows"]) for r in summary.collect()},
            "store": base + "/store", "reports": base + "/reports"}


def test_report_sizes(run):
    s = run["summary"]
    assert s["inventory"][0] == 9
    assert s["profile"][0] == 52
    assert s["quality"][0] == 89
    assert s["cleaning"][0] == 9
    assert s["validation"] == (72, 0)


def test_inventory_counts_records(spark, run, sf0001):
    inv = {r["file_name"]: r for r in read_report(spark, run["reports"], schemas.INVENTORY_REPORT, RUN_DATE,
                                                  schemas.INVENTORY).collect()}
    for name in C.MARKETPLACE.names:
        rows = pq.ParquetFile(os.path.join(sf0001, f"{name}.parquet")).metadata.num_rows
        assert inv[f"{name}.csv"]["row_count"] == rows
        assert inv[f"{name}.csv"]["columns"] == ", ".join(C.MARKETPLACE.table(name).columns)


def _brute_profile(path):
    """Null count, distinct count and first five distinct values of each text column."""
    df = pd.read_parquet(path)
    out = {}
    for col in df.columns:
        s = df[col]
        if s.dtype != object:
            continue
        nulls = s.isna() | s.isin(["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN",
                                   "-nan", "<NA>", "#N/A", "#NA"])
        vals = s[~nulls]
        out[col] = (int(nulls.sum()), vals.nunique(), list(dict.fromkeys(vals.tolist()))[:5])
    return out


def test_profile_matches_brute_force(spark, run, sf0001):
    prof = read_report(spark, run["reports"], schemas.PROFILE_REPORT, RUN_DATE, schemas.PROFILE).collect()
    by_key = {(r["file_name"], r["column_name"]): r for r in prof}
    for name in ("order_reviews", "buyers", "shop_orders"):
        for col, (nulls, distinct, first) in _brute_profile(os.path.join(sf0001, f"{name}.parquet")).items():
            r = by_key[(f"{name}.csv", col)]
            if r["column_dtype"] != "str":
                continue
            assert r["null_count"] == nulls, col
            assert r["distinct_count"] == distinct, col
            assert json.loads(r["sample_values"]) == first, col


def test_quality_matches_brute_force(spark, run, sf0001):
    q = {r["rule_id"]: r for r in read_report(spark, run["reports"], schemas.QUALITY_REPORT, RUN_DATE,
                                              schemas.QUALITY).collect()}
    orders = pd.read_parquet(os.path.join(sf0001, "shop_orders.parquet"))
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA"]
    ids = orders["order_id"]
    assert q["DQ_NOT_NULL_001"]["failed_count"] == int((ids.isna() | ids.isin(tokens)).sum())
    status = orders["order_status"]
    present = status[~(status.isna() | status.isin(tokens))]
    assert q["DQ_ACCEPTED_VALUES_001"]["total_count"] == len(present)
    assert q["DQ_ACCEPTED_VALUES_001"]["failed_count"] == int((~present.isin(C.ORDER_STATUSES)).sum())
    assert q["DQ_ACCEPTED_VALUES_001"]["severity"] == "warning"
    for r in q.values():
        assert r["status"] == ("PASS" if r["failed_count"] == 0 else "FAIL")
        assert r["failed_count"] <= r["total_count"]


def test_cleaning_keeps_rows_and_types(spark, run, sf0001):
    for t in C.MARKETPLACE.tables:
        snap = intake.snapshot(spark, run["store"], t, RUN_DATE)
        assert snap.schema == t.cleaned_schema()
        rows = pq.ParquetFile(os.path.join(sf0001, f"{t.name}.parquet")).metadata.num_rows
        assert snap.count() == rows


def test_profile_samples_survive_small_splits(spark, landed):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = {(r["file_name"], r["column_name"]): r["sample_values"]
                 for r in intake.profile_frames(spark, landed, RUN_TS).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = {(r["file_name"], r["column_name"]): r["sample_values"]
             for r in intake.profile_frames(spark, landed, RUN_TS).collect()}
    assert split == whole
