"""Rules before and after cleaning, cell by cell."""

import datetime as dt
import os

from landfall import contracts as C
from landfall.operators import recheck
from landfall.operators.clean import clean_table
from landfall.plans import intake

from helpers import TABLES, stage_tables

DATE, NOW = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def landed(spark, sf0001, scratch):
    """The tables as CSV files, the orders with values that the test makes up."""
    folder = stage_tables(spark, sf0001, f"{scratch}/landing", [n for n in TABLES if n != "shop_orders"])
    rows = ["a,c1,delivered,2022-01-01 00:00:00,,,,2022-01-02 00:00:00",
            "  ,c1, delivered ,  2022-01-01 00:00:00 ,never,,,2022-01-02 00:00:00",
            "  ,c1, delivered ,  2022-01-01 00:00:00 ,never,,,2022-01-02 00:00:00",
            ",  ,lost,2022-01-01 00:00:00,2022-01-01 00:00:00,,,soon"]
    header = ",".join(C.MARKETPLACE.table("shop_orders").columns)
    with open(os.path.join(folder, "shop_orders.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join([header, *rows]) + "\n")
    return folder


def test_fixed_and_nulled_cells(spark, sf0001, scratch):
    landing, store = landed(spark, sf0001, scratch), f"{scratch}/store"
    intake.cleaning_job(spark, landing, store, f"{scratch}/reports", DATE, NOW).collect()
    report = {r["rule_id"]: r for r in intake.checks_on_cleaned(spark, landing, store, DATE).collect()}
    assert len(report) == 28
    counts = {k: tuple(report[k][c] for c in ("raw_failed_count", "failed_count", "total_count", "nulled_count", "fixed_count", "status"))
              for k in ("DQ_NOT_NULL_001", "DQ_NOT_NULL_002", "DQ_TS_001", "DQ_TS_002", "DQ_TS_005", "DQ_ACCEPTED_VALUES_001")}
    assert counts == {
        "DQ_NOT_NULL_001": (1, 3, 4, 2, 0, "FAIL"), "DQ_NOT_NULL_002": (0, 1, 4, 1, 0, "FAIL"),
        "DQ_TS_001": (2, 0, 4, 0, 2, "PASS"), "DQ_TS_002": (2, 0, 1, 2, 0, "PASS"),
        "DQ_TS_005": (1, 0, 3, 1, 0, "PASS"), "DQ_ACCEPTED_VALUES_001": (3, 1, 4, 0, 2, "FAIL")}
    raw = {r["rule_id"]: r["failed_count"] for r in intake.quality_frames(spark, landing, NOW).collect()}
    for rule, r in report.items():
        assert r["raw_failed_count"] == raw[rule]
        if r["rule_type"] == C.NOT_NULL:
            assert r["fixed_count"] == 0 and r["failed_count"] == r["raw_failed_count"] + r["nulled_count"]
        else:
            assert r["raw_failed_count"] == r["failed_count"] + r["nulled_count"] + r["fixed_count"]


def test_reads_what_is_stored(spark, sf0001, scratch):
    landing, store = landed(spark, sf0001, scratch), f"{scratch}/store"
    intake.cleaning_job(spark, landing, store, f"{scratch}/reports", DATE, NOW).collect()
    orders = C.MARKETPLACE.table("shop_orders")
    kept = spark.createDataFrame(intake.snapshot(spark, store, orders, DATE).where("order_id = 'a'").collect(), orders.cleaned_schema())
    intake.write_snapshot(kept, store, orders.output_name, DATE)
    report = {r["rule_id"]: r for r in intake.checks_on_cleaned(spark, landing, store, DATE).collect()}
    assert (report["DQ_NOT_NULL_001"]["failed_count"], report["DQ_NOT_NULL_001"]["total_count"]) == (0, 1)
    assert report["DQ_TS_001"]["fixed_count"] == 0 and report["DQ_TS_001"]["raw_failed_count"] == 2


def test_few_changed_rows_are_looked_up_without_a_shuffle(spark, scratch):
    """The payments are made up: of 500, two are blank, one is padded, and one of each kind comes twice."""
    table = C.MARKETPLACE.table("order_payments")
    values = {7: "  ", 8: "  ", 9: " 5.0"}
    rows = [(f"o{i}", "1", "voucher", "1", values.get(i, f"{i}.0")) for i in [*range(500), 7, 9, 10]] + [(None,) * 5]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in table.columns))
    intake.write_snapshot(clean_table(raw, table, DATE, NOW), f"{scratch}/store", table.output_name, DATE)
    report = recheck.checks_before_and_after(raw, intake.snapshot(spark, f"{scratch}/store", table, DATE), table,
                                             C.MARKETPLACE.rules_for("order_payments"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    counts = {r.column_name: (r.raw_failed_count, r.failed_count, r.total_count, r.nulled_count, r.fixed_count) for r in report.collect()}
    assert counts == {"order_id": (1, 1, 504, 0, 0), "payment_value": (5, 0, 504, 3, 2)}
    assert plan.count("Exchange hashpartitioning(content") == 1  # of the rows found by the lookup
