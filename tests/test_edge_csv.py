"""Six made-up records on seven lines: quoted line breaks, doubled quotes,
blank and padded text, missing tokens, bad numbers and impossible dates."""

import datetime as dt
import os

from landfall import contracts as C
from landfall.operators import clean as clean_ops
from landfall.operators import profile as profile_ops
from landfall.operators import quality as quality_ops
from landfall.sources.csv import FILE_COL, ORD_COL, read_header, read_landed_csv, with_csv_nulls, with_file_order

EDGE = (
    "id,zip,status,amount,ts,note\n"
    "a1,01037,delivered,10.50,2017-10-02 10:56:33,\"two\nlines\"\n"
    ",09790,Delivered,-1,2018-02-30 00:00:00,\"say \"\"hi\"\", ok\"\n"
    "\"  \",01037,\" shipped\",abc,,\"  padded \"\n"
    "a4,14409,,,not-a-date,NA\n"
    "a5,01151,canceled,0,2017-10-15 00:00:00,\"\"\n"
    "a5,08775,delivered,1e3,2018-01-18 21:46:59,são paulo\n"
)

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

EDGE_TABLE = C.TableContract("edge", ("id", "zip", "status", "amount", "ts", "note"),
                             timestamps=("ts",), decimals=("amount",))


def _edge(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EDGE)
    header = read_header(spark, path)
    return with_csv_nulls(read_landed_csv(spark, path, columns=header))


def test_records_not_lines(spark, scratch):
    df = _edge(spark, scratch)
    assert df.count() == 6
    notes = [r["note"] for r in df.collect()]
    assert "two\nlines" in notes and 'say "hi", ok' in notes and "  padded " in notes


def test_profile_nulls_and_distinct(spark, scratch):
    df = with_file_order(_edge(spark, scratch))
    rows = {r["column_name"]: r for r in profile_ops.profile_text_table(df, "edge.csv", [FILE_COL, ORD_COL], TS).collect()}
    expected = {"id": (1, 4), "zip": (0, 5), "status": (1, 4), "amount": (1, 5), "ts": (1, 5), "note": (2, 4)}
    for col, (nulls, distinct) in expected.items():
        assert (rows[col]["null_count"], rows[col]["distinct_count"]) == (nulls, distinct), col
    assert rows["zip"]["column_dtype"] == "int64"
    assert rows["zip"]["sample_values"] == '["1037", "9790", "14409", "1151", "8775"]'
    assert rows["amount"]["column_dtype"] == "str"
    assert rows["note"]["sample_values"].startswith('["two\\nlines", "say \\"hi\\", ok"')


def test_quality_counts(spark, scratch):
    df = _edge(spark, scratch)
    rules = (C.Rule("R1", "edge", "id", C.NOT_NULL), C.Rule("R2", "edge", "amount", C.NON_NEGATIVE),
             C.Rule("R3", "edge", "ts", C.PARSEABLE_TIMESTAMP),
             C.Rule("R4", "edge", "status", C.ACCEPTED_VALUES, allowed=("delivered", "shipped", "canceled")),
             C.Rule("R5", "edge", "missing", C.NOT_NULL))
    got = {r["rule_id"]: (r["failed_count"], r["total_count"])
           for r in quality_ops.value_rule_counts(df, "edge.csv", rules).collect()}
    assert got == {"R1": (1, 6), "R2": (2, 6), "R3": (2, 5), "R4": (2, 5), "R5": (1, 1)}


def test_cleaning_counts_and_blank_ids(spark, scratch):
    df = _edge(spark, scratch)
    frame, obs, n_ts, n_num = clean_ops.observed_clean(df, EDGE_TABLE, dt.date(2024, 1, 1), TS, "edge_clean")
    rows = frame.collect()
    m = obs.get
    assert (m["invalid_timestamp"], m["invalid_numeric"]) == (2, 1)
    assert (n_ts, n_num) == (1, 1)
    assert sum(r["id"] is None for r in rows) == 2
    assert frame.columns[-3:] == ["source_file_name", "ingested_at", "run_date"]
    assert len(rows) == 6


def test_a_line_break_in_any_table_starts_no_record(spark, scratch):
    """A made-up order file whose second record spans two lines, through all five jobs."""
    from landfall.plans import intake
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    orders = C.MARKETPLACE.table("shop_orders")
    with open(os.path.join(landing, "shop_orders.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(orders.columns) + "\n")
        f.write("a1,c1,delivered,2022-01-01 00:00:00,,,,2022-02-01 00:00:00\n")
        f.write('a2,"c2\nsecond line",shipped,2022-01-02 00:00:00,,,,2022-02-01 00:00:00\n')
    contract = C.Contract((orders,), C.MARKETPLACE.rules_for("shop_orders"))
    store, reports, day = f"{scratch}/store", f"{scratch}/reports", dt.date(2024, 1, 1)
    assert [r.row_count for r in intake.inventory_job(spark, landing, reports, day, TS, contract).collect()] == [2]
    profile = {r.column_name: r for r in intake.profile_job(spark, landing, reports, day, TS, contract).collect()}
    assert profile["customer_id"].row_count == 2 and "second line" in profile["customer_id"].sample_values
    quality = {r.rule_id: (r.failed_count, r.total_count) for r in intake.quality_job(spark, landing, reports, day, TS, contract).collect()}
    assert quality["DQ_NOT_NULL_001"] == (0, 2)
    assert [r.row_count for r in intake.cleaning_job(spark, landing, store, reports, day, TS, contract).collect()] == [2]
    assert {r.customer_id for r in intake.snapshot(spark, store, orders, day).collect()} == {"c1", "c2\nsecond line"}
    checks = intake.validation_job(spark, landing, store, reports, day, TS, contract).collect()
    assert {r.status for r in checks} == {"PASS"} and {r.raw_row_count for r in checks[2:]} == {2}
