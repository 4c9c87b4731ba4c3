"""Report queries on small hand-made reports, with expected rows."""

import datetime as dt

import pytest

from landfall import schemas
from landfall.operators import approx, cities, geo

TS = dt.datetime(2024, 1, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def profile(spark):
    data = [("a.csv", "order_id", "str", 10, 0, 0.0, 10, 10, "[]"), ("a.csv", "Price", "float64", 10, 5, 50.0, 5, 4, "[1]"),
            ("a.csv", "shipping_note", "str", 10, 1, 10.0, 9, 31, "[x]"), ("b.csv", "state", "str", 4, 2, 50.0, 2, 2, "[y]"),
            ("c.csv", "zip_prefix", "str", 0, 0, 0.0, 0, 0, "[]")]
    return spark.createDataFrame([(*r, TS) for r in data], schemas.PROFILE)


def quality(spark, *checks):
    return spark.createDataFrame([(rule, file, "c", "not_null", severity, status, failed, 10, 0.0, "m", TS)
                                  for rule, file, severity, status, failed in checks], schemas.QUALITY)


def test_quantiles_city_variants_and_long_chains_of_spellings(spark):
    numbers = spark.range(1, 101).selectExpr("cast(id as double) AS v").unionByName(spark.sql("SELECT double('NaN') AS v"))
    assert rows(approx.approx_numeric_quantiles({"t": numbers}, (("t", ("v",)),))) == [("t", "v", 100, 25.0, 50.0, 75.0, 99.0)]
    points = spark.createDataFrame([("SP", "São Paulo"), ("sp", "sao paulo"), ("SP", "sao paulo"), ("SP", None)],
                                   "geolocation_state string, geolocation_city string")
    assert [r[2:] for r in rows(cities.city_name_variants(points))] == [(2, 3, "sao paulo")]
    chain = spark.createDataFrame([("SP", "x" * k) for k in range(1, 231)], "state string, city string")
    assert {r[3] for r in rows(cities.city_spelling_clusters(spark, [(chain, "city", "state")]))} == {230}


def test_distance_counts_every_line_of_a_hot_seller(spark):
    columns = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = spark.createDataFrame([(f"o{k}", f"c{k}", "delivered", "2022-01-01 00:00:00", None, None, f"2022-01-0{k + 2} 00:00:00", None)
                                    for k in range(3)], ", ".join(f"{c} string" for c in ("order_id", "customer_id", "order_status", *columns)))
    buyers = spark.createDataFrame([("c0", "1"), ("c1", "1"), ("c2", "2")], "customer_id string, customer_zip_code_prefix string")
    merchants = spark.createDataFrame([("s", "1")], "seller_id string, seller_zip_code_prefix string")
    lines = spark.createDataFrame([("o0", 1, "p", "s"), ("o0", 2, "p", "s"), ("o1", 1, "p", "s"), ("o2", 1, "p", "s")],
                                  "order_id string, order_item_id long, product_id string, seller_id string") \
        .selectExpr("*", "1D AS price", "1D AS freight_value")
    points = spark.createDataFrame([("1", 0.0, 0.0, "x"), ("2", 0.0, 3.0, "x")], "geolocation_zip_code_prefix string,"
                                   " geolocation_lat double, geolocation_lng double, geolocation_state string")
    found = rows(geo.seller_buyer_distance(lines, orders, buyers, merchants, points))
    assert [(r[0], r[1], round(r[2], 1), round(r[3], 3)) for r in found] == [("0-100", 3, 0.0, 1.333), ("100-500", 1, 333.6, 3.0)]


def test_rows_without_required_values_are_held(spark, scratch):
    from landfall.operators.quarantine import split_by_required
    table = spark.createDataFrame([("a", 1.0), (None, 2.0), (None, None), ("b", None)], "id string, price double")
    assert rows(split_by_required(table, ("id", "price"), scratch)) == [(4, 1, 3, 4)]
    held = {(r.id, r.price): r.missing_columns for r in spark.read.parquet(f"{scratch}/held").collect()}
    assert held == {(None, 2.0): ["id"], (None, None): ["id", "price"], ("b", None): ["price"]}
    assert rows(spark.read.parquet(f"{scratch}/ready")) == [("a", 1.0)]
