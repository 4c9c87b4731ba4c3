"""Run reference SQL in DuckDB over the stored tables and compare with a Spark result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("category_names", "merchants", "products", "buyers", "shop_orders", "order_lines",
          "order_payments", "order_reviews", "geo_points")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder, sql):
    names, expected = duck_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = canon([tuple(r) for r in spark_df.collect()])
    want = canon(expected)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
