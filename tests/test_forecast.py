"""The demand forecast: what it learns from, and how close it comes."""

import datetime as dt
import os

import pytest

from landfall.operators.forecast import forecast_demand
from landfall.plans import queries


def weekly(spark, rows):
    monday = dt.date(2024, 1, 1)
    return spark.createDataFrame([(c, monday + dt.timedelta(weeks=w), n) for c, w, n in rows], "category string, week date, lines long")


def test_held_out_weeks_are_not_learnt_from(spark):
    rows = [(c, w, 10 + w % 3 + 5 * (c is None)) for c in ("a", None) for w in range(40)] + [("new", 35, 4), ("gone", 3, 8)]
    found = forecast_demand(weekly(spark, rows)).collect()
    changed = forecast_demand(weekly(spark, [(c, w, 1000 * n if w > 30 else n) for c, w, n in rows])).collect()
    key = lambda r: (r["product_category_name"] or "", r["week_start"])
    assert [r["forecast_lines"] for r in sorted(found, key=key)] == [r["forecast_lines"] for r in sorted(changed, key=key)]
    assert sum(r["actual_lines"] for r in found) != sum(r["actual_lines"] for r in changed)
    # Week 39 is incomplete, so 31 to 38 are forecast; a category that starts there has nothing to learn from.
    assert {r["week_start"] for r in found} == {dt.date(2024, 1, 1) + dt.timedelta(weeks=w) for w in range(31, 39)}
    assert {r["product_category_name"] for r in found} == {"a", None, "gone"} and len(found) == 24
    assert all(r["actual_lines"] == 0 for r in found if r["product_category_name"] == "gone")


@pytest.mark.parametrize("weeks", [1, 2, 10, 12])
def test_short_histories(spark, weeks):
    found = forecast_demand(weekly(spark, [("a", w, 3) for w in range(weeks)])).collect()
    assert len(found) == (8 if weeks > 9 else 0)
    assert all(r["forecast_lines"] == 3 for r in found)


def test_empty(spark):
    assert forecast_demand(weekly(spark, [])).collect() == []


def test_closer_than_the_long_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = queries.category_demand_forecast(spark, folder).toPandas()
    assert (found["forecast_lines"] >= 0).all() and found["actual_lines"].sum() >= 1000
    lines = queries.forecast.weekly_category_lines(*queries._t(spark, folder, "order_lines", "shop_orders", "products")).toPandas()
    lines["category"], found["category"] = lines["category"].fillna("~"), found["product_category_name"].fillna("~")
    before = lines[lines["week"] < found["week_start"].min()]
    weeks = (found["week_start"].min() - before["week"].min()).days // 7
    mean = found["category"].map(before.groupby("category")["lines"].sum() / weeks)
    error = (found["forecast_lines"] - found["actual_lines"]).abs().sum()
    assert error <= 0.9 * (mean - found["actual_lines"]).abs().sum()
