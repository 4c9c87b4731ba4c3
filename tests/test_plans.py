"""Physical plans keep the shapes the jobs rely on at scale."""

import datetime as dt
import os

from landfall import contracts as C
from landfall.operators import clean as clean_ops
from landfall.operators import quality as quality_ops
from landfall.plans import intake

from helpers import stage_tables

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_scans_each_table_once(spark, sf0001):
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    counts = quality_ops.value_rule_counts(orders, "shop_orders.csv", C.MARKETPLACE.rules_for("shop_orders"))
    assert plan(counts).count("FileScan") == 1


def test_cleaning_has_no_shuffle(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "order_lines.parquet"))
    frame, _, _, _ = clean_ops.observed_clean(lines, C.MARKETPLACE.table("order_lines"), dt.date(2024, 1, 1), TS,
                                              "plan_check")
    text = plan(frame)
    assert "Exchange" not in text and "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_cleaning_parses_a_number_once_for_its_value_and_once_for_the_count(spark):
    points = spark.createDataFrame([("1", "2.5", "x", "a", "b")], "geolocation_zip_code_prefix string, geolocation_lat string,"
                                   " geolocation_lng string, geolocation_city string, geolocation_state string")
    frame, _, _, _ = clean_ops.observed_clean(points, C.MARKETPLACE.table("geo_points"), dt.date(2024, 1, 1), TS, "parse_once")
    assert frame._jdf.queryExecution().optimizedPlan().toString().count(" as double)") == 4


def test_profile_limits_top_values_per_task(spark, sf0001, scratch):
    landing = stage_tables(spark, sf0001, os.path.join(scratch, "landing"), ("merchants", "buyers"))
    text = intake.profile_frames(spark, landing, TS)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
