"""Weekly demand per product category, and its forecast for the weeks ahead.

Lines are counted per category and week first; all that follows works on one
row per category with its weeks as an array, which grows with the calendar and
not with sales.  Several simple forecasts compete: a category's own mean over
its last weeks, and its share of all lines times their mean over the last
weeks, each for several spans.  The one that would have been closest in the
last weeks before the forecast is used for all categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.keys import key_text, with_timestamps
from landfall.operators.orders import distinct_lines

SPANS = (4, 8, 13, 26, 52)  # weeks that a mean is taken over


def weekly_category_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``week`` (its Monday) and the number of ``lines`` sold; lines of undated orders are left out."""
    bought = with_timestamps(orders.select(key_text("order_id").alias("order_id"), "order_purchase_timestamp"),
                             {"purchase_ts": "order_purchase_timestamp"}, ["order_id"])
    weeks = (bought.where("order_id IS NOT NULL AND purchase_ts IS NOT NULL").groupBy("order_id")
             .agg(F.to_date(F.date_trunc("week", F.min("purchase_ts"))).alias("week")))
    per_product = (distinct_lines(lines).join(weeks, "order_id").groupBy("product_id", "week")  # a hot product is few rows now
                   .agg(F.count("*").alias("lines")))
    category = (products.select(key_text("product_id").alias("product_id"), key_text("product_category_name").alias("category"))
                .where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("category").alias("category")))
    return per_product.join(category, "product_id", "left").groupBy("category", "week").agg(F.sum("lines").alias("lines"))


def _sold(series: str, after: str, until: str) -> str:
    return f"aggregate(filter({series}, s -> s.week > {after} AND s.week <= {until}), 0D, (a, s) -> a + s.lines)"


def _forecasts(until: str) -> str:
    """All competing forecasts per week, from the weeks up to ``until`` alone."""
    def mean(series: str, span: int) -> str:
        return f"{_sold(series, f'{until} - {span}', until)} / greatest(1, least({span}, {until} - first_week + 1))"
    share = f"coalesce(try_divide({_sold('own', 'first_week - 1', until)}, {_sold('everything', 'first_week - 1', until)}), 0D)"
    return "array(" + ", ".join([mean("own", s) for s in SPANS] + [f"{share} * {mean('everything', s)}" for s in SPANS]) + ")"


def forecast_demand(weekly: DataFrame, weeks_ahead: int = 8) -> DataFrame:
    """Forecast the last ``weeks_ahead`` complete weeks of every category from the weeks before them.

    ``weekly`` is what :func:`weekly_category_lines` returns.  The latest week
    is taken as incomplete and left out.  Returns product_category_name (null
    for lines without one), week_start, actual_lines and forecast_lines, for
    every category that sold something before the forecast weeks.
    """
    number = F.expr("datediff(week, DATE'1970-01-05') div 7")
    rows = weekly.select("category", number.alias("week"), "lines")
    series = rows.groupBy("category").agg(F.collect_list(F.struct("week", "lines")).alias("own"))
    total = (rows.groupBy("week").agg(F.sum("lines").alias("lines"))
             .agg(F.collect_list(F.struct("week", "lines")).alias("everything"), F.min("week").alias("first_week"),
                  (F.max("week") - 1 - weeks_ahead).alias("known")))
    known = series.crossJoin(F.broadcast(total))  # one row
    trial = (known.withColumn("trial", F.col("known") - weeks_ahead)
             .select("own", "known", "trial", F.posexplode(F.expr(_forecasts("trial"))).alias("method", "forecast"))
             .withColumn("error", F.expr(f"aggregate(sequence(trial + 1, known), 0D, (a, w) -> a + abs(forecast - {_sold('own', 'w - 1', 'w')}))"))
             .groupBy("method").agg(F.sum("error").alias("error")))
    best = trial.agg(F.min_by("method", F.struct("error", "method")).alias("method"))
    return (known.where("exists(own, s -> s.week <= known)").crossJoin(F.broadcast(best))  # one row
            .select("category", "own", F.expr(f"{_forecasts('known')}[method]").alias("forecast_lines"),
                    F.explode(F.expr(f"sequence(known + 1, known + {weeks_ahead})")).alias("w"))
            .select(F.col("category").alias("product_category_name"), F.expr("date_add(DATE'1970-01-05', cast(7 * w AS int))").alias("week_start"),
                    F.expr(f"cast({_sold('own', 'w - 1', 'w')} AS bigint)").alias("actual_lines"), "forecast_lines"))
