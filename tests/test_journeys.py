"""Lifecycle steps, returning buyers and joint purchases on small made-up orders."""

import datetime as dt

from landfall.operators import journeys


def test_order_steps_take_the_earliest_time_and_skip_missing_ones(spark):
    rows = [(" a ", "2022-01-01 00:00:00", None, "2022-01-03 12:00:00", "2022-01-02 12:00:00"),
            ("a", "2022-01-02 00:00:00", "not-a-date", None, None), (None, "2022-01-01 00:00:00", None, None, None),
            ("b", None, None, None, None)]
    orders = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp string, order_approved_at string,"
                                         " order_delivered_carrier_date string, order_delivered_customer_date string")
    found = [tuple(r) for r in journeys.order_status_transitions(orders).orderBy("order_id", "step_no").collect()]
    assert found == [("a", 1, "purchased", dt.datetime(2022, 1, 1), None, None),
                     ("a", 3, "shipped", dt.datetime(2022, 1, 3, 12), "purchased", 2.5),
                     ("a", 4, "delivered", dt.datetime(2022, 1, 2, 12), "shipped", -1.0)]


def test_cohorts_follow_the_person_behind_the_customer_ids(spark):
    orders = spark.createDataFrame(
        [("c1", "2021-12-05 00:00:00"), ("c2", "2022-02-01 00:00:00"), ("c2", "2022-02-01 00:00:00"),
         ("c3", "2021-12-31 00:00:00"), ("c9", "2021-12-31 00:00:00"), (None, "2021-12-31 00:00:00"), ("c4", "x")],
        "customer_id string, order_purchase_timestamp string")
    buyers = spark.createDataFrame([("c1", "p"), (" c2", "p"), ("c3", "q"), ("c4", "r")],
                                   "customer_id string, customer_unique_id string")
    found = sorted(tuple(r) for r in journeys.buyer_retention_cohorts(orders, buyers).collect())
    assert found == [("2021-12", 0, 2, 2, 1.0), ("2021-12", 2, 2, 1, 0.5)]


def test_pairs_count_orders_not_lines(spark):
    lines = spark.createDataFrame(
        [("1", "x"), ("1", "y"), ("1", " y"), ("2", "y"), ("2", "x"), ("2", "z"), ("3", "x"), ("4", None), (" ", "x")],
        "order_id string, product_id string")
    found = sorted(tuple(r) for r in journeys.products_bought_together(lines).collect())
    assert found == [("x", "y", 2, 3, 2, 1.0), ("x", "z", 1, 3, 1, 1.0), ("y", "z", 1, 2, 1, 1.5)]
