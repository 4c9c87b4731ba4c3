"""Held-out quality of the predictive checks."""

from pyspark.sql import functions as F

from landfall.operators import models
from landfall.plans import queries as Q


def test_review_text_beats_majority_class(spark, sf001):
    out = Q.review_score_from_text(spark, sf001).cache()
    rows = models.review_text_rows(spark.read.parquet(f"{sf001}/order_reviews.parquet"))
    top = (rows.where("is_train").groupBy("review_score").count()
           .orderBy(F.desc("count"), "review_score").first()["review_score"])
    negative = F.col("review_score") <= 2
    acc = out.agg(F.avg((negative == F.col("negative")).cast("double"))).first()[0]
    base = out.agg(F.avg((negative == F.lit(top <= 2)).cast("double"))).first()[0]
    assert acc - base > 0.03
    assert out.where(~F.col("predicted_score").between(1, 5)).count() == 0
    assert out.join(rows.where("is_train"), ["review_id", "order_id"], "left_semi").count() == 0


def test_late_delivery_risk_ranks_late_orders_higher(spark, sf001):
    scored = Q.late_delivery_risk_model(spark, sf001)
    means = {r["late"]: r["p"] for r in scored.groupBy("late").agg(F.avg("late_probability").alias("p")).collect()}
    assert means[True] > means[False]
