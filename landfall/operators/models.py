"""Predictive checks trained with Spark ML (distributed fitting, no driver-side data).

* Review score from text: hashed term frequencies with IDF weights feed a
  multinomial logistic regression.  Hashing needs no vocabulary on the driver,
  so the feature space does not grow with the data.  Reviews whose predicted
  score disagrees with the given one point at mislabelled or odd reviews.
* Late-delivery risk: features known at purchase time (buyer and seller
  regions, category, basket value, freight, promised delivery time, distance
  between the parties) feed a logistic regression that scores the chance an
  order arrives after its estimate.

Train and hold-out rows are split by the last hex digit of an id, so the split
is stable across runs and needs no random seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.keys import days_between, haversine_km, join_on_hot_key, key_text, one_row_per_key
from landfall.functions.text import strip_ws
from landfall.operators.geo import _centres
from landfall.operators.orders import distinct_lines, distinct_orders
from landfall.sources.scratch import stored, work_path

TRAIN_DIGITS = "0123456789ab"
TEXT_FEATURES = 1 << 16


def fit_and_store(pipeline: Pipeline, train: DataFrame, tag: str) -> PipelineModel:
    """Fit ``pipeline`` and keep the fitted model in the shared work folder.

    The stored model is what scores rows: it can be reused later, and unlike
    the freshly fitted one it carries no training summary tied to the session.
    """
    path = work_path(train.sparkSession, tag)
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def _split_flag(id_col: str) -> F.Column:
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin(*TRAIN_DIGITS)


# --- review score from text ----------------------------------------------------------

def review_text_rows(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a 1-5 score and a message, with train/hold-out flag."""
    cols = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"]
    r = (one_row_per_key(reviews.select(*cols), ["review_id", "order_id"])
         .where(F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull()))
    text = F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), F.col("review_comment_message"))
    return r.select("review_id", "order_id", "review_score", F.lower(text).alias("text"),
                    _split_flag("review_id").alias("is_train"))


def review_score_from_text(reviews: DataFrame, reg: float = 0.02) -> DataFrame:
    rows = review_text_rows(reviews)
    train = rows.where("is_train").withColumn("label", F.col("review_score").cast("double") - 1.0)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=50),
    ])
    model = fit_and_store(pipeline, train, "review-score-model")
    held = model.transform(rows.where(~F.col("is_train")))
    predicted = (F.col("prediction") + 1).cast("int")
    return held.select("review_id", "order_id", "review_score", predicted.alias("predicted_score"),
                       (predicted <= 2).alias("negative"))


# --- late-delivery risk -------------------------------------------------------------

def late_delivery_features(orders: DataFrame, buyers: DataFrame, lines: DataFrame, products: DataFrame,
                           merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per delivered order with purchase-time features and the late label."""
    o = distinct_orders(orders).where(
        (F.col("status") == "delivered") & F.col("purchase_ts").isNotNull()
        & F.col("delivered_ts").isNotNull() & F.col("estimated_ts").isNotNull())
    b = (buyers.select(key_text("customer_id").alias("customer_id"),
                       F.upper(strip_ws("customer_state")).alias("buyer_state"),
                       key_text("customer_zip_code_prefix").alias("bzip"))
         .where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id"]))
    m = (merchants.select(key_text("seller_id").alias("seller_id"),
                          F.upper(strip_ws("seller_state")).alias("seller_state"),
                          key_text("seller_zip_code_prefix").alias("szip"))
         .where(F.col("seller_id").isNotNull()).dropDuplicates(["seller_id"]))
    p = (products.select(key_text("product_id").alias("product_id"),
                         key_text("product_category_name").alias("category"),
                         F.col("product_weight_g").alias("weight"))
         .where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"]))
    c = _centres(geo)
    lines_x = distinct_lines(lines).where(F.col("order_id").isNotNull())
    # Sellers get their places first, so that lines join one row per seller and product.
    placed = m.join(c.select(F.col("zip").alias("szip"), F.col("clat").alias("slat"), F.col("clng").alias("slng")),
                    "szip", "left")
    lines_x = join_on_hot_key(lines_x, placed, "seller_id", spread="order_id", how="left")
    lines_x = join_on_hot_key(lines_x, p, "product_id", spread="order_id", how="left")
    per_order = lines_x.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce("price", F.lit(0.0))).alias("basket"),
        F.sum(F.coalesce("freight_value", F.lit(0.0))).alias("freight"),
        F.sum(F.when(~F.isnan("weight"), F.col("weight"))).alias("weight"),
        F.min_by("seller_state", F.col("order_item_id")).alias("seller_state"),
        F.min_by("category", F.col("order_item_id")).alias("category"),
        F.avg("slat").alias("slat"), F.avg("slng").alias("slng"),
    )
    j = (o.join(b, "customer_id", "left").join(per_order, "order_id")
         .join(c.select(F.col("zip").alias("bzip"), F.col("clat").alias("blat"), F.col("clng").alias("blng")),
               "bzip", "left"))
    distance = haversine_km(F.col("slat"), F.col("slng"), F.col("blat"), F.col("blng"))
    return j.select(
        "order_id",
        (F.to_date("delivered_ts") > F.to_date("estimated_ts")).cast("double").alias("label"),
        F.coalesce("buyer_state", F.lit("?")).alias("buyer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.coalesce("category", F.lit("?")).alias("category"),
        F.log1p(F.coalesce("basket", F.lit(0.0))).alias("log_basket"),
        F.log1p(F.greatest(F.coalesce("freight", F.lit(0.0)), F.lit(0.0))).alias("log_freight"),
        F.log1p(F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).alias("log_weight"),
        F.col("items").cast("double").alias("items"),
        days_between(F.col("purchase_ts"), F.col("estimated_ts")).alias("promised_days"),
        F.coalesce(distance, F.lit(0.0)).alias("distance_km"),
        F.dayofweek("purchase_ts").cast("double").alias("weekday"),
        F.month("purchase_ts").cast("double").alias("month"),
        (F.col("buyer_state") == F.col("seller_state")).cast("double").alias("same_state"),
        _split_flag("order_id").alias("is_train"),
    ).na.fill(0.0)


def late_delivery_risk(features: DataFrame) -> DataFrame:
    features = stored(features, "late-delivery-features")  # fitting reads them several times
    cats = ["buyer_state", "seller_state", "category"]
    nums = ["log_basket", "log_freight", "log_weight", "items", "promised_days", "distance_km", "weekday",
            "month", "same_state"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=nums, outputCol="nums"),
        StandardScaler(inputCol="nums", outputCol="nums_scaled"),
        VectorAssembler(inputCols=["nums_scaled"] + [f"{c}_oh" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = fit_and_store(pipeline, features.where("is_train"), "late-delivery-model")
    scored = model.transform(features.where(~F.col("is_train")))
    return scored.select("order_id", F.col("label").cast("boolean").alias("late"),
                         vector_to_array("probability")[1].alias("late_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_late")).orderBy("order_id")
