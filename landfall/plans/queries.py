"""Ready-to-run queries over a folder of stored tables (``NAME.parquet`` each).

Every function takes the session and the folder and returns a lazy DataFrame;
nothing runs until the caller acts on it (the iterative ones run their steps
and return the final state).  Where a query stamps a check time, ``run_ts``
defaults to the query's start time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from landfall import contracts as C
from landfall.operators import approx, cities, clean, forecast, geo, journeys, percentiles, profile, star
from landfall.sources.scratch import stored, work_path
from landfall.sources.tables import ROW_FILE, ROW_INDEX, read_table, read_tables, with_stored_order


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _ts(run_ts: dt.datetime | None):
    return run_ts if run_ts is not None else dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- reporting -------------------------------------------------------------------


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.order_status_transitions(*_t(spark, folder, "shop_orders"))


def buyer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.buyer_retention_cohorts(*_t(spark, folder, "shop_orders", "buyers"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.products_bought_together(*_t(spark, folder, "order_lines"))


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the sales tables, store them as a star schema and return its fact table."""
    names = ("order_lines", "shop_orders", "buyers", "products", "merchants", "category_names")
    now = dt.datetime.now(dt.timezone.utc)
    cleaned = {n: clean.clean_table(read_table(spark, folder, n), C.MARKETPLACE.table(n), now.date(), now) for n in names}
    return star.write_star(cleaned, work_path(spark, "star"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The lines each category sells in the last eight complete weeks, forecast from the weeks before."""
    weekly = stored(forecast.weekly_category_lines(*_t(spark, folder, "order_lines", "shop_orders", "products")), "weekly-lines")
    return forecast.forecast_demand(weekly)


# --- geography -------------------------------------------------------------------

def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zip_centroids(read_table(spark, folder, "geo_points"))


def zip_state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zip_state_conflicts(read_table(spark, folder, "geo_points"))


def zip_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zip_coverage(*_t(spark, folder, "buyers", "merchants", "geo_points"))


def seller_buyer_distance(spark: SparkSession, folder: str) -> DataFrame:
    return geo.seller_buyer_distance(*_t(spark, folder, "order_lines", "shop_orders", "buyers", "merchants",
                                         "geo_points"))


def geo_centroid_refinement(spark: SparkSession, folder: str) -> DataFrame:
    return geo.refine_centroids(spark, read_table(spark, folder, "geo_points"))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_name_variants(read_table(spark, folder, "geo_points"))


def city_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    g, b, m = _t(spark, folder, "geo_points", "buyers", "merchants")
    return cities.city_spelling_clusters(spark, [(g, "geolocation_city", "geolocation_state"),
                                                 (b, "customer_city", "customer_state"),
                                                 (m, "seller_city", "seller_state")])


# --- integrity -------------------------------------------------------------------

def _all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, C.MARKETPLACE.names)


def typed_column_profile(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Profile of every stored table with its own types (leading zeros kept)."""
    inputs = []
    for n in C.MARKETPLACE.names:
        df = read_table(spark, folder, n)
        inputs.append(profile.ProfileInput(n, with_stored_order(df), (ROW_FILE, ROW_INDEX),
                                           len(df.inputFiles()) == 1))
    return profile.profile_stored_tables(inputs, _ts(run_ts))


# --- estimates -------------------------------------------------------------------

def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_profile(_all(spark, folder))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_numeric_quantiles(_all(spark, folder))


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_values(_all(spark, folder))


def sampled_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sampled_null_profile(_all(spark, folder))


def stored_quality_checks(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The bundled raw-data rules checked on the stored tables, one scan per table.

    Presence rows compare the contract with the tables in ``folder``; value
    rules see the stored values (NaN in doubles counts as null).
    """
    from landfall.operators import quality
    from landfall.sources import files

    present = {e.name for e in files.list_entries(spark, folder)}
    tables = {t.name: read_table(spark, folder, t.name) for t in C.MARKETPLACE.tables
              if f"{t.name}.parquet" in present}
    headers = {n: df.columns for n, df in tables.items()}
    return quality.quality_report(spark, C.MARKETPLACE, tables, headers, _ts(run_ts))


def review_score_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted review scores from title and message for held-out reviews."""
    from landfall.operators import models
    return models.review_score_from_text(read_table(spark, folder, "order_reviews"))


def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a held-out delivered order arrived after its estimate, from purchase-time features."""
    from landfall.operators import models
    feats = models.late_delivery_features(*_t(spark, folder, "shop_orders", "buyers", "order_lines", "products",
                                              "merchants", "geo_points"))
    return models.late_delivery_risk(feats)
