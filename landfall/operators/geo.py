"""Geolocation queries: zip centres, state conflicts, coverage, distances.

One zip prefix holds about a tenth of the points.  Every per-zip result is an
aggregate (partial on the map side), and tables that are one row per zip are
joined to the points as adaptive execution finds best, which also splits the
hot prefix in a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import duck as D
from landfall.functions.keys import days_between, finite, haversine_km, join_on_hot_key, key_text
from landfall.functions.text import strip_ws
from landfall.operators.orders import distinct_lines, distinct_orders
from landfall.sources.scratch import stored

DISTANCE_BUCKETS = ((0.0, 100.0, "0-100"), (100.0, 500.0, "100-500"), (500.0, 1000.0, "500-1000"),
                    (1000.0, None, "1000+"))


def geo_view(geo: DataFrame) -> DataFrame:
    return geo.select(
        key_text("geolocation_zip_code_prefix").alias("zip"),
        finite("geolocation_lat").alias("lat"),
        finite("geolocation_lng").alias("lng"),
        F.upper(strip_ws("geolocation_state")).alias("state"),
    )


def distinct_points(geo: DataFrame) -> DataFrame:
    """Distinct (zip, lat, lng) with both coordinates present."""
    g = geo_view(geo)
    return g.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("zip", "lat", "lng").distinct()


def zip_centroids(geo: DataFrame) -> DataFrame:
    # The points are read once; all three results come from their counts.
    counts = stored(geo_view(geo).groupBy("zip", "lat", "lng", "state").agg(F.count(F.lit(1)).alias("n")), "point-counts")
    rows = counts.groupBy("zip").agg(F.sum("n").alias("point_rows"))
    pts = (counts.where("lat IS NOT NULL AND lng IS NOT NULL").select("zip", "lat", "lng").distinct().groupBy("zip").agg(
        F.count(F.lit(1)).alias("distinct_points"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))
    states = (counts.where(F.col("state").isNotNull()).groupBy("zip", "state").agg(F.sum("n").alias("n"))
              .groupBy("zip").agg(F.min_by("state", F.struct(-F.col("n"), F.col("state"))).alias("state")))
    return (rows.join(pts, "zip", "left").join(states, "zip", "left")
            .select(F.col("zip").alias("zip_code_prefix"), "point_rows",
                    F.coalesce(F.col("distinct_points"), F.lit(0)).cast("bigint").alias("distinct_points"),
                    "lat", "lng", "state")
            .orderBy("zip_code_prefix"))


def zip_state_conflicts(geo: DataFrame) -> DataFrame:
    g = geo_view(geo)
    per_state = g.groupBy("zip", "state").agg(F.count(F.lit(1)).alias("n"))
    per_zip = per_state.groupBy("zip").agg(
        F.sort_array(F.collect_set("state")).alias("states"),
        F.sum("n").alias("row_count"),
        F.min_by("n", F.struct(-F.col("n"), F.col("state"))).alias("mode_rows"),
    )
    return (per_zip.where(F.size("states") >= 2)
            .select(F.col("zip").alias("zip_code_prefix"), "states", "row_count",
                    (F.col("row_count") - F.col("mode_rows")).alias("minority_rows"))
            .orderBy("zip_code_prefix"))


def zip_coverage(buyers: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    zips = geo_view(geo).where(F.col("zip").isNotNull()).select(F.col("zip").alias("z")).distinct()

    def party(df: DataFrame, name: str, col: str) -> DataFrame:
        p = df.select(key_text(col).alias("z"))
        j = p.join(zips.withColumn("hit", F.lit(True)), "z", "left")
        return j.agg(
            F.count(F.lit(1)).alias("party_rows"),
            F.count("z").alias("with_zip"),
            F.count_if(F.col("hit")).alias("covered"),
        ).select(F.lit(name).alias("party"), "party_rows", "with_zip", "covered",
                 F.try_divide(F.col("covered").cast("double"), F.col("with_zip").cast("double")).alias("coverage"))

    return party(buyers, "buyer", "customer_zip_code_prefix").unionByName(
        party(merchants, "seller", "seller_zip_code_prefix"))


def _centres(geo: DataFrame) -> DataFrame:
    return distinct_points(geo).groupBy("zip").agg(F.avg("lat").alias("clat"), F.avg("lng").alias("clng"))


def seller_buyer_distance(lines: DataFrame, orders: DataFrame, buyers: DataFrame, merchants: DataFrame,
                          geo: DataFrame) -> DataFrame:
    centres = _centres(geo)
    o = distinct_orders(orders).select(
        "order_id", "customer_id", "status", "purchase_ts", "delivered_ts")
    b = (buyers.select(key_text("customer_id").alias("customer_id"),
                       key_text("customer_zip_code_prefix").alias("bzip"))
         .where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id"]))
    m = (merchants.select(key_text("seller_id").alias("seller_id"),
                          key_text("seller_zip_code_prefix").alias("szip"))
         .where(F.col("seller_id").isNotNull()).dropDuplicates(["seller_id"]))
    bc = centres.select(F.col("zip").alias("bzip"), F.col("clat").alias("blat"), F.col("clng").alias("blng"))
    sc = centres.select(F.col("zip").alias("szip"), F.col("clat").alias("slat"), F.col("clng").alias("slng"))
    # Buyers and sellers get their places first, one row each; lines join as one
    # row per order and seller, so no hot zip or repeated line reaches a join.
    placed_orders = o.join(b.join(bc, "bzip"), "customer_id")
    pairs = distinct_lines(lines).groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    j = join_on_hot_key(pairs.join(placed_orders, "order_id"), m.join(sc, "szip"), "seller_id", spread="order_id")
    d = haversine_km(F.col("slat"), F.col("slng"), F.col("blat"), F.col("blng"))
    bucket = F.lit(DISTANCE_BUCKETS[-1][2])
    for lo, hi, name in reversed(DISTANCE_BUCKETS[:-1]):
        bucket = F.when(d < hi, F.lit(name)).otherwise(bucket)
    delivered = ((F.col("status") == "delivered") & F.col("purchase_ts").isNotNull()
                 & F.col("delivered_ts").isNotNull())
    n, days = F.col("n"), F.col("days")
    return (j.select("n", d.alias("distance_km"), bucket.alias("distance_bucket"),
                     F.when(delivered, days_between(F.col("purchase_ts"), F.col("delivered_ts"))).alias("days"))
            .groupBy("distance_bucket")
            .agg(F.sum(n).alias("lines"), (F.sum(n * F.col("distance_km")) / F.sum(n)).alias("avg_distance_km"),
                 F.try_divide(F.sum(n * days), F.sum(F.when(days.isNotNull(), n))).alias("avg_delivery_days"))
            .orderBy("distance_bucket"))


def refine_centroids(spark: SparkSession, geo: DataFrame, radius_km: float = 50.0, max_steps: int = 20) -> DataFrame:
    """Per zip prefix, a centre robust to far-off points.

    Start from the mean of the zip's distinct points; each step keeps the
    points within ``radius_km`` of the centre (inclusive) and moves the centre
    to their mean.  A zip stops when its kept set repeats, or after
    ``max_steps``.  If a step keeps nothing, the nearest point is kept (ties to
    the smallest (lat, lng)).

    Each step is one join of the points with the per-zip state and one
    aggregate; the state is stored in the shared work folder so the
    plan does not grow with the number of steps.  Kept sets are compared by
    size and an order-free fingerprint (sum of 64-bit point hashes).
    """
    pts = distinct_points(geo).withColumn("h", F.xxhash64("lat", "lng").cast("decimal(38,0)"))
    pts = stored(pts, "points")
    state = (pts.groupBy("zip").agg(
        F.avg("lat").alias("clat"), F.avg("lng").alias("clng"),
        F.count(F.lit(1)).alias("total"), F.count(F.lit(1)).alias("kept"), F.sum("h").alias("fp"))
        .withColumn("steps", F.lit(0)).withColumn("active", F.lit(True)))
    state = stored(state, "centres")
    for step in range(1, max_steps + 1):
        active = state.where("active").select("zip", "clat", "clng")
        d = haversine_km(F.col("lat"), F.col("lng"), F.col("clat"), F.col("clng"))
        inside = d <= radius_km
        moved = (pts.join(active, "zip").withColumn("d", d).groupBy("zip").agg(
            F.count_if(inside).alias("k"),
            F.avg(F.when(inside, F.col("lat"))).alias("klat"),
            F.avg(F.when(inside, F.col("lng"))).alias("klng"),
            F.sum(F.when(inside, F.col("h"))).alias("kfp"),
            F.min_by(F.struct("lat", "lng", "h"), F.struct("d", "lat", "lng")).alias("near"),
        ))
        nothing = F.col("k") == 0
        new = moved.select(
            "zip",
            F.when(nothing, F.col("near.lat")).otherwise(F.col("klat")).alias("nlat"),
            F.when(nothing, F.col("near.lng")).otherwise(F.col("klng")).alias("nlng"),
            F.when(nothing, F.lit(1)).otherwise(F.col("k")).cast("bigint").alias("nkept"),
            F.when(nothing, F.col("near.h")).otherwise(F.col("kfp")).alias("nfp"),
        )
        j = state.join(new, "zip", "left")
        go = F.col("active") & F.col("nlat").isNotNull()
        same = (F.col("nkept") == F.col("kept")) & (F.col("nfp") == F.col("fp"))
        state = stored(j.select(
            "zip", "total",
            F.when(go, F.col("nlat")).otherwise(F.col("clat")).alias("clat"),
            F.when(go, F.col("nlng")).otherwise(F.col("clng")).alias("clng"),
            F.when(go, F.col("nkept")).otherwise(F.col("kept")).alias("kept"),
            F.when(go, F.col("nfp")).otherwise(F.col("fp")).alias("fp"),
            F.when(go, F.lit(step)).otherwise(F.col("steps")).alias("steps"),
            (go & ~same).alias("active"),
        ), "centres")
        if state.where("active").limit(1).count() == 0:
            break
    return state.select(
        F.col("zip").alias("zip_code_prefix"), F.col("clat").alias("lat"), F.col("clng").alias("lng"),
        F.col("kept").alias("kept_points"), (F.col("total") - F.col("kept")).alias("dropped_points"),
        F.col("steps").cast("int").alias("steps"),
    ).orderBy("zip_code_prefix")


# --- the same queries in plain SQL (DuckDB), over the raw tables ---------------------------

_G = (f"(SELECT {D.key('geolocation_zip_code_prefix')} AS zip, {D.finite('geolocation_lat')} AS lat, "
      f"{D.finite('geolocation_lng')} AS lng, upper({D.strip('geolocation_state')}) AS state FROM geo_points)")

ZIP_CENTROIDS_SQL = f"""
WITH g AS {_G},
     r AS (SELECT zip, count(*) AS point_rows FROM g GROUP BY 1),
     p AS (SELECT zip, count(*) AS distinct_points, avg(lat) AS lat, avg(lng) AS lng
           FROM (SELECT DISTINCT zip, lat, lng FROM g WHERE lat IS NOT NULL AND lng IS NOT NULL) GROUP BY 1),
     s AS (SELECT zip, state FROM (SELECT zip, state, count(*) AS n FROM g WHERE state IS NOT NULL GROUP BY 1, 2)
           QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, state) = 1)
SELECT r.zip AS zip_code_prefix, point_rows, coalesce(distinct_points, 0) AS distinct_points, lat, lng, s.state
FROM r LEFT JOIN p ON r.zip IS NOT DISTINCT FROM p.zip LEFT JOIN s ON r.zip IS NOT DISTINCT FROM s.zip ORDER BY 1
"""

ZIP_STATE_CONFLICTS_SQL = f"""
WITH g AS {_G},
     s AS (SELECT zip, state, count(*) AS n FROM g GROUP BY 1, 2),
     z AS (SELECT zip, list_sort(list(state) FILTER (WHERE state IS NOT NULL)) AS states, sum(n) AS row_count,
                  arg_max(n, n) AS mode_rows FROM s GROUP BY 1)
SELECT zip AS zip_code_prefix, states, CAST(row_count AS BIGINT) AS row_count,
       CAST(row_count - mode_rows AS BIGINT) AS minority_rows
FROM z WHERE len(states) >= 2 ORDER BY 1
"""

ZIP_COVERAGE_SQL = f"""
WITH z AS (SELECT DISTINCT zip FROM {_G} g WHERE zip IS NOT NULL),
     b AS (SELECT 'buyer' AS party, {D.key('customer_zip_code_prefix')} AS zip FROM buyers
           UNION ALL SELECT 'seller', {D.key('seller_zip_code_prefix')} FROM merchants)
SELECT party, count(*) AS party_rows, count(b.zip) AS with_zip, CAST(count(z.zip) AS BIGINT) AS covered,
       CASE WHEN count(b.zip) = 0 THEN NULL ELSE count(z.zip) / count(b.zip) END AS coverage
FROM b LEFT JOIN z ON b.zip = z.zip GROUP BY 1 ORDER BY 1
"""
