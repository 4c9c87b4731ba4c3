"""Queries without a SQL statement, checked against plain Python versions."""

import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.operators import cities, percentiles
from landfall.plans import queries as Q

WS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def iso_ts(v):
    """The library's timestamp rule in plain Python."""
    import re
    if v is None:
        return None
    t = v.strip(WS)
    if t in ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?", t):
        return None
    if t.startswith("0000"):
        return None
    try:
        return pd.Timestamp(t.replace("T", " "))
    except ValueError:
        return None


def test_exact_percentiles_with_tiny_bins(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat(["a", "b", "c"], [500, 37, 1])
    values = np.round(rng.normal(10, 4, len(groups)), 3)
    values[:50] = 7.0  # a value repeated many times
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": values}))
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in percentiles.exact_percentiles(df, "g", "v", probs, bin_width=0.01).collect()}
    for g in ("a", "b", "c"):
        vals = np.sort(values[groups == g])
        assert got[g]["n"] == len(vals)
        for name, q in probs.items():
            k = max(1, math.ceil(round(q * len(vals), 9)))
            assert got[g][name] == vals[k - 1], (g, name)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl, dp = math.radians(b[1] - a[1]), p2 - p1
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_centroid_refinement(spark, sf0001):
    geo = pd.read_parquet(os.path.join(sf0001, "geo_points.parquet"))
    geo["zip"] = geo["geolocation_zip_code_prefix"].str.strip(WS)
    pts = geo.dropna(subset=["geolocation_lat", "geolocation_lng"]).drop_duplicates(
        ["zip", "geolocation_lat", "geolocation_lng"])
    got = {r["zip_code_prefix"]: r for r in Q.geo_centroid_refinement(spark, sf0001).collect()}
    for z, grp in pts.groupby("zip"):
        p = list(zip(grp["geolocation_lat"], grp["geolocation_lng"]))
        centre = (sum(x for x, _ in p) / len(p), sum(y for _, y in p) / len(p))
        kept, steps = set(p), 0
        for step in range(1, 21):
            steps = step
            new = {q for q in p if _haversine(q, centre) <= 50.0}
            if not new:
                new = {min(p, key=lambda q: (_haversine(q, centre), q[0], q[1]))}
            centre = (sum(x for x, _ in new) / len(new), sum(y for _, y in new) / len(new))
            if new == kept:
                break
            kept = new
        r = got[z]
        assert (r["kept_points"], r["dropped_points"], r["steps"]) == (len(kept), len(p) - len(kept), steps), z
        assert abs(r["lat"] - centre[0]) < 1e-9 and abs(r["lng"] - centre[1]) < 1e-9


def _fold(s):
    import re
    t = re.sub("[" + WS + "]+", " ", s.strip(WS)).lower()
    return "".join(ch for ch in unicodedata.normalize("NFD", t) if not unicodedata.combining(ch))


def _lev1(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_city_clusters(spark, sf0001):
    frames = [("geo_points", "geolocation_city", "geolocation_state"), ("buyers", "customer_city", "customer_state"),
              ("merchants", "seller_city", "seller_state")]
    spellings = set()
    for t, c, s in frames:
        df = pd.read_parquet(os.path.join(sf0001, f"{t}.parquet"))
        for city, state in zip(df[c], df[s]):
            if city is not None and state is not None:
                spellings.add((state.strip(WS).upper(), city))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_state = {}
    for st, sp in spellings:
        by_state.setdefault(st, set()).add(_fold(sp))
    for st, keys in by_state.items():
        keys = sorted(keys)
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                if _lev1(a, b):
                    ra, rb = find((st, a)), find((st, b))
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    got = {(r["state"], r["spelling"]): r["cluster_id"] for r in Q.city_spelling_clusters(spark, sf0001).collect()}
    assert set(got) == spellings
    for st, sp in spellings:
        assert got[(st, sp)] == find((st, _fold(sp)))[1], (st, sp)


def test_estimates_within_bounds(spark, sf001):
    exact = {(r["file_name"], r["column_name"]): r for r in Q.typed_column_profile(spark, sf001).collect()}
    for r in Q.approx_distinct_profile(spark, sf001).collect():
        true = exact[(r["table_name"], r["column_name"])]["distinct_count"]
        assert abs(r["approx_distinct"] - true) <= max(0.05 * true, 2 if true < 40 else 0), r
    for r in Q.sampled_null_profile(spark, sf001).collect():
        p = exact[(r["table_name"], r["column_name"])]["null_percentage"]
        if r["sample_rows"]:
            bound = 400 * math.sqrt(p / 100 * (1 - p / 100) / r["sample_rows"]) + 0.5
            assert abs(r["est_null_percentage"] - p) <= bound, r
    lines = pd.read_parquet(os.path.join(sf001, "order_lines.parquet"))
    top = Q.approx_top_values(spark, sf001).where(F.col("column_name") == "seller_id").collect()
    counts = lines["seller_id"].value_counts()
    assert top[0]["value"] == counts.index[0] and top[0]["approx_count"] == counts.iloc[0]


def test_cities_without_a_state_are_clustered_too(spark):
    rows = [(None, "Rio Claro"), (None, "rio clara"), ("SP", "Rio Claro"), (None, None)]  # made-up rows
    table = spark.createDataFrame(rows, "state string, city string")
    got = {(r["state"], r["spelling"]): (r["cluster_id"], r["cluster_size"]) for r in cities.city_spelling_clusters(spark, [(table, "city", "state")]).collect()}
    assert got == {(None, "Rio Claro"): ("rio clara", 2), (None, "rio clara"): ("rio clara", 2), ("SP", "Rio Claro"): ("rio claro", 1)}
