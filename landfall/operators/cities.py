"""City spellings: exact variants and near-miss clusters.

Keys are computed on distinct (state, spelling) pairs, not on rows.  Near
matches (Levenshtein distance at most 1) are found without comparing all pairs
in a state: two keys within distance 1 always share a key obtained by deleting
at most one character, so keys are joined on those deletion variants and the
few candidate pairs are verified.  Clusters are connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import strip_ws
from landfall.functions.unicode import city_key
from landfall.operators.components import connected_components
from landfall.sources.scratch import stored


def city_name_variants(geo: DataFrame) -> DataFrame:
    per_spelling = (geo.where(F.col("geolocation_city").isNotNull())
                    .groupBy(F.upper(strip_ws("geolocation_state")).alias("state_key"),
                             F.col("geolocation_city").alias("city"))
                    .agg(F.count(F.lit(1)).alias("n")))
    keyed = per_spelling.withColumn("city_key", city_key("city"))
    return (keyed.groupBy("state_key", "city_key")
            .agg(F.count(F.lit(1)).alias("spelling_count"),
                 F.sum("n").alias("row_count"),
                 F.min_by("city", F.struct(-F.col("n"), F.col("city"))).alias("top_spelling"))
            .orderBy("state_key", "city_key"))


def _deletion_variants(key: F.Column) -> F.Column:
    """The key itself and every string obtained by deleting one character."""
    dels = F.transform(F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))),
                       lambda i: F.concat(key.substr(F.lit(1), i - 1), key.substr(i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), dels))


def near_links(nodes: DataFrame) -> DataFrame:
    """(state, a, b) for keys a < b of one state at Levenshtein distance <= 1."""
    variants = nodes.select("state", "key", F.explode(_deletion_variants(F.col("key"))).alias("v"))
    a = variants.select("state", "v", F.col("key").alias("a"))
    b = variants.select("state", "v", F.col("key").alias("b"))
    pairs = a.join(b, ["state", "v"]).where(F.col("a") < F.col("b")).select("state", "a", "b").distinct()
    # With a threshold, levenshtein gives -1 when the distance is above it.
    return pairs.where(F.levenshtein("a", "b", 1).between(0, 1))


def smallest_linked_key(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(state, key, label): label is the smallest key of the key's component."""
    node = "concat(state, '|', {})"  # states have no separator in them
    found = connected_components(links.select(F.expr(node.format("a")).alias("a"), F.expr(node.format("b")).alias("b")))
    named = nodes.withColumn("node", F.expr(node.format("key"))).join(found, "node", "left")
    labelled = stored(named.select("state", "key", F.coalesce("component", "node").alias("component")), "city-keys")
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("label"))
    return labelled.join(smallest, "component", "left").select("state", "key", F.coalesce("label", "key").alias("label"))


NO_STATE = "?"


def city_spelling_clusters(spark: SparkSession, sources: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Cluster city spellings per state; ``sources`` lists (table, city column, state column).

    Spellings without a state are clustered among themselves.
    """
    spellings = None
    for df, city, state in sources:
        part = (df.where(F.col(city).isNotNull())
                .select(F.upper(strip_ws(state)).alias("state"), F.col(city).alias("spelling")))
        spellings = part if spellings is None else spellings.unionByName(part)
    spellings = spellings.na.fill(NO_STATE, ["state"]).distinct().withColumn("key", city_key("spelling"))
    spellings = stored(spellings, "spellings")
    nodes = spellings.select("state", "key").distinct()
    labels = smallest_linked_key(nodes, near_links(nodes))
    out = spellings.join(labels, ["state", "key"]).select("state", "spelling", F.col("label").alias("cluster_id"))
    sizes = out.groupBy("state", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, ["state", "cluster_id"]).select(
        F.nullif("state", F.lit(NO_STATE)).alias("state"), "spelling", "cluster_id", "cluster_size").orderBy("state", "spelling")
