"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import stored

LINKS_IN_ONE_TASK = 500_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every linked node, as ``node`` and ``component`` (one of its nodes).

    ``links`` has two columns of one type; direction, repeats, nulls and links
    of a node to itself don't matter.  Each round every node joins the
    neighbour that comes first in a hashed order, and then that neighbour's own
    choice; joined nodes become one and the links between them go.  A fixed
    share of the nodes is expected to go each round, so rounds grow with the
    logarithm of the graph, also for long chains.  The last
    ``LINKS_IN_ONE_TASK`` links are followed in one task.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = _contracted(edges)
    labels = (edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
              .withColumn("component", F.col("node")))
    salt = 0
    while edges.count() > LINKS_IN_ONE_TASK:
        salt += 1
        both = edges.union(edges.select("b", "a"))
        neighbour = F.struct(F.xxhash64("b", F.lit(salt)).alias("order"), F.col("b").alias("node"))
        itself = F.struct(F.xxhash64("a", F.lit(salt)).alias("order"), F.col("a").alias("node"))
        choice = stored(both.groupBy("a").agg(F.min(neighbour).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", itself)["node"].alias("to")), "choices")
        onward = choice.select(F.col("node").alias("to"), F.col("to").alias("onward"))
        joined = stored(choice.join(onward, "to").select("node", F.col("onward").alias("to")), "joined")
        labels = stored(_relabelled(labels, joined), "components")
        edges = _contracted(edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")))
    return _relabelled(labels, _followed(edges))


def _relabelled(labels: DataFrame, joined: DataFrame) -> DataFrame:
    """``labels`` after every component ``node`` has become ``to``."""
    joined = joined.toDF("component", "to")
    return labels.join(joined, "component", "left").select("node", F.coalesce("to", "component").alias("component"))


def _contracted(edges: DataFrame) -> DataFrame:
    """Each link once, without those of a node to itself."""
    return stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")


def _followed(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, found in one task."""
    def follow(table: pa.Table) -> pa.Table:
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for x, y in zip(table.column("a").to_pylist(), table.column("b").to_pylist()):
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
        kind = table.schema.field("a").type
        return pa.table({"node": pa.array(list(parent), type=kind), "to": pa.array(map(root, list(parent)), type=kind)})

    kind = edges.schema["a"].dataType.simpleString()
    return edges.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(follow, f"node {kind}, to {kind}")
