"""Sums over the subtrees of large trees, by centroid decomposition.

A component is a connected part of a tree; at first there is one per tree.  Its
centroid is the deepest node under which at least half of its weight lies.
What lies there in total is added to every node on the way from the centroid
up to the component's top.  Then the centroid goes, which leaves components of
at most half the weight: the part above it, and one below each of its children.
So a node gets its sum from few components, however deep the tree is.

Components too heavy for one task are split with joins, all at once; the
others are split further inside a task, by the same rule.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import stored

TASK_WEIGHT = 20_000


def sums_in_task(parent: Sequence[int], weight: Sequence[int], values: Sequence[Sequence[int]]) -> list[list[int]]:
    """For each list in ``values``, its sum over every node's subtree.

    ``parent`` has the number of each node's parent, or -1.  ``weight`` is what
    a node and all below it weigh; every node weighs something itself.
    """
    children: list[set[int]] = [set() for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].add(node)
    weight = list(weight)
    sums = [[0] * len(parent) for _ in values]
    tops = [node for node, above in enumerate(parent) if above < 0]
    while tops:
        top = tops.pop()
        path, half = [top], weight[top]
        while (heavy := next((c for c in children[path[-1]] if 2 * weight[c] >= half), None)) is not None:
            path.append(heavy)
        centroid = path.pop()
        below = [centroid]
        for node in below:
            below.extend(children[node])
        for total, value in zip(sums, values):
            found = sum(value[node] for node in below)
            total[centroid] += found
            for node in path:
                total[node] += found
        for node in path:
            weight[node] -= weight[centroid]
        tops.extend(children[centroid])
        children[centroid] = set()
        if path:
            children[path[-1]].remove(centroid)
            tops.append(top)
    return sums


def subtree_sums(nodes: DataFrame, walks: DataFrame, values: Sequence[str], task_weight: int = TASK_WEIGHT) -> DataFrame:
    """``node`` and the sum of each column in ``values`` over its subtree, for every node of a prefix tree.

    ``nodes``, with one root, has node, parent (null for the root), depth,
    walk (one of the walks through the node), weight (the number of steps that
    all walks take at or below it) and the long columns ``values``.  ``walks``
    has walk, depth, node and parent for every step of every walk, the root
    (depth 0) included.
    """
    part = stored(nodes.select("node", "parent", "depth", "walk", "weight", *values, F.lit(0).alias("top_depth"),
                               F.lit(None).cast(nodes.schema["node"].dataType).alias("top")), "components")
    light, found = [], []
    while True:
        heavy = stored(part.groupBy("top").agg(F.max("weight").alias("whole")).where(F.col("whole") > task_weight), "heavy")
        if heavy.isEmpty():
            break
        marked = part.join(heavy.select(F.col("top").alias("t"), "whole"), F.col("top").eqNullSafe(F.col("t")), "left").drop("t")
        light.append(marked.where("whole IS NULL").drop("whole"))
        part, sums = _split(marked.where("whole IS NOT NULL"), walks, values)
        found.append(sums)
    light.append(part)
    rest = light[0]
    for more in light[1:]:
        rest = rest.unionByName(more)
    sums = _finish(rest, values, task_weight)
    for more in found:
        sums = sums.unionByName(more)
    return sums.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _split(part: DataFrame, walks: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component: what is left, and what the centroids add to the nodes above them."""
    centroids = stored(
        part.where("2 * weight >= whole").groupBy("top", "top_depth")
        .agg(F.max_by(F.struct("node", "depth", "walk", "weight"), "depth").alias("c"))
        .select(F.col("top").alias("t"), F.col("top_depth").alias("from_depth"), F.col("c.node").alias("c_node"),
                F.col("c.depth").alias("c_depth"), F.col("c.walk").alias("c_walk"), F.col("c.weight").alias("c_weight")),
        "centroids")
    at = part.join(centroids, F.col("top").eqNullSafe(F.col("t")))
    step = walks.select(F.col("walk").alias("s_walk"), F.col("depth").alias("s_depth"), F.col("node").alias("s_node"),
                        F.col("parent").alias("s_parent"))
    # The child of the centroid that a deeper node's walk goes through, if it does at all.
    sided = stored(at.join(step, (F.col("walk") == F.col("s_walk")) & (F.col("c_depth") + 1 == F.col("s_depth")), "left")
                   .withColumn("below", F.expr("depth > c_depth AND coalesce(s_parent = c_node, false)")), "sided")
    totals = sided.where("below OR node = c_node").groupBy("c_node").agg(*[F.sum(v).alias(v) for v in values])
    path = (centroids.join(totals, "c_node")
            .join(step, (F.col("c_walk") == F.col("s_walk")) & (F.col("s_depth") <= F.col("c_depth"))
                  & (F.col("s_depth") >= F.col("from_depth")))
            .select(F.col("s_node").alias("node"), *values, F.col("c_weight").alias("gone")))
    path = stored(path, "centroid-paths")
    lighter = path.select(F.col("node").alias("p_node"), "gone")
    left = (sided.where("node <> c_node").join(lighter, F.col("node") == F.col("p_node"), "left")
            .select("node", "parent", "depth", "walk", (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"), *values,
                    F.expr("IF(below, c_depth + 1, top_depth)").alias("top_depth"),
                    F.expr("IF(below, s_node, top)").alias("top")))
    return stored(left, "components"), path.drop("gone")


def _finish(part: DataFrame, values: Sequence[str], task_weight: int) -> DataFrame:
    """The sums inside components that are light enough, many of them to a task."""
    tasks = part.count() // task_weight + 1

    def add_up(group: pa.Table) -> pa.Table:
        nodes = [tuple(n.values()) for n in group.column("node").to_pylist()]
        number = {node: k for k, node in enumerate(nodes)}
        tops = [t and tuple(t.values()) for t in group.column("top").to_pylist()]
        parent = [-1 if p is None or node == top else number[tuple(p.values())]
                  for p, node, top in zip(group.column("parent").to_pylist(), nodes, tops)]
        sums = sums_in_task(parent, group.column("weight").to_pylist(), [group.column(v).to_pylist() for v in values])
        return pa.table({"node": group.column("node").combine_chunks(), **{v: pa.array(s, type=pa.int64()) for v, s in zip(values, sums)}})

    kind = part.schema["node"].dataType.simpleString()
    return (part.withColumn("task", F.expr(f"pmod(xxhash64(top), {tasks})")).groupBy("task")
            .applyInArrow(add_up, f"node {kind}, " + ", ".join(f"{v} long" for v in values)))
