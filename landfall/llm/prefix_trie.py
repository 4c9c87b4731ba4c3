"""The tree of shared beginnings of conversations: what is trained on again and again.

Every distinct sequence of a conversation's first turns is a node; the empty
one is the root.  Sums over subtrees come from ``tree_sums``, so very long
conversations, and beginnings that most conversations share, cost no more than
others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.ordering import in_order
from landfall.llm.tree_sums import TASK_WEIGHT, subtree_sums
from landfall.sources.scratch import stored

ID_BLOCK = 4096  # ids that are joined to one text before they are hashed
_ROOT = "named_struct('a', 0L, 'b', 0L)"
_WORD = r"[^\\x20\\x09-\\x0D]+"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", task_weight: int = TASK_WEIGHT) -> DataFrame:
    """One row per distinct beginning of the conversations.

    A node is named by ``conv_id``, the smallest integer id of the
    conversations that begin with it (its members), and ``depth``, its number
    of turns.  ``parent_conv_id`` is its parent's (null for the root).
    ``n_convs`` counts its members, ``n_children`` its children and
    ``n_leaves`` the childless nodes in its subtree, itself included.
    ``saved_tokens`` adds up over the subtree how many words of a node's last
    turn needn't be trained on again: all but one member's.  ``ends_sha256``
    is the SHA-256 of the ids of the conversations that end here, ascending
    and joined by commas.

    Turns are ordered by ``turn``, nulls first; turns with the same number
    stand in an order that their contents decide.  A null role or text is an
    empty one, and repeated rows are turns of their own.  Rows without an id
    are left out.  ``conversations`` may list further ids, for those without
    turns.  Without any conversation there is no node.
    """
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    content = turns.select(F.col(f"`{id_col}`").cast("long").alias("walk"), F.col(f"`{turn_col}`").alias("turn"),
                           F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                           text.alias("text"))
    content = content.select("walk", "turn", "a", "b", F.expr(f"cast(regexp_count(text, '{_WORD}') AS long)").alias("words"))
    content = stored(content.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), "turns")
    steps = in_order(content, "walk", ("turn", "own_a", "own_b"), "depth", chained=("a", "b"))
    walks = steps.select("walk", "depth", F.struct("a", "b").alias("node"), "words")
    ids = steps.select("walk")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(f"`{id_col}`").cast("long"))).where("walk IS NOT NULL")
    starts = ids.distinct().select("walk", F.lit(0).cast("long").alias("depth"), F.expr(_ROOT).alias("node"),
                                   F.lit(0).cast("long").alias("words"))
    walks = walks.union(starts)
    before = walks.select("walk", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    lengths = walks.groupBy("walk").agg(F.max("depth").alias("length"))
    walks = stored(walks.join(before, ["walk", "depth"], "left").join(lengths, "walk"), "walks")

    nodes = walks.groupBy("node").agg(
        F.min("walk").alias("walk"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("words").alias("words"), F.sum(F.expr("length - depth + 1")).alias("weight"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"])
                   .withColumn("n_leaves", F.expr("IF(n_children = 0, 1L, 0L)"))
                   .withColumn("saved_tokens", F.expr("(n_convs - 1) * words")), "trie-nodes")
    sums = subtree_sums(nodes, walks, ("n_leaves", "saved_tokens"), task_weight)
    above = nodes.select(F.col("node").alias("parent"), F.col("walk").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(_ends(walks), "node", "left")
            .join(above, "parent", "left")
            .select(F.col("walk").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _ends(walks: DataFrame) -> DataFrame:
    """The hash of all ids that end at a node; ids are joined in blocks first, so one task never holds them all."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for found, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if found != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = found, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, running.hexdigest())])

    def rows(found: list[tuple[dict, str]]) -> pa.RecordBatch:
        kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], type=kind), pa.array([h for _, h in found], type=pa.string())],
                                          names=["node", "ends_sha256"])

    blocks = (walks.where("depth = length").groupBy("node", F.expr(f"walk div {ID_BLOCK}").alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("walk")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition("node").sortWithinPartitions("node", "block")
            .mapInArrow(digest, "node struct<a: long, b: long>, ends_sha256 string"))
