"""Hard negatives: vectors of other labels that score close to, but below, an anchor's positives.

Vectors are rounded down to whole numbers, so scores (inner products) are exact.
Anchors are handled in blocks of bounded size, each against all vectors.  A
minimum spanning tree joins the anchors of a block.  What a vector x scores at
an anchor b lies within |b - a| * |x| of its score at b's parent a, so going
down the tree gives bounds for every score, and only vectors whose bounds reach
into an anchor's window are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import stored, work_path

ANCHORS_IN_BLOCK = 4096
VECTORS_AT_ONCE = 16_384
LEVELS = 256
LARGEST_SQUARE = 2.0 ** 52  # of a vector's length; scores below it are exact

_POSITIVE = "anchor int, id long, score long"
_NEGATIVE = "anchor int, positive int, id long, score long"


@dataclass
class AnchorTree:
    """The anchors of a block in an order that has parents first; ``last_child`` ends the use of a parent's bounds."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    distance: np.ndarray
    last_child: np.ndarray


def anchor_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """The minimum spanning tree of some anchors, each subtree in one piece and the largest of a parent last."""
    count = len(ids)
    squares = (vectors ** 2).sum(axis=1)
    nearest = np.full(count, np.inf)
    link = np.full(count, -1)
    free = np.ones(count, dtype=bool)
    found, node = [], 0
    for _ in range(count):
        found.append(node)
        free[node] = False
        apart = squares + squares[node] - 2 * (vectors @ vectors[node])
        closer = free & (apart < nearest)
        nearest[closer], link[closer] = apart[closer], node
        node = int(np.argmin(np.where(free, nearest, np.inf)))
    size = np.ones(count, dtype=np.int64)
    children: list[list[int]] = [[] for _ in range(count)]
    for node in reversed(found):
        if link[node] >= 0:
            size[link[node]] += size[node]
            children[link[node]].append(node)
    order, waiting = [], [0] if count else []
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting += sorted(children[node], key=size.__getitem__, reverse=True)
    order = np.array(order, dtype=np.int64)
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    parent = np.where(link[order] >= 0, place[link[order]], -1)
    last = np.zeros(count, dtype=bool)
    last[[np.flatnonzero(parent == p)[-1] for p in np.unique(parent) if p >= 0]] = True
    distance = np.sqrt(((vectors[order] - np.where(parent[:, None] >= 0, vectors[order][parent], 0)) ** 2).sum(axis=1))
    return AnchorTree(ids[order], labels[order], vectors[order], parent, distance, last)


def scores_in_windows(tree: AnchorTree, vectors: np.ndarray, window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the numbers and exact scores of the vectors whose score may lie in its window.

    ``window(anchor, low, high)`` tells which vectors are wanted if they score
    from ``low`` to ``high``.
    """
    lengths = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    parents = set(tree.parent.tolist())
    for k, (parent, distance) in enumerate(zip(tree.parent.tolist(), tree.distance.tolist())):
        if parent < 0:
            low = high = vectors @ tree.vectors[k]
            wanted = np.flatnonzero(window(k, low, high))
            scores = low[wanted]
        else:
            reach = distance * lengths + 1e-3
            low, high = bounds.pop(parent) if tree.last_child[k] else bounds[parent]
            low, high = low - reach, high + reach
            wanted = np.flatnonzero(window(k, low, high))
            if 4 * len(wanted) > len(vectors):  # one product for all is cheaper then
                low = high = vectors @ tree.vectors[k]
                scores = low[wanted]
            else:
                scores = vectors[wanted] @ tree.vectors[k]
                low[wanted] = high[wanted] = scores
        if k in parents:
            bounds[k] = low, high
        yield k, wanted, scores


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, ties by smaller id, in this order."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))][:count]
    return np.lexsort((ids, -scores))[:count]


class _Best:
    """The first few vectors of one list so far."""

    def __init__(self, count: int):
        self.count = count
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        """What a further vector must score at least."""
        return self.scores[-1] if len(self.scores) == self.count else -math.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            kept = _first(ids, scores, self.count)
            self.ids, self.scores = ids[kept], scores[kept]


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of ``VECTORS_AT_ONCE`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= VECTORS_AT_ONCE:
            yield _matrix(pa.Table.from_batches(held), width)
            held, rows = [], 0
    if rows:
        yield _matrix(pa.Table.from_batches(held), width)


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return (table.column("id").to_numpy(), table.column("label").to_numpy(), filled)


def _find_positives(vectors: DataFrame, tree: AnchorTree, width: int, count: int) -> DataFrame:
    """Each task's best ``count`` vectors with the label of every anchor."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)  # at most ANCHORS_IN_BLOCK anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        best = [_Best(count) for _ in tree.ids]
        for ids, labels, matrix in _pieces(batches, width):
            def window(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return (labels == tree.labels[k]) & (high >= best[k].least) & (ids != tree.ids[k])
            for k, wanted, scores in scores_in_windows(tree, matrix, window):
                best[k].add(ids[wanted], scores)
        yield _rows([(k, b) for k, b in enumerate(best)], ["anchor"])

    return vectors.mapInArrow(search, _POSITIVE)


def _find_negatives(vectors: DataFrame, tree: AnchorTree, positives: dict[int, list[int]], width: int, count: int,
                    percent: tuple[int, int]) -> DataFrame:
    """Each task's first ``count`` vectors of other labels in the window below every positive."""
    shared = vectors.sparkSession.sparkContext.broadcast((tree, positives))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, positives = shared.value
        limits = {k: [(percent[0] * s, percent[1] * s, _Best(count)) for s in scores] for k, scores in positives.items()}

        def parts(k: int, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
            return [(100 * high >= max(least, 100 * best.least)) & (100 * low <= most) for least, most, best in limits.get(k, ())]

        for ids, labels, matrix in _pieces(batches, width):
            def window(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return np.logical_or.reduce(parts(k, low, high), initial=False) & (labels != tree.labels[k])
            for k, wanted, scores in scores_in_windows(tree, matrix, window):
                for (_, _, best), inside in zip(limits.get(k, ()), parts(k, scores, scores)):
                    best.add(ids[wanted][inside], scores[inside])
        yield _rows([(k, n, best) for k, found in limits.items() for n, (_, _, best) in enumerate(found)],
                    ["anchor", "positive"])

    return vectors.mapInArrow(search, _NEGATIVE)


def _rows(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    sizes = np.array([len(row[-1].ids) for row in found], dtype=np.int64)
    numbers = [pa.array(np.repeat(np.array([row[k] for row in found], dtype=np.int32), sizes)) for k in range(len(names))]
    ids = np.concatenate([np.zeros(0, dtype=np.int64), *(row[-1].ids for row in found)])
    scores = np.concatenate([np.zeros(0), *(row[-1].scores for row in found)])
    return pa.RecordBatch.from_arrays([*numbers, pa.array(ids), pa.array(np.rint(scores).astype(np.int64))],
                                      names=[*names, "id", "score"])


def whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector``, in whole numbers, of the rows that take part."""
    value = F.col("vector").cast("array<double>")
    rows = embeddings.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                             F.col(f"`{vector_col}`").alias("vector")).withColumn("vector", value)
    return (rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .where("NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")
            .withColumn("vector", F.expr(f"transform(vector, x -> floor(x * {LEVELS}D) * 1D)"))
            .where(f"aggregate(vector, 0D, (s, x) -> s + x * x) < {LARGEST_SQUARE}D"))


def hard_negatives(embeddings: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   block: int = ANCHORS_IN_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels in the window below.

    ``anchors`` is a condition on ``id`` (a whole number); the vectors that
    meet it are searched for, among all.  Vectors become whole numbers, 256 to
    1, rounded down.  An anchor's positives are the ``positives`` highest
    scores of its own label, without itself; a positive's negatives are the
    ``negatives`` highest scores of other labels that lie from ``percent[0]``
    to ``percent[1]`` % of the positive's.  Ties go to the smaller id.

    Rows with a null id, label, vector or component, or with one that isn't
    finite, take no part; neither do vectors longer than 2**26 after rounding.
    Shorter vectors count as filled up with zeros.  Rows that share an id are
    vectors of their own, but none of them is a positive of the others.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    spark = embeddings.sparkSession
    vectors = stored(whole_vectors(embeddings, id_col, vector_col, label_col), "whole-vectors")
    chosen = vectors.where(anchors)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = chosen.count() // block + 1
    path = work_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        rows = chosen.where(F.expr(f"pmod(xxhash64(id), {blocks})") == number).orderBy("id").toArrow()
        if rows.num_rows:
            _search_block(vectors, anchor_tree(*_matrix(rows, width)), width, positives, negatives, percent).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _search_block(vectors: DataFrame, tree: AnchorTree, width: int, positives: int, negatives: int,
                  percent: tuple[int, int]) -> DataFrame:
    spark = vectors.sparkSession
    by_score = (F.col("score").desc(), F.col("id"))
    order = F.row_number().over(Window.partitionBy("anchor").orderBy(*by_score))
    near = (_find_positives(vectors, tree, width, positives).withColumn("positive", order - 1).where(f"positive < {positives}")
            .orderBy("anchor", "positive").toArrow())  # a few rows per anchor of the block
    scores: dict[int, list[int]] = {}
    for anchor, score in zip(near.column("anchor").to_pylist(), near.column("score").to_pylist()):
        scores.setdefault(anchor, []).append(score)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*by_score))
    found = (_find_negatives(vectors, tree, scores, width, negatives, percent).withColumn("rank", rank)
             .where(f"rank <= {negatives}"))
    named = near.append_column("anchor_id", pa.array(tree.ids[near.column("anchor").to_numpy()])).rename_columns(
        {"id": "positive_id", "score": "positive_score"})
    return (found.join(F.broadcast(spark.createDataFrame(named)), ["anchor", "positive"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
