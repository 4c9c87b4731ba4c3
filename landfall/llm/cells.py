"""Cells of texts that may be similar, for joins that look at whole shingle sets.

A text's set holds its distinct runs of five words, by 64-bit hash.  Two sets
are linked when they share at least 75 % of their union.  Sets that nothing can
link, nearly all of a usual corpus, are told apart by a few of their shingles;
the others fall into cells that no link leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.memory import give_back
from landfall.llm.words import mix, shingle_hashes
from landfall.operators.components import connected_components
from landfall.sources.scratch import stored

MIN_PERCENT = 75  # of the union that two linked sets share
AGREEMENT_SHARE = 8  # one in so many shingles of a set is looked at beyond those that may be missing
BLOCK_SHINGLES = 1_000_000  # of a cell in one task, 8 bytes each
BATCH_BYTES = 1 << 19
BROADCAST_BYTES = 64 << 20
MARKS = 1 << 27  # bits that tell which texts have a row, 16 MB in each process
MOST_MARK_BITS = 29  # of a shingle's place among the marks of those that repeat, 64 MB in each process
START_BITS = 34  # of a shingle, by which repeated ones are found
PART_BITS = 10  # of these that name a part of all shingles
RUN_SHINGLES = 1_000_000  # sent at once, 8 bytes each


@dataclass
class Sets:
    """The shingle sets of some texts, one after the other and each in order, with their bounds.

    ``keys`` names every set by a hash of its own; equal sets have one name.
    """
    shingles: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.shingles[a:b] for a, b in zip(self.bounds, self.bounds[1:]))

    def first(self, counts: np.ndarray) -> np.ndarray:
        """Which shingles are among the first ``counts`` of their set."""
        return np.arange(len(self.shingles)) - np.repeat(self.bounds[:-1], self.sizes) < np.repeat(counts, self.sizes)


def shingle_sets(texts: pa.Array) -> Sets:
    hashes, bounds = shingle_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.argsort(hashes)
    # Stable sorting by a small integer type takes linear time.
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    hashes = hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    shingles = hashes[fresh]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text[fresh], minlength=len(texts)))]).astype(np.int64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(0x51)), dtype=np.uint64)])
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return Sets(shingles, bounds, keys.view(np.int64))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BATCH_BYTES`` of text each, so that memory is bounded for texts of any length."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + BATCH_BYTES, side="right")))
        yield batch.slice(low, high - low)
        low = high


def spare(sizes: np.ndarray) -> np.ndarray:
    """How many shingles of a set may be missing in a linked one."""
    return sizes - -(-MIN_PERCENT * sizes // 100)


def leading(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's first shingles are looked at: as many as may be missing, and those that must agree.

    Linked sets share at least one in ``AGREEMENT_SHARE`` of the smaller set's
    shingles among these.
    """
    return np.minimum(sizes, spare(sizes) + np.maximum(1, sizes // AGREEMENT_SHARE))


def name_sets(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``node``, the name of its shingle set (null if empty), and its size ``n``."""
    others = [c for c in texts.columns if c != "text"]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(sets.keys, mask=sets.sizes == 0), pa.array(sets.sizes)],
                    names=[*others, "node", "n"])
        give_back()

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(name, f"{kept}, node long, n long")


def _leading(batches: Iterator[pa.RecordBatch], by_line: bool) -> Iterator[tuple[np.ndarray, Sets, np.ndarray]]:
    """The leading shingles of some texts at a time, with the sets and how many are of each; a task names each set once."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            column = part.column("text")
            sets = shingle_sets(pc.list_flatten(pc.split_pattern(column, "\n")) if by_line else column)
            counts = leading(sets.sizes)
            for k, key in enumerate(sets.keys.tolist()):
                if key in seen:
                    counts[k] = 0
                seen.add(key)
            yield sets.shingles[sets.first(counts)], sets, counts
    give_back()


def _repeated_shingles(texts: DataFrame, by_line: bool) -> DataFrame:
    """``start``: the first ``START_BITS`` bits of every leading shingle that several sets have.

    Nearly all shingles stand alone, so each is sent as 8 bytes, of which 40
    bits tell the sets apart that have it; copies of one set are none.  A task
    sends a shingle of many sets for two of them at a time, so that frequent
    ones make no part large.
    """
    parts, rest = 1 << PART_BITS, START_BITS - PART_BITS
    edges = np.arange(parts, dtype=np.uint64) << np.uint64(64 - PART_BITS)

    def run(shingles: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shingles)
        few = np.ones(len(order), dtype=bool)
        few[2:] = shingles[order[2:]] != shingles[order[:-2]]
        shingles, keys = shingles[order[few]], keys[order[few]]
        bounds = np.append(np.searchsorted(shingles, edges), len(shingles))
        values = (shingles << np.uint64(PART_BITS) >> np.uint64(64 - rest) << np.uint64(64 - rest)
                  | mix(shingles ^ keys.view(np.uint64)) >> np.uint64(rest))
        found = np.flatnonzero(np.diff(bounds))
        return pa.RecordBatch.from_arrays(
            [pa.array(found, type=pa.int32()), pa.array([values[bounds[p]:bounds[p + 1]].tobytes() for p in found], type=pa.binary())],
            names=["part", "shingles"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for shingles, sets, counts in _leading(batches, by_line):
            held.append((shingles, np.repeat(sets.keys, counts)))
            count += len(shingles)
            if count >= RUN_SHINGLES:
                yield run(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if held:
            yield run(*map(np.concatenate, zip(*held)))

    def repeated(group: pa.Table) -> pa.Table:
        values = np.unique(np.frombuffer(b"".join(group.column("shingles").to_pylist()), dtype=np.uint64)) >> np.uint64(64 - rest)
        starts = np.unique(values[1:][values[1:] == values[:-1]]).astype(np.int64)
        return pa.table({"start": starts + (group.column("part")[0].as_py() << rest)})

    return (texts.select("text").mapInArrow(pack, "part int, shingles binary")
            .groupBy("part").applyInArrow(repeated, "start long"))


def _leading_shingles(texts: DataFrame, by_line: bool) -> DataFrame:
    """(shingle, node, n) for the leading shingles of every set that other sets may have, by hash."""
    repeated = stored(_repeated_shingles(texts, by_line), "repeated-shingles")
    bits = min(MOST_MARK_BITS, max(15, (8 * repeated.count()).bit_length()))
    marks = _marks(repeated.select(F.shiftright("start", START_BITS - bits).alias("mark")), 1 << bits)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, sets, counts in _leading(batches, by_line):
            met = _marked(marks.value, (shingles >> np.uint64(64 - bits)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[met].view(np.int64)), pa.array(np.repeat(sets.keys, counts)[met]),
                 pa.array(np.repeat(sets.sizes, counts)[met])], names=["shingle", "node", "n"])

    return texts.select("text").mapInArrow(lead, "shingle long, node long, n long")


def find_cells(texts: DataFrame, by_line: bool = False) -> DataFrame:
    """``node`` and ``cell`` of every set that may be linked to another one, for the column ``text`` or each of its lines.

    Linked sets agree in several of their leading shingles, so also in one of
    the rarest of these after leaving out as many as must agree, less one.
    Shingles of one set alone count as the rarest; a set that has enough of
    them is on its own.
    """
    same = Window.partitionBy("shingle")
    shared = (_leading_shingles(texts, by_line)
              .withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same), "texts": F.count("*").over(same)})
              .where("low <> high"))
    agreed = F.greatest(F.lit(1), F.expr(f"({MIN_PERCENT} * n + 99) div 100 div {AGREEMENT_SHARE}"))
    rare = stored(
        shared.groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("texts", "shingle"))).alias("shared"))
        .withColumn("take", (F.size("shared") - agreed + 1).cast("int")).where("take > 0")
        .select("node", F.explode(F.expr("slice(shared, 1, take)")).alias("s")).select("node", "s.shingle"),
        "rare-shingles")
    first = rare.groupBy("shingle").agg(F.min("node").alias("first"))
    links = rare.join(first, "shingle").where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    return connected_components(links).withColumnRenamed("component", "cell")


def with_blocks(members: DataFrame, together: int, most: int | None = None) -> DataFrame:
    """Add ``blocks``, the number of parts of at most about ``most`` shingles in a cell; ``members`` has cell and n.

    Small cells get a common ``cell``, with about ``together`` shingles, as
    many tiny groups cost more than comparing them.
    """
    blocks = stored(members.groupBy("cell").agg(F.sum("n").alias("size"))
                    .withColumn("blocks", F.ceil(F.col("size") / (most or BLOCK_SHINGLES)).cast("int")), "cell-sizes")
    small = blocks.where("blocks = 1").agg(F.sum("size")).first()[0] or 0
    return (members.join(blocks.drop("size"), "cell")
            .withColumn("cell", F.expr(f"IF(blocks = 1, pmod(xxhash64(cell), {small // together + 1}), cell)")))


def block_pairs(sets: DataFrame) -> DataFrame:
    """Deal each set to all pairs (i, j) of its cell's blocks that hold it, so that every two sets meet.

    Most cells have one block and one pair.  ``sets`` has node and blocks.
    """
    return (sets.withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("own", "other", "blocks"))


def join_texts(texts: DataFrame, rows: DataFrame, keys: dict[str, Column], how: str = "inner") -> DataFrame:
    """Join ``texts`` with ``rows`` (stored first), whose columns ``keys`` maps to the same values of the texts.

    ``how`` is inner, left or left_anti.  Texts are by far the larger side, so
    the rows are sent to them.  Where the rows written out as JSON, which takes
    more room than they do in memory, exceed ``BROADCAST_BYTES``, both sides are
    shuffled, but only those texts that have a row, and the few that look so.
    """
    rows = stored(rows, "beside-texts")
    same = reduce(and_, (value == F.col(name) for name, value in keys.items()))
    size = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return texts.join(F.broadcast(rows), same, how)
    met = _among([F.col(name) for name in keys], rows)(F.pmod(F.xxhash64(*keys.values()), F.lit(MARKS)))
    joined = texts.where(met).join(rows, same, how)
    return joined if how == "inner" else joined.unionByName(texts.where(~met), allowMissingColumns=True)


def _among(columns: list[Column], rows: DataFrame) -> Callable[[Column], Column]:
    """A test whether the hash of some values, modulo ``MARKS``, is that of the ``columns`` of one of the ``rows``."""
    shared = _marks(rows.select(F.pmod(F.xxhash64(*columns), F.lit(MARKS)).alias("mark")), MARKS)

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        return pa.array(_marked(shared.value, places.to_numpy()))

    return found


def _marks(places: DataFrame, size: int) -> Broadcast:
    """``size`` bits, of which those are set that the column ``mark`` has, for all tasks."""
    parts = (places.groupBy(F.expr("mark div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.expr("mark % 32768")).alias("bits")))
    marks = np.zeros((size // 32768, 4096), dtype=np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return places.sparkSession.sparkContext.broadcast(marks.reshape(-1))


def _marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return marks[places >> 3] >> (places & 7) & 1 == 1
