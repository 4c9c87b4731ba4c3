"""Exact Jaccard join of whole texts, through pivots in the metric space of shingle sets.

1 minus the Jaccard similarity is a metric.  Unrelated texts are all at its
largest distance from each other, where no pivot can tell them apart, so they
are separated first: two texts within reach of each other must agree in some
of their first shingles, in one order for all texts.  What such agreements
connect is a cell; no link leaves it.

Inside a cell, pivots take in the documents within the link distance of them
(their regions).  A document that is linked to one in a region, but stands
outside of it, is within twice that distance of the pivot, by the triangle
inequality; only documents in such a window are compared with the region.

Cells that one task can hold are joined there.  Larger ones are dealt to their
pivots' regions by many tasks, with copies of the documents in each window;
what no region takes in is a smaller cell, which is handled in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.cells import (
    MIN_PERCENT, block_pairs, find_cells, join_texts, name_sets, shingle_sets, slices, with_blocks,
)
from landfall.llm.memory import give_back
from landfall.operators.components import connected_components
from landfall.sources.scratch import stored


SHINGLES_TOGETHER = 200_000  # of small cells in one group
REGION_SHINGLES = 250_000  # of a cell or a region in one task, 8 bytes each
PIVOTS = 32  # of a large cell, at a time
PIVOT_TURNS = 4  # what is left then, or where a turn takes in less than a quarter, is joined in blocks, every two once


def region_links(sets: list[np.ndarray]) -> np.ndarray:
    """For every set, the number of a set that it is connected to by links; exact, without comparing all pairs."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    everything = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(everything, kind="stable")
    owners = owner[order]
    values = everything[order]
    fresh = np.concatenate([[True], values[1:] != values[:-1]])
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(values)))
    number = np.empty(len(values), dtype=np.int64)
    number[order] = np.cumsum(fresh) - 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    parent = np.arange(count)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def shared_with(x: int) -> np.ndarray:
        mine = number[bounds[x]:bounds[x + 1]]
        lengths = length[mine]
        places = np.repeat(begin[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return np.bincount(owners[places + np.arange(len(places))], minlength=count)

    def join(x: int) -> tuple[np.ndarray, np.ndarray]:
        """Link ``x`` to all within reach; returns these, and those within twice the distance."""
        both = shared_with(x)
        union = sizes[x] + sizes - both
        near = np.flatnonzero(100 * both >= MIN_PERCENT * union)
        for y in near:
            parent[root(y)] = root(x)
        window = np.flatnonzero((100 * both >= (2 * MIN_PERCENT - 100) * union) & (100 * both < MIN_PERCENT * union))
        return near, window

    free = np.ones(count, dtype=bool)
    windows = []
    for x in np.argsort(-sizes, kind="stable"):
        if free[x]:
            near, window = join(x)
            free[near] = False
            windows.append((x, window))
    searched = {int(x) for x, _ in windows}
    for pivot, window in windows:
        for x in window:
            if int(x) not in searched and root(x) != root(pivot):
                searched.add(int(x))
                join(int(x))
    return np.array([root(x) for x in range(count)])


def _links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between the names of sets, enough to connect all that are similar.

    ``members`` has cell, node, n and the id of one text with that set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"))
                same = sets.keys == part.column("node").to_numpy()  # another text may have the same id
                found = [s.tobytes() if ok else None for s, ok in zip(sets, same)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("cell", "node", "blocks")), pa.array(found, type=pa.binary())],
                    names=["cell", "node", "blocks", "shingles"])
        give_back()

    def sets_of(wanted: DataFrame) -> DataFrame:
        return (join_texts(texts, wanted.withColumnRenamed("id", "__id"), {"__id": F.col("id")}).select("cell", "node", "blocks", "text")
                .mapInArrow(read, "cell long, node long, blocks int, shingles binary").where("shingles IS NOT NULL"))

    wanted = stored(with_blocks(members, SHINGLES_TOGETHER, REGION_SHINGLES).select("id", "cell", "node", "blocks"),
                    "cell-members")
    links = sets_of(wanted.where("blocks = 1")).groupBy("cell").applyInArrow(_join_region, "a long, b long")
    large = wanted.where("blocks > 1")
    if large.isEmpty():
        return links
    # Rows that share an id and a text bring the same set.
    large_sets = stored(sets_of(large).drop("blocks").dropDuplicates(["node"]), "large-cells")
    return links.unionByName(_links_of_large_cells(large_sets))


def _join_region(group: pa.Table) -> pa.Table:
    nodes = group.column("node").to_numpy()
    roots = region_links([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group.column("shingles")])
    linked = nodes[roots] != nodes
    give_back()
    return pa.table({"a": nodes[roots[linked]], "b": nodes[linked]})


def _links_of_large_cells(sets: DataFrame) -> DataFrame:
    """Links (a, b) in cells that are too large for one task; ``sets`` has cell, node and shingles, and is stored."""
    size = F.expr("length(shingles) div 8")
    links, joined_whole, before = [], [], None
    for turn in range(PIVOT_TURNS + 1):
        cells = stored(sets.groupBy("cell").agg(
            F.ceil(F.sum(size) / REGION_SHINGLES).cast("int").alias("blocks"),
            F.greatest(F.lit(1), F.least(F.lit(PIVOTS), F.floor(REGION_SHINGLES / F.max(size)))).alias("pivots")),
            "large-cell-sizes")
        sets = sets.join(cells, "cell")
        crowded = cells.where("blocks > 1").agg(F.sum("blocks")).first()[0] or 0
        if turn == PIVOT_TURNS or not crowded or before and 4 * crowded > 3 * before:
            joined_whole.append(sets.drop("pivots"))
            break
        before = crowded
        joined_whole.append(sets.where("blocks = 1").drop("pivots"))
        placed = stored(_placed_in_regions(sets.where("blocks > 1"), turn), "regions")
        links.append(placed.where("inside AND region <> node").select(F.col("region").alias("a"), F.col("node").alias("b")))
        links.append(_links_into_regions(placed, size))
        sets = placed.where("region IS NULL").select("cell", "node", "shingles")
    for rest in joined_whole:
        links.append(block_pairs(rest).groupBy("cell", "i", "j").applyInArrow(_join_region, "a long, b long"))
    return reduce(DataFrame.unionByName, links)


def _placed_in_regions(sets: DataFrame, turn: int) -> DataFrame:
    """Deal sets to the regions of some pivots of their cell.

    ``region`` is the pivot's name and ``inside`` tells the region's own sets
    from those in its window.  Sets that no region takes in have another row
    with a null region.
    """
    chosen = stored(sets.groupBy("cell", F.expr(f"pmod(xxhash64(node, {turn}), pivots)").alias("pick"))
                    .agg(F.min("node").alias("node")).select("node"), "pivots")
    pivots = (sets.join(chosen, "node")
              .select(F.col("cell").alias("cell"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("part"),
                      F.col("node").alias("node"), F.col("shingles").alias("shingles")))
    parts = sets.select("cell", F.expr("cast(pmod(xxhash64(node), blocks) as int)").alias("part"), "node", "shingles")
    return (parts.groupBy("cell", "part").cogroup(pivots.groupBy("cell", "part"))
            .applyInArrow(_place, "cell long, region long, inside boolean, node long, shingles binary"))


def _place(sets: pa.Table, pivots: pa.Table) -> pa.Table:
    names, centres = _separate(pivots)
    rows = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in sets.column("shingles")]
    percent = _similar_percent(rows, centres)
    inside = percent >= MIN_PERCENT  # true for one pivot at most, as they are far apart
    window = (percent >= 2 * MIN_PERCENT - 100) & ~inside
    row, pivot = np.nonzero(inside | window)
    alone = np.flatnonzero(~inside.any(axis=1))
    taken = sets.select(["cell", "node", "shingles"]).take(pa.array(np.concatenate([row, alone])))
    found = pa.table({
        "cell": taken.column("cell"),
        "region": pa.array([*names[pivot].tolist(), *[None] * len(alone)], type=pa.int64()),
        "inside": pa.array(np.concatenate([inside[row, pivot], np.zeros(len(alone), dtype=bool)])),
        "node": taken.column("node"), "shingles": taken.column("shingles")})
    give_back()
    return found


def _separate(pivots: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """The pivots, without those that are within three times the link distance of one before.

    So no region reaches into another one's window, and copies are made only of
    sets outside all regions.
    """
    names, centres = [], []
    for row in pivots.select(["node", "shingles"]).sort_by("node").to_pylist():
        centre = np.frombuffer(row["shingles"], dtype=np.uint64)
        if not centres or _similar_percent([centre], centres).max() < 3 * MIN_PERCENT - 200:
            names.append(row["node"])
            centres.append(centre)
    return np.array(names, dtype=np.int64), centres


def _similar_percent(sets: list[np.ndarray], centres: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every set (row) and centre (column), in whole percent, rounded down."""
    if not sets or not centres:
        return np.zeros((len(sets), len(centres)), dtype=np.int64)
    sizes, centre_sizes = (np.array([len(s) for s in group]) for group in (sets, centres))
    known = np.concatenate(centres)
    order = np.argsort(known, kind="stable")
    known, centre = known[order], np.repeat(np.arange(len(centres)), centre_sizes)[order]
    shingles = np.concatenate(sets)
    begin = np.searchsorted(known, shingles)
    times = np.searchsorted(known, shingles, side="right") - begin
    places = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs = np.repeat(np.repeat(np.arange(len(sets)), sizes), times) * len(centres) + centre[places]
    both = np.bincount(pairs, minlength=len(sets) * len(centres)).reshape(len(sets), len(centres))
    return 100 * both // (sizes[:, None] + centre_sizes - both)


def _links_into_regions(placed: DataFrame, size: Column) -> DataFrame:
    """Links between the sets of each region and those in its window; a region without a window needs no more work."""
    sides = stored(placed.where("region IS NOT NULL").groupBy("region")
                   .agg(F.sum(F.when(F.col("inside"), size)).alias("own"), F.sum(F.when(~F.col("inside"), size)).alias("near"))
                   .where("near > 0")
                   .select("region", *[F.ceil(F.col(c) / REGION_SHINGLES).cast("int").alias(c) for c in ("own", "near")]),
                   "region-sizes")
    # Both sides are dealt to parts, and each part of one meets each part of the other.
    return (placed.join(sides, "region")
            .withColumn("part", F.expr("cast(pmod(xxhash64(node), IF(inside, own, near)) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, IF(inside, near, own) - 1)")))
            .select("region", F.expr("IF(inside, part, other)").alias("i"), F.expr("IF(inside, other, part)").alias("j"),
                    "node", "shingles")
            .groupBy("region", "i", "j").applyInArrow(_join_region, "a long, b long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns per row the id, ``n_shingles`` (distinct runs of five words; a
    shorter text is one shingle) and ``component_id``, the smallest id that
    links reach.  Two texts are linked when they share at least 75 % of the
    union of their shingles, compared by 64-bit hashes.  Texts without words,
    null ones included, are linked with nothing.  Rows with a null id take no
    part in links and have no group.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    named = stored(name_sets(texts), "named-sets")
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    sets = named.where("node IS NOT NULL AND id IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"),
                                                                                 F.max("n").alias("n"))
    links = stored(_links(texts, stored(sets.join(find_cells(texts), "node"), "cells")), "similar")
    grouped = (sets.join(connected_components(links), "node", "left")
               .select("node", "id", F.coalesce("component", "node").alias("component")))
    smallest = (grouped.join(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "component")
                .select("node", "component_id"))
    return (named.join(smallest, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.expr("CASE WHEN id IS NOT NULL THEN coalesce(component_id, id) END").alias("component_id")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows but those of documents that are similar to one with a smaller id, directly or through others.

    Texts without words and rows with a null id stay.  Rows that share an id
    stay or go together; they go when all of them have a smaller id in their
    groups.
    """
    gone = (similar_groups(docs, id_col, text_col).groupBy(F.col(f"`{id_col}`").alias("__id"))
            .agg(F.max("component_id").alias("__kept")).where("__kept < __id").select("__id"))
    return join_texts(docs, gone, {"__id": F.col(f"`{id_col}`")}, "left_anti")
