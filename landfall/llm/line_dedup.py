"""Lines that repeat earlier lines of the corpus, exactly or nearly, and the texts without them.

The tokens of a line are its runs of five words (a shorter line is one token).
A line goes when an earlier one shares at least 75 % of the union of their
tokens; earlier means a smaller document id, or a smaller line number in the
same document.  Equal lines are found by a hash.  The similarity join orders
the tokens of each line by rarity and compares lines that meet in their first
tokens, unless their lengths or the places of the token rule a match out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.cells import (
    MIN_PERCENT, block_pairs, find_cells, join_texts, name_sets, shingle_sets, slices, with_blocks,
)
from landfall.llm.memory import give_back
from landfall.sources.scratch import stored

LINES_AT_ONCE = 256
TOKENS_TOGETHER = 300_000  # of small cells in one group
MOST_TOKENS_IN_SETS = 300_000  # about 70 bytes each


def later_matches(lines: Sequence[np.ndarray]) -> list[int]:
    """The numbers of all lines that are similar to an earlier one; ``lines`` are token sets, the earliest first."""
    sizes = np.array([len(line) for line in lines])
    _, token, times = np.unique(np.concatenate(lines), return_inverse=True, return_counts=True)
    token, number = token.astype(np.int32), np.repeat(np.arange(len(lines), dtype=np.int32), sizes)
    count = times[token].astype(np.int32)
    # A line that others share too few tokens with is like none of them.
    possible = 100 * np.bincount(number[count > 1], minlength=len(lines)) >= MIN_PERCENT * sizes
    chosen = np.flatnonzero(possible[number])
    order = chosen[np.lexsort((token[chosen], count[chosen], number[chosen]))]  # the rarest first in each line
    token, number, count = token[order], number[order], count[order]
    bounds = np.concatenate([[0], np.cumsum(np.where(possible, sizes, 0))])
    place = np.arange(len(token)) - bounds[number]
    # Two similar lines agree in one of their first tokens.
    first = np.flatnonzero((place < (sizes - -(-MIN_PERCENT * sizes // 100) + 1)[number]) & (count > 1))
    first = first[np.lexsort((number[first], token[first]))]
    begins = np.concatenate([[True], token[first[1:]] != token[first[:-1]]]) if len(first) else np.zeros(0, dtype=bool)
    begin = np.maximum.accumulate(np.where(begins, np.arange(len(first)), 0))
    meets = np.flatnonzero(begin < np.arange(len(first)))  # where an earlier line has the token in front, too
    meets = meets[np.lexsort((place[first[meets]], number[first[meets]]))]
    owner, spot = number[first], place[first]
    tokens_of = _TokenSets(token, bounds)
    found: list[int] = []
    compared: set[int] = set()
    last = -1
    for k, low, high, at in zip(owner[meets].tolist(), begin[meets].tolist(), meets.tolist(), spot[meets].tolist()):
        if k != last:
            last, done = k, False
            compared.clear()
        if done:
            continue
        size = int(sizes[k])
        for start in range(low, high, LINES_AT_ONCE):
            others = owner[start:min(high, start + LINES_AT_ONCE)]
            other_sizes = sizes[others]
            needed = -(-MIN_PERCENT * (size + other_sizes) // (100 + MIN_PERCENT))
            fits = np.minimum(size - at, other_sizes - spot[start:start + len(others)]) >= needed
            for other, least in zip(others[fits].tolist(), needed[fits].tolist()):
                if other not in compared:
                    compared.add(other)
                    if len(tokens_of[k] & tokens_of[other]) >= least:
                        done = True
                        found.append(k)
                        break
            if done:
                break
    return found


class _TokenSets:
    """The tokens of lines as sets, made when they are compared; few at a time, as they take much more memory."""

    def __init__(self, token: np.ndarray, bounds: np.ndarray):
        self.token, self.bounds = token, bounds
        self.made: dict[int, frozenset] = {}
        self.tokens = 0

    def __getitem__(self, line: int) -> frozenset:
        found = self.made.get(line)
        if found is None:
            if self.tokens > MOST_TOKENS_IN_SETS:
                self.made.clear()
                self.tokens = 0
            found = self.made[line] = frozenset(self.token[self.bounds[line]:self.bounds[line + 1]].tolist())
            self.tokens += len(found)
        return found


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``version`` (a hash of the whole text) and ``line`` (from 0) of every line that repeats an earlier one.

    Lines without words never count as repeats; neither do lines of documents
    with a null id.  Rows that share an id are told apart by their texts alone,
    so a line that stands at the same place in several of them is kept in each.
    """
    lines = (docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("version"),
                         F.posexplode(F.split(F.col(f"`{text_col}`"), "\n")).alias("line", "text"))
             .where("id IS NOT NULL AND text <> ''"))
    named = stored(name_sets(lines).where("node IS NOT NULL"), "named-lines")
    sets = named.groupBy("node").agg(F.min(F.struct("id", "line")).alias("first"), F.max("n").alias("n"))
    texts = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{text_col}`").alias("text"))
    members = stored(sets.join(find_cells(texts, by_line=True), "node"), "line-cells")
    similar = stored(_similar_to_earlier(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")),
                                         members).distinct().withColumn("similar", F.lit(True)), "similar-lines")
    return (named.join(sets.select("node", "first").join(similar, "node", "left"), "node")
            .where("similar OR first.id <> id OR first.line <> line").select("id", "version", "line"))


def _similar_to_earlier(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` of every token set whose first line is similar to an earlier line with another set."""
    id_type = texts.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows may repeat; a task sends each set once
        for batch in batches:
            for part in slices(batch):
                rows = [(row["id"], w["line"], w["cell"], w["node"], w["blocks"], lines[w["line"]])
                        for row in part.to_pylist() for lines in [row["text"].split("\n")]
                        for w in row["wanted"] if w["line"] < len(lines)]
                sets = shingle_sets(pa.array([r[5] for r in rows], type=pa.string()))
                kept = []
                for row, tokens, key in zip(rows, sets, sets.keys.tolist()):
                    if key == row[3] and key not in seen:
                        seen.add(key)
                        kept.append((*row[:5], tokens.tobytes()))
                columns = zip(*kept) if kept else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, (batch.schema.field("id").type, pa.int32(), pa.int64(),
                                                                   pa.int64(), pa.int32(), pa.binary()))],
                    names=["id", "line", "cell", "node", "blocks", "tokens"])
        give_back()

    def join_lines(group: pa.Table) -> pa.Table:
        # Repeated rows of several tasks bring the same set, which is no repeat of itself.
        group = group.take(pa.array(np.unique(group.column("node").to_numpy(), return_index=True)[1]))
        group = group.sort_by([("id", "ascending"), ("line", "ascending"), ("node", "ascending")])
        found = later_matches([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group.column("tokens")])
        give_back()
        return pa.table({"node": group.column("node").take(pa.array(found, type=pa.int64()))})

    wanted = (with_blocks(members, TOKENS_TOGETHER).groupBy(F.col("first.id").alias("__id"))
              .agg(F.collect_list(F.struct("first.line", "cell", "node", "blocks")).alias("wanted")))
    sets = (join_texts(texts.where("text IS NOT NULL"), wanted, {"__id": F.col("id")}).select("id", "text", "wanted")
            .mapInArrow(read, f"id {id_type}, line int, cell long, node long, blocks int, tokens binary"))
    return block_pairs(sets).groupBy("cell", "i", "j").applyInArrow(join_lines, "node long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    removed: str | None = None) -> DataFrame:
    """All rows, their texts without the lines that repeat earlier ones.

    Texts that lose nothing stay as they are, null and empty ones included; a
    text of which no line is left becomes empty.  With ``removed``, that
    column has the numbers of the lines taken out.
    """
    gone = (repeated_lines(docs, id_col, text_col)
            .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
            .agg(F.sort_array(F.collect_set("line")).alias("__gone")))  # at most one per line of a document
    joined = join_texts(docs, gone, {"__id": F.col(f"`{id_col}`"), "__version": F.xxhash64(f"`{text_col}`")}, "left")
    kept = F.expr("array_join(filter(transform(split(__text, '\n'), (l, i) -> IF(array_contains(__gone, i), NULL, l)),"
                  " l -> l IS NOT NULL), '\n')")
    text = F.when(F.col("__gone").isNull(), F.col("__text")).otherwise(kept)
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        columns.append(F.coalesce("__gone", F.array().cast("array<int>")).alias(removed))
    return joined.withColumn("__text", F.col(f"`{text_col}`")).select(*columns)
