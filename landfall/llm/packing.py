"""Pack tokenised documents into sequences of one fixed length, by patterns of lengths.

Only the histogram of piece lengths is planned, so planning costs the same for
any number of documents.  Patterns of up to three lengths that fill a sequence
exactly get repeat counts by non-negative least squares against the histogram;
the counts are rounded, and best fit packs what is left over.  The plan says
which ranks of each length go where, and every piece looks its place up.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.cells import slices
from landfall.llm.memory import give_back
from landfall.llm.numbering import number_within

END_OF_DOCUMENT = 2
SOLVER_STEPS = 600


def token_pieces(docs: DataFrame, size: int, definition: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise every text, end it with ``END_OF_DOCUMENT`` and cut it into pieces of at most ``size`` ids.

    Only longer documents are cut; their first piece takes the remainder and
    all others are full.  A null text is an empty one and gives a piece of
    one id.  Returns the id, piece, start, length and ids_crc32.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file, whatever the input
    id_type = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.Encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encoder.encode(part.column("text"), END_OF_DOCUMENT)
                lengths = np.diff(bounds)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = lengths[row] - (pieces[row] - 1 - piece) * size  # all pieces but the first are full
                starts = np.where(piece == 0, 0, ends - size)
                data = memoryview(ids.astype("<u4")).cast("B")
                firsts, lasts = 4 * (bounds[row] + starts), 4 * (bounds[row] + ends)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(firsts.tolist(), lasts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(ends - starts),
                     pa.array(crc, type=pa.int64())], names=[id_col, "piece", "start", "length", "ids_crc32"])
        del encoder  # a tokenizer takes much memory, and workers live on after a task
        give_back()

    chosen = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return chosen.mapInArrow(cut, f"`{id_col}` {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def length_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` with up to three of the given lengths; unused places are 0."""
    present = np.zeros(size + 1, dtype=bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(np.flatnonzero(present), np.flatnonzero(present), indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    found = present[c]
    return np.column_stack([a[found], b[found], c[found]])


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative repeats per pattern whose lengths together come closest to ``histogram``.

    Accelerated projected gradient steps on the least-squares error; a
    pattern's column of the matrix is its three lengths, so no matrix is kept.
    """
    size = len(histogram)

    def lengths_of(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], weights=repeats, minlength=size) for k in range(3))
        total[0] = 0
        return total

    def per_pattern(values: np.ndarray) -> np.ndarray:
        return values[patterns[:, 0]] + values[patterns[:, 1]] + values[patterns[:, 2]]

    top = np.ones(len(patterns))
    norm = 1.0
    for _ in range(30):  # the largest eigenvalue bounds the step
        top = per_pattern(lengths_of(top))
        norm = np.linalg.norm(top)
        top /= norm
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        error = lengths_of(ahead) - histogram
        error[0] = 0
        following = np.maximum(0, ahead - per_pattern(error) / (1.05 * norm))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / next_pace * (following - repeats)
        repeats, pace = following, next_pace
    return repeats


@dataclass
class Plan:
    """Where the pieces go: for the ranks of one length from ``first_rank`` on, the sequence and the offset."""
    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by their length and their rank among equal lengths."""
        row = np.searchsorted(self._keys(self.length, self.first_rank), self._keys(lengths, ranks), side="right") - 1
        return self.first_sequence[row] + ranks - self.first_rank[row], self.offset[row]

    @staticmethod
    def _keys(lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return (lengths.astype(np.int64) << 46) + ranks


def make_plan(histogram: np.ndarray, size: int) -> Plan:
    """Plan sequences for ``histogram[n]`` pieces of each length n from 1 to ``size``."""
    left = histogram.astype(np.int64).copy()
    bins: list[tuple[int, tuple[int, ...]]] = []  # (how many sequences, the lengths in each)
    if left[size]:
        bins.append((int(left[size]), (size,)))
        left[size] = 0
    patterns = length_patterns(np.flatnonzero(left), size)
    if len(patterns):
        repeats = repeat_counts(patterns, left.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            wanted = int(repeats[k] + 0.5)
            if not wanted:
                break
            chosen = tuple(int(n) for n in patterns[k] if n)
            times = min(wanted, *(int(left[n]) // chosen.count(n) for n in chosen))
            if times:
                bins.append((times, chosen))
                for n in chosen:
                    left[n] -= times
    bins += best_fit(left, size)

    rows, used, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for times, chosen in bins:
        offset = 0
        for n in chosen:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Plan(table[:, 0], table[:, 1], table[:, 2], table[:, 3], sequence)


def best_fit(left: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit, longest first, on counts of equal lengths and equally filled sequences at once."""
    open_bins: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    gaps: list[int] = []  # sorted free spaces of the open sequences

    def put(times: int, chosen: tuple[int, ...], gap: int) -> None:
        if gap not in open_bins:
            open_bins[gap] = []
            bisect.insort(gaps, gap)
        open_bins[gap].append((times, chosen))

    for n in map(int, np.flatnonzero(left)[::-1]):
        count = int(left[n])
        while count:
            at = bisect.bisect_left(gaps, n)
            if at == len(gaps):
                gap, times, chosen = size, count, ()
            else:
                gap = gaps[at]
                times, chosen = open_bins[gap].pop()
                if not open_bins[gap]:
                    del open_bins[gap], gaps[at]
            each = min(gap // n, count)
            filled = min(times, count // each)
            put(filled, chosen + (n,) * each, gap - n * each)
            if chosen and times > filled:
                put(times - filled, chosen, gap)
            count -= filled * each
    return [b for group in open_bins.values() for b in group]


def pack_documents(docs: DataFrame, size: int, definition: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the plan finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and
    ``offset`` (gapless from 0 within a sequence).  Repeated rows are packed
    each on their own; an empty table gives no rows.
    """
    pieces = number_within(token_pieces(docs, size, definition, id_col, text_col), "length", "rank")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        histogram[row["length"]] = row["count"]
    plan = docs.sparkSession.sparkContext.broadcast(make_plan(histogram, size))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = plan.value.place(lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    return (pieces.withColumn("place", place("length", "rank"))
            .select(F.col(f"`{id_col}`"), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
