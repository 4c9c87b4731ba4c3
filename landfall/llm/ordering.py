"""Places and chained hashes within ordered groups, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.scratch import stored

BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
_PART, _CONTINUES = "__part", "__continues"


def powers(base: int, count: int) -> np.ndarray:
    """The powers 0 to ``count`` - 1 of an odd number, modulo 2**64."""
    steps = np.full(count, base % _MODULUS, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _chain(hashes: np.ndarray, places: np.ndarray, before: int) -> np.ndarray:
    """``chain = chain * BASE + hash`` row after row, from 0 at every place 1; ``before`` is the chain so far."""
    ahead = powers(BASE, len(hashes) + 1)
    back = powers(pow(BASE, -1, _MODULUS), len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * back[1:], dtype=np.uint64)])
    starts = np.maximum(np.arange(len(hashes)) - places + 1, 0)  # where the group begins in this batch
    chained = (sums[1:] - sums[starts]) * ahead[1:]
    held_over = places > np.arange(len(hashes)) + 1
    return chained + np.where(held_over, np.uint64(before) * ahead[1:], np.uint64(0))


def in_order(df: DataFrame, group: str, order: Sequence[str], place: str = "place",
             chained: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... in the given order (nulls first), as ``place``.

    Each long column in ``chained`` becomes a hash of its values from the
    group's first row up to this one, which depends on their order.  Rows are
    sorted over all tasks by ranges, so a group may hold most of the table; it
    then runs on from task to task, and one row per task carries it over.
    Rows without a group are left out.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, count, chains, first = None, 0, [0] * len(chained), True
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group)
            fresh = np.ones(batch.num_rows, dtype=bool)
            fresh[1:] = pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)
            fresh[0] = last is None or groups[0] != last
            rows = np.arange(batch.num_rows)
            begins = np.maximum.accumulate(np.where(fresh, rows, -count))
            places = rows - begins + 1
            first_group = np.logical_not(np.logical_or.accumulate(fresh)) if last is not None else np.cumsum(fresh) == 1
            continues = first_group & first
            first = first and bool(continues[-1])
            made = []
            for k, name in enumerate(chained):
                values = batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64)
                made.append(_chain(values, places, chains[k]))
                chains[k] = int(made[-1][-1])
            last, count = groups[-1], int(places[-1])
            columns = [pa.array(made[chained.index(c)].view(np.int64)) if c in chained else batch.column(c)
                       for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(places), pa.array(np.full(batch.num_rows, part, dtype=np.int32)), pa.array(continues)],
                names=[*batch.schema.names, place, _PART, _CONTINUES])

    keys = [F.col(f"`{c}`").asc_nulls_first() for c in (group, *order)]
    schema = T.StructType([*df.schema.fields, T.StructField(place, T.LongType()), T.StructField(_PART, T.IntegerType()),
                           T.StructField(_CONTINUES, T.BooleanType())])
    numbered = stored(df.where(F.col(f"`{group}`").isNotNull()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                      .mapInArrow(number, schema), "in-order")
    carried = _carried(numbered, group, place, chained)
    if not carried:
        return numbered.drop(_PART, _CONTINUES)

    @F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in (place, *chained)]))
    def go_on(part: pa.Array, continues: pa.Array, places: pa.Array, *chains: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        found = [np.array(c.to_numpy(zero_copy_only=False)) for c in (pa.array(places), *chains)]
        parts = np.where(continues.to_numpy(zero_copy_only=False), part.to_numpy(zero_copy_only=False), -1)
        for number in set(np.unique(parts).tolist()) & set(carried):
            rows = np.flatnonzero(parts == number)
            count, *before = carried[number]
            found[0][rows] += count
            for values, start in zip(found[1:], before):
                steps = powers(BASE, int(places[rows].max()) + 1)[places[rows]]
                values[rows] = (values[rows].view(np.uint64) + np.uint64(start) * steps).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(v) for v in found], names=[place, *chained])

    moved = numbered.withColumn("__on", go_on(_PART, _CONTINUES, place, *chained))
    return moved.select(*[F.col(f"__on.{c}").alias(c) if c == place or c in chained else F.col(f"`{c}`")
                          for c in (*df.columns, place)])


def _carried(numbered: DataFrame, group: str, place: str, chained: Sequence[str]) -> dict[int, tuple[int, ...]]:
    """For each task that goes on with the last group of the one before: the place and chains reached there."""
    summary = (numbered.groupBy(_PART)
               .agg(F.min(f"`{group}`").alias("low"),
                    F.max(F.struct(F.col(f"`{group}`").alias("group"), F.col(place).alias("place"),
                                   *[F.col(f"`{c}`").alias(f"chain{k}") for k, c in enumerate(chained)])).alias("high"))
               .orderBy(_PART).collect())  # one row per task
    found: dict[int, tuple[int, ...]] = {}
    reached, last = (0,) * (1 + len(chained)), None
    for row in summary:
        high = row["high"]
        state = (high["place"], *(high[f"chain{k}"] % _MODULUS for k in range(len(chained))))
        if last is not None and row["low"] == last:
            found[row[_PART]] = reached
            if high["group"] == last:  # the whole task has one group
                step = pow(BASE, state[0], _MODULUS)
                state = (state[0] + reached[0], *((s + r * step) % _MODULUS for s, r in zip(state[1:], reached[1:])))
        reached, last = state, high["group"]
    return found
