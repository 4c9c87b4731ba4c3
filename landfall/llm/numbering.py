"""Gapless numbers within groups, without moving the rows or gathering a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.scratch import stored

_PART, _RANK = "__part", "__rank"


def number_within(df: DataFrame, group: str, number: str) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each value of the integer column ``group``.

    ``group`` has few distinct values, none of them null (shards, lengths);
    one of them may hold most rows.  Each task numbers the rows it already
    has, one row per task and group is counted up over the tasks, and the sums
    are added.  The rows are stored in between, so the numbers stay the same
    when a lost task runs again.
    """
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            order = np.argsort(groups, kind="stable")
            values, first, counts = np.unique(groups[order], return_index=True, return_counts=True)
            before = np.array([seen.get(int(v), 0) for v in values], dtype=np.int64)
            ranks = np.empty(len(groups), dtype=np.int64)
            ranks[order] = np.arange(len(groups)) - np.repeat(first - before, counts)
            for v, n in zip(values, counts):
                seen[int(v)] = seen.get(int(v), 0) + int(n)
            columns = [*batch.columns, pa.array(np.full(len(groups), part, dtype=np.int32)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, _PART, _RANK])

    schema = T.StructType([*df.schema.fields, T.StructField(_PART, T.IntegerType()), T.StructField(_RANK, T.LongType())])
    ranked = stored(df.mapInArrow(rank, schema), "numbered")
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy(group, _PART).agg(F.count("*").alias("__n"))
               .select(group, _PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    return (ranked.join(offsets, [group, _PART])
            .select(*df.columns, (F.col("__before") + F.col(_RANK)).alias(number)))
