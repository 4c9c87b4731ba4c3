"""Stable shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard: no ring, table or
coordination.  Going from n to n + 1 shards moves only the rows that land in
the new shard, about one in n + 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.numbering import number_within
from landfall.llm.words import mix


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key.

    A key jumps forward through ever larger shard counts, steered by its own
    pseudo-random sequence; the last jump below ``shards`` is its shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    target = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target[moving] = np.floor((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def with_shard(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the integer column ``name``, the shard of each row's ``key``.

    Keys count by their text form, so a key keeps its shard when its column
    changes from int to long or string.  Equal keys share a shard, and so do
    all null keys.  A column ``name`` that exists already is replaced.
    """
    @F.arrow_udf("int")
    def shard_of(hashed: pa.Array) -> pa.Array:
        keys = mix(hashed.to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.array(jump_hash(keys, shards).astype(np.int32))

    return df.withColumn(name, shard_of(F.xxhash64(F.col(f"`{key}`").cast("string"))))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards, with its place inside it.

    Returns per row: the id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard`` (the shard once there is one more).  A null text counts as
    empty; repeated rows get slots of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = with_shard(with_shard(rows, id_col, shards), id_col, shards + 1, "grown_shard")
    return number_within(rows, "shard", "slot")
