"""Keyed upserts: a table of current rows, kept as the batches it is made of.

Every batch is stored as it comes, one row per key, with its version
``(batch_no, file, row)``; reading keeps the newest version of each key.  So a
batch costs its own size, not the table's.  A batch counts once its write has
been committed, and is never written again after that: applying it again
changes and deletes nothing, and readers see whole batches only.  ``compact``
merges what has gathered into one state from which reading goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall.functions.keys import key_text
from landfall.operators import clean as clean_ops
from landfall.sources import files
from landfall.sources.tables import ROW_FILE, ROW_INDEX

VERSION = "__version"


def versioned_batch(batch_ordered: DataFrame, batch_no: int, table: C.TableContract, key: str) -> DataFrame:
    """Clean a batch (no lineage) and stamp each row with (batch_no, position)."""
    cols = [c for c in batch_ordered.columns if c not in (ROW_FILE, ROW_INDEX)]
    cleaned = clean_ops.clean_table(batch_ordered.select(ROW_FILE, ROW_INDEX, *cols), table,
                                    dt.date(1970, 1, 1), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return (cleaned.where(key_text(key).isNotNull())
            .select(*cols,
                    F.lit(batch_no).cast("int").alias("batch_no"),
                    F.struct(F.lit(batch_no).cast("int").alias("b"), F.col(ROW_FILE).alias("f"),
                             F.col(ROW_INDEX).alias("i")).alias(VERSION)))


def newest(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row with the highest version; partial on the map side, without a sort of the table."""
    payload = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(VERSION)).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in payload])


def upsert_batch(spark: SparkSession, table_path: str, batch_ordered: DataFrame, batch_no: int,
                 table: C.TableContract, key: str = "order_id") -> str:
    """Add batch ``batch_no`` to the table; does nothing if it is there already.

    A batch whose write was cut short has no success marker and is written anew.
    """
    out = f"{table_path.rstrip('/')}/batch={batch_no:06d}"
    if batch_no not in _committed(spark, table_path, "batch"):
        newest(versioned_batch(batch_ordered, batch_no, table, key), key).write.mode("overwrite").parquet(out)
    return out


def compact(spark: SparkSession, table_path: str, key: str = "order_id") -> str:
    """Store the newest row per key of all batches so far as one state; later reads start from it."""
    last = max(_committed(spark, table_path, "batch"))
    out = f"{table_path.rstrip('/')}/state={last:06d}"
    if last not in _committed(spark, table_path, "state"):
        newest(_versions(spark, table_path), key).write.mode("overwrite").parquet(out)
    return out


def current_state(spark: SparkSession, table_path: str, key: str = "order_id") -> DataFrame:
    """The newest row of every key, without version bookkeeping."""
    return newest(_versions(spark, table_path), key).drop(VERSION)


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest state and all batches after it."""
    states = _committed(spark, table_path, "state")
    batches = [b for b in _committed(spark, table_path, "batch") if not states or b > states[-1]]
    parts = [f"state={n:06d}" for n in states[-1:]] + [f"batch={n:06d}" for n in batches]
    if not parts:
        raise FileNotFoundError(f"no committed batch in {table_path}")
    return spark.read.parquet(*[f"{table_path.rstrip('/')}/{p}" for p in parts])


def _committed(spark: SparkSession, table_path: str, kind: str) -> list[int]:
    """Numbers of the batches or states whose write has ended (they have a success marker)."""
    return sorted(int(e.name.split("=", 1)[1]) for e in files.list_entries(spark, table_path)
                  if e.is_dir and e.name.startswith(f"{kind}=") and files.path_exists(spark, f"{e.path}/_SUCCESS"))
