"""Work folders in the shared location the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_path(spark: SparkSession, tag: str) -> str:
    """A new, unique path under the session's checkpoint folder.

    The folder is shared by the whole cluster, so executors and the driver
    see the same files.  Where the setting is missing, a session on one
    machine (master ``local``) gets a temporary folder of its own, and a
    session on a cluster an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it names the shared work folder")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/landfall-{tag}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, tag: str) -> DataFrame:
    """``df`` written to a new work folder and read back.

    Cuts the plan and its lineage: what follows reads files that every
    executor can reach, however many executors are lost meanwhile, and the
    optimiser knows the table's size.
    """
    path = work_path(df.sparkSession, tag)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
