"""A folder of stored tables, one ``NAME.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_FILE = "__file"
ROW_INDEX = "__row"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_stored_order(df: DataFrame) -> DataFrame:
    """Attach the stored row order: file path and row index inside the file.

    Sorting by both gives the order in which the rows were written.
    """
    return df.select(
        F.col("_metadata.file_path").alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
