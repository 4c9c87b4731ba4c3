"""Run-dated outputs: cleaned snapshots and job reports.

Each run writes under ``<base>/<name>/run_date=YYYY-MM-DD``.  Only that leaf is
overwritten, so earlier dates stay untouched.  The ``run_date`` column is also
kept inside the files: reading the base path would replace it with the folder
value, so validation always reads the leaf.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.csv import WRITE_OPTIONS


def run_path(base: str, name: str, run_date: dt.date) -> str:
    return f"{base.rstrip('/')}/{name}/run_date={run_date.isoformat()}"


def write_snapshot(df: DataFrame, store: str, name: str, run_date: dt.date, fmt: str = "parquet") -> str:
    """Write a cleaned table for one run date, replacing only that date.

    The overwrite removes everything a stopped earlier attempt left in the
    leaf, and the output committer publishes files only when the job commits.
    """
    path = run_path(store, name, run_date)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_snapshot(spark: SparkSession, store: str, name: str, run_date: dt.date, fmt: str = "parquet") -> DataFrame:
    path = run_path(store, name, run_date)
    if fmt == "csv":
        from landfall.sources.csv import READ_OPTIONS
        return spark.read.options(**READ_OPTIONS).option("multiLine", "true").csv(path)
    return spark.read.format(fmt).load(path)


def write_report(df: DataFrame, reports: str, name: str, run_date: dt.date) -> str:
    """Write a job report as one headed CSV file, replacing only that date.

    Reports hold one row per file, column or rule, so a single file is small.
    """
    path = run_path(reports, name, run_date)
    df.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_report(spark: SparkSession, reports: str, name: str, run_date: dt.date, schema: T.StructType) -> DataFrame:
    """Read a written report back with its declared schema."""
    from landfall.sources.csv import READ_OPTIONS
    return (spark.read.options(**READ_OPTIONS)
            .option("multiLine", "true")
            .option("timestampFormat", WRITE_OPTIONS["timestampFormat"])
            .schema(schema)
            .csv(run_path(reports, name, run_date)))


def read_report_history(spark: SparkSession, reports: str, name: str, schema: T.StructType) -> DataFrame:
    """All stored runs of a report; ``run_date`` comes from the folder names."""
    from landfall.sources.csv import READ_OPTIONS
    full = T.StructType(list(schema.fields) + [T.StructField("run_date", T.DateType(), True)])
    return (spark.read.options(**READ_OPTIONS)
            .option("multiLine", "true")
            .option("timestampFormat", WRITE_OPTIONS["timestampFormat"])
            .schema(full)
            .csv(f"{reports.rstrip('/')}/{name}"))
