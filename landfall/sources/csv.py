"""Landed CSV files: headed, comma-separated UTF-8, quoted with doubled quotes.

Files are read as text columns named by their header.  Values may hold line
breaks.  Which files have such values is read off the quotes beforehand; where
they are large, their records are found first (see ``records``), so that every
large file is split across tasks.
"""

from __future__ import annotations

import csv
import os
import shutil
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import col_of, csv_nulls
from landfall.sources import files
from landfall.sources.records import PLACE_COL, parse_records

# Files up to this size are parsed by one task where records may span lines.
WHOLE_BYTES = 64 << 20

# Reader options that keep the file's text byte for byte: no trimming, doubled
# quotes as escapes, records spanning lines.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer options for the same dialect: header, doubled quotes, spaces kept,
# nulls as empty fields, empty strings as "".
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

# Order columns attached at the scan so that "first appearance" survives shuffles.
FILE_COL = "__file"
ORD_COL = "__ord"

_spanning: dict[tuple, bool] = {}  # by session and file version


def csv_reader(spark: SparkSession, multiline: bool = True):
    return spark.read.options(**READ_OPTIONS).option("multiLine", "true" if multiline else "false")


def names_spanning_lines(spark: SparkSession, paths: list[str]) -> set[str]:
    """The names of the files in which some record runs over more than one line.

    A record spans lines exactly if some line has an odd number of quotes: each
    quoted value adds two, and each doubled quote in it two more.  All files are
    searched by one job, in splits, and once in a session as long as they don't
    change.
    """
    versions = {path: (spark.sparkContext.applicationId, files.version(spark, path)) for path in paths}
    unread = [path for path, version in versions.items() if version not in _spanning]
    if unread:
        found = _search_spanning(spark, unread)
        _spanning.update({versions[path]: _name(path) in found for path in unread})
    return {_name(path) for path, version in versions.items() if _spanning[version]}


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _search_spanning(spark: SparkSession, paths: list[str]) -> set[str]:
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = spark.read.text(paths).where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("name")).distinct()
    return {row["name"] for row in found.collect()}  # one row per file at most


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header record of one CSV file; [] for an empty file.

    Only the first record is read, through the file system, so no Spark job
    runs.  A header whose quoted names hold line breaks is read to its end.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).getLen() == 0:
        return []
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        text = reader.readLine() or ""
        while text.count('"') % 2 == 1:
            more = reader.readLine()
            if more is None:
                break
            text += "\n" + more
    finally:
        reader.close()
    text = text.lstrip("\ufeff")
    if not text:
        return []
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))


def read_landed_csv(spark: SparkSession, path: str, multiline: bool = True,
                    columns: list[str] | None = None) -> DataFrame:
    """All columns as text, exactly as written (no null tokens applied).

    With ``columns`` the header names are known and are bound as an explicit
    schema, which skips a header pass over the file.
    """
    records = _large_records(spark, path, multiline, columns)
    if records is not None:
        return records.drop(PLACE_COL)
    reader = csv_reader(spark, multiline)
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        reader = reader.schema(schema)
    return reader.csv(path)


def read_in_file_order(spark: SparkSession, path: str, multiline: bool, columns: list[str]) -> DataFrame:
    """:func:`read_landed_csv` with the order columns of :func:`with_file_order`."""
    records = _large_records(spark, path, multiline, columns)
    if records is None:
        return with_file_order(read_landed_csv(spark, path, multiline, columns))
    return records.select(F.lit(path).alias(FILE_COL), F.col(PLACE_COL).alias(ORD_COL), *[col_of(c) for c in columns])


def _large_records(spark: SparkSession, path: str, multiline: bool, columns: list[str] | None) -> DataFrame | None:
    if not multiline or columns is None or files.version(spark, path)[1] <= WHOLE_BYTES:
        return None
    return parse_records(spark, path, columns, READ_OPTIONS)


def with_csv_nulls(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Empty cells and untrimmed missing tokens become null, in every text column."""
    return df.select(*[
        col_of(f.name) if f.name in keep or not isinstance(f.dataType, T.StringType)
        else csv_nulls(f.name).alias(f.name)
        for f in df.schema.fields
    ])


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach (split, position) taken at the scan; sorting by both is file order.

    ``__file`` names the file and the byte offset where the task's split of
    it starts, so it sorts in file order; inside a split, rows are read front
    to back by one task, so a monotonically increasing id taken before any
    shuffle grows with the position.
    """
    split = F.concat(F.col("_metadata.file_path"), F.lit("#"),
                     F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"))
    return df.select(
        split.alias(FILE_COL),
        F.monotonically_increasing_id().alias(ORD_COL),
        *[col_of(c) for c in df.columns],
    )


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "overwrite") -> None:
    """Write a headed CSV in the landed dialect."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_csv_file(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the one headed file ``folder/name``, which must not exist, and return its path.

    Where the file system takes writes at any place of a file, as local and
    mounted ones do, each task writes its rows to a file of its own, and tasks
    then copy these to their places.  Elsewhere one task writes all rows.
    """
    spark = df.sparkSession
    target, parts = f"{folder.rstrip('/')}/{name}", f"{folder.rstrip('/')}/_parts_{uuid.uuid4().hex[:12]}"
    joined = f"{parts}/joined"
    local = files.local_path(spark, joined)
    if local is None:
        write_csv(df, parts)
        joined = next(e.path for e in files.list_entries(spark, parts) if e.name.startswith("part-"))
    else:
        df.write.options(**WRITE_OPTIONS).option("header", "false").csv(parts)
        with open(local, "x", encoding="utf-8", newline="") as out:
            csv.writer(out, lineterminator="\n").writerow(df.columns)
        place, pieces = os.path.getsize(local), []
        for e in files.list_entries(spark, parts):  # by name, which is the order of the rows
            if e.name.startswith("part-"):
                pieces.append((files.local_path(spark, e.path), place))
                place += e.size

        def copy(piece: tuple[str, int]) -> None:
            with open(piece[0], "rb") as rows, open(local, "r+b") as out:
                out.seek(piece[1])
                shutil.copyfileobj(rows, out, 1 << 20)

        if pieces:
            spark.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)
    files.rename(spark, joined, target)  # whole, as others may watch the folder
    files.delete_own(spark, parts)
    return target
