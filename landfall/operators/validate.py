"""Post-clean validation: reconcile each stored snapshot with its raw file.

Per table, in order: raw file exists, cleaned snapshot exists, snapshot is
readable, row counts match, snapshot is not empty, lineage columns exist,
``run_date`` values match, ``source_file_name`` values match.  A missing file
stops after the two existence rows; an unreadable snapshot after three.

The snapshot is read back from storage, never taken from the cleaning plan.
Each side is reduced to one row by a single aggregate (the snapshot's also
hashes every column, which proves it decodes), so a table costs one pass per
side; the check rows are built from those two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import contracts as C
from landfall import schemas
from landfall.functions.metrics import status_of

RAW_EXISTS = "raw_file_exists"
CLEAN_EXISTS = "cleaned_file_exists"
READABLE = "cleaned_file_readable"
ROW_COUNT = "row_count_matches"
NOT_EMPTY = "cleaned_file_not_empty"
METADATA = "metadata_columns_exist"
RUN_DATE = "run_date_values_match"
SOURCE_NAME = "source_file_name_values_match"

# Check id prefix per check type.
PREFIX = {
    RAW_EXISTS: "DQ_RAW_EXISTS_",
    CLEAN_EXISTS: "DQ_CLEAN_EXISTS_",
    READABLE: "DQ_CLEAN_READABLE_",
    ROW_COUNT: "DQ_CLEAN_ROW_COUNT_",
    NOT_EMPTY: "DQ_CLEAN_NOT_EMPTY_",
    METADATA: "DQ_CLEAN_METADATA_COLUMNS_",
    RUN_DATE: "DQ_CLEAN_RUN_DATE_VALUES_",
    SOURCE_NAME: "DQ_CLEAN_SOURCE_FILE_VALUES_",
}

_ROW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("check_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("cleaned_file", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("raw_row_count", T.LongType()),
    T.StructField("cleaned_row_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("message", T.StringType()),
])


def existence_rows(seq0: int, source_file: str, cleaned_file: str,
                   raw_path: str, clean_path: str, raw_exists: bool, clean_exists: bool) -> list[tuple]:
    rows = []
    for i, (kind, exists, path) in enumerate(((RAW_EXISTS, raw_exists, raw_path),
                                              (CLEAN_EXISTS, clean_exists, clean_path))):
        check_file = source_file if kind == RAW_EXISTS else cleaned_file
        rows.append((seq0 + i, PREFIX[kind] + check_file, source_file, cleaned_file, kind, None, None,
                     0 if exists else 1, 1, "File exists" if exists else f"File is missing: {path}"))
    return rows


def unreadable_row(seq: int, source_file: str, cleaned_file: str, error: str) -> tuple:
    return (seq, PREFIX[READABLE] + cleaned_file, source_file, cleaned_file, READABLE, None, None, 1, 1,
            f"Cleaned file could not be read: {error}")


def snapshot_facts(cleaned: DataFrame, source_file: str, run_date: dt.date) -> dict:
    """Row count and lineage mismatches of a stored snapshot, in one pass.

    The pass also hashes every column, so every column is decoded: a snapshot
    that cannot be read fully raises here.
    """
    present = set(cleaned.columns)
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.max(F.xxhash64(*[F.col(f"`{c}`") for c in cleaned.columns])).alias("hash")]
    if "run_date" in present:
        aggs.append(F.count_if(~F.col("run_date").cast("string").eqNullSafe(F.lit(run_date.isoformat())))
                    .alias("bad_date"))
    if "source_file_name" in present:
        aggs.append(F.count_if(~F.col("source_file_name").cast("string").eqNullSafe(F.lit(source_file)))
                    .alias("bad_source"))
    row = cleaned.agg(*aggs).first().asDict()
    row["columns"] = list(cleaned.columns)
    return row


def content_checks(seq0: int, source_file: str, cleaned_file: str, raw_rows: int, facts: dict) -> list[tuple]:
    """The six checks that follow a successful read, as report rows."""
    c = int(facts["rows"])
    present = set(facts["columns"])
    missing = [m for m in C.LINEAGE_COLUMNS if m not in present]

    def row(seq, kind, failed, total, message):
        return (seq, PREFIX[kind] + cleaned_file, source_file, cleaned_file, kind, raw_rows, c, int(failed), int(total),
                message)

    differ = int(raw_rows != c)
    out = [
        row(seq0, READABLE, 0, 1, "clean file is readable"),
        row(seq0 + 1, ROW_COUNT, differ, 1,
            "As many cleaned rows as raw records" if not differ
            else f"{raw_rows} raw records became {c} cleaned rows"),
        row(seq0 + 2, NOT_EMPTY, int(c == 0), 1, "Cleaned file is not empty" if c else "Cleaned file is empty"),
        row(seq0 + 3, METADATA, len(missing), len(C.LINEAGE_COLUMNS),
            "All required metadata columns exist" if not missing
            else "Missing metadata columns: [" + ", ".join(f"'{m}'" for m in missing) + "]"),
    ]
    for seq, kind, col, key, ok in ((seq0 + 4, RUN_DATE, "run_date", "bad_date",
                                     "All run_date values match expected run_date"),
                                    (seq0 + 5, SOURCE_NAME, "source_file_name", "bad_source",
                                     "All source_file_name values match expected source file")):
        if col in present:
            k = int(facts[key])
            out.append(row(seq, kind, k, c, ok if k == 0 else f"{k} rows have unexpected {col} values"))
        else:
            out.append(row(seq, kind, 1, 1, f"{col} column is missing"))
    return out


def report_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _ROW)


def score(rows: DataFrame, validated_at: dt.datetime) -> DataFrame:
    return rows.orderBy("seq").select(
        "check_id", "source_file", "cleaned_file", "check_type",
        F.lit(C.ERROR).alias("severity"),
        status_of("failed_count").alias("status"),
        "raw_row_count", "cleaned_row_count", "failed_count", "total_count", "message",
        F.lit(validated_at).cast("timestamp").alias("validated_at"),
    )

