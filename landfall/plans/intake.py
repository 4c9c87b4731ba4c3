"""The five intake jobs and the run that chains them.

Each job takes a landing folder of headed CSV files, a run date and a run
timestamp, writes its report under ``<reports>/<report>/run_date=D`` and
returns the report as read back from storage.  Jobs build one plan over all
tables (a union of per-table aggregates), so the tables are processed by one
Spark job in parallel rather than one after another.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contracts as C
from landfall import schemas
from landfall.functions.metrics import status_of
from landfall.operators import clean as clean_ops
from landfall.operators import inventory as inventory_ops
from landfall.operators import profile as profile_ops
from landfall.operators import quality as quality_ops
from landfall.operators import recheck
from landfall.operators import validate as validate_ops
from landfall.sources import files
from landfall.sources.csv import (
    FILE_COL, ORD_COL, names_spanning_lines, read_header, read_in_file_order, read_landed_csv, with_csv_nulls,
)
from landfall.sources.sinks import read_report, read_snapshot, run_path, write_report, write_snapshot

# Snapshot storage format.
SNAPSHOT_FORMAT = "parquet"


def spanning_names(spark: SparkSession, entries) -> set[str]:
    """The landed files with records that span lines."""
    return names_spanning_lines(spark, [e.path for e in entries if e.size > 0])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_landed(spark: SparkSession, path: str, header: list[str], multiline: bool = True) -> DataFrame:
    """A landed file as text with missing tokens as null."""
    return with_csv_nulls(read_landed_csv(spark, path, multiline, columns=header))


# --- inventory -----------------------------------------------------------------

def inventory_job(spark: SparkSession, landing: str, reports: str, run_date: dt.date, run_ts: dt.datetime,
                  contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    """Inventory every CSV file directly in ``landing``."""
    landed = files.list_landed_csv(spark, landing)
    report = inventory_ops.inventory(spark, landed, run_ts, spanning_names(spark, landed))
    write_report(report, reports, schemas.INVENTORY_REPORT, run_date)
    return read_report(spark, reports, schemas.INVENTORY_REPORT, run_date, schemas.INVENTORY)


# --- profile -------------------------------------------------------------------

def profile_frames(spark: SparkSession, landing: str, run_ts: dt.datetime,
                   contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    """Profile rows of every column of every landed CSV file (known or not).

    All files feed one aggregate pipeline; a header-only or zero-byte file
    still lists its columns (with zero rows).
    """
    inputs, empty = [], []
    landed = files.list_landed_csv(spark, landing)
    spanning = spanning_names(spark, landed)
    for e in landed:
        header = read_header(spark, e.path) if e.size > 0 else []
        if not header:
            continue
        df = with_csv_nulls(read_in_file_order(spark, e.path, e.name in spanning, header), keep=(FILE_COL,))
        # One landed file: its splits are read in offset order, so the scan
        # position alone orders its rows.
        inputs.append(profile_ops.ProfileInput(e.name, df, (FILE_COL, ORD_COL), single_file=True))
    if not inputs:
        return spark.createDataFrame(empty, schemas.PROFILE)
    return profile_ops.profile_text_tables(inputs, run_ts)


def profile_job(spark: SparkSession, landing: str, reports: str, run_date: dt.date, run_ts: dt.datetime,
                contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    report = profile_frames(spark, landing, run_ts, contract)
    write_report(report, reports, schemas.PROFILE_REPORT, run_date)
    return read_report(spark, reports, schemas.PROFILE_REPORT, run_date, schemas.PROFILE)


# --- raw quality ---------------------------------------------------------------

def quality_frames(spark: SparkSession, landing: str, run_ts: dt.datetime,
                   contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    if not files.path_exists(spark, landing):
        raise FileNotFoundError(f"landing folder not found: {landing}")
    landed = {e.name: e for e in files.list_entries(spark, landing) if not e.is_dir}
    tables, headers = {}, {}
    spanning = spanning_names(spark, [landed[t.file_name] for t in contract.tables if t.file_name in landed])
    for t in contract.tables:
        e = landed.get(t.file_name)
        if e is None:
            continue
        header = read_header(spark, e.path) if e.size > 0 else []
        headers[t.name] = header
        if header:
            tables[t.name] = load_landed(spark, e.path, header, e.name in spanning)
        else:
            tables[t.name] = spark.createDataFrame([], "__empty string").drop("__empty")
    return quality_ops.quality_report(spark, contract, tables, headers, run_ts)


def quality_job(spark: SparkSession, landing: str, reports: str, run_date: dt.date, run_ts: dt.datetime,
                contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    """Check the landed files against the contract's presence and value rules.

    Failed checks are report rows; they never fail the job.
    """
    report = quality_frames(spark, landing, run_ts, contract)
    write_report(report, reports, schemas.QUALITY_REPORT, run_date)
    return read_report(spark, reports, schemas.QUALITY_REPORT, run_date, schemas.QUALITY)


# --- cleaning ------------------------------------------------------------------

def clean_one(spark: SparkSession, raw: DataFrame, table: C.TableContract, store: str,
              run_date: dt.date, run_ts: dt.datetime, source_file: str | None = None) -> tuple:
    """Clean one table into its snapshot and return its summary row values."""
    frame, obs, n_ts, n_num = clean_ops.observed_clean(
        raw, table, run_date, run_ts, f"clean_{table.name}_{run_date.isoformat()}", source_file)
    write_snapshot(frame, store, table.output_name, run_date, SNAPSHOT_FORMAT)
    m = obs.get
    return (source_file or table.file_name, table.output_name, int(m["rows"]), len(frame.columns),
            n_ts, n_num, int(m["invalid_timestamp"]), int(m["invalid_numeric"]), run_ts)


def cleaning_job(spark: SparkSession, landing: str, store: str, reports: str, run_date: dt.date,
                 run_ts: dt.datetime, contract: C.Contract = C.MARKETPLACE, parallelism: int = 16) -> DataFrame:
    """Clean every contract table into ``<store>/<table>_clean/run_date=D``.

    All inputs must exist before the first write.  Snapshots are written
    concurrently; each write overwrites only its own date.
    """
    entries = {e.name: e for e in files.list_entries(spark, landing) if not e.is_dir}
    missing = [t.file_name for t in contract.tables if t.file_name not in entries]
    if missing:
        raise FileNotFoundError(f"missing landed files: {', '.join(missing)}")

    spanning = spanning_names(spark, [entries[t.file_name] for t in contract.tables])

    def work(t: C.TableContract):
        e = entries[t.file_name]
        header = read_header(spark, e.path)
        raw = load_landed(spark, e.path, header, e.name in spanning)
        return clean_one(spark, raw, t, store, run_date, run_ts)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(contract.tables)))) as pool:
        rows = list(pool.map(work, contract.tables))
    summary = spark.createDataFrame(rows, schemas.CLEANING)
    write_report(summary, reports, schemas.CLEANING_REPORT, run_date)
    return read_report(spark, reports, schemas.CLEANING_REPORT, run_date, schemas.CLEANING)


def checks_on_cleaned(spark: SparkSession, landing: str, store: str, run_date: dt.date,
                      contract: C.Contract = C.MARKETPLACE, parallelism: int = 16) -> DataFrame:
    """The value rules on the stored snapshots of ``run_date``, beside their results on the landed files.

    Tables are checked concurrently.  Failed checks are rows; they never fail the job.
    """
    tables = [t for t in contract.tables if contract.rules_for(t.name)]
    spanning = names_spanning_lines(spark, [f"{landing.rstrip('/')}/{t.file_name}" for t in tables])

    def one(t: C.TableContract) -> DataFrame:
        path = f"{landing.rstrip('/')}/{t.file_name}"
        landed = load_landed(spark, path, read_header(spark, path), t.file_name in spanning)
        return recheck.checks_before_and_after(landed, snapshot(spark, store, t, run_date), t, contract.rules_for(t.name))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        parts = list(pool.map(one, tables))
    return _union(parts).select(
        "rule_id", "source_file", "column_name", "rule_type", "severity", "raw_failed_count", "failed_count", "total_count",
        status_of("failed_count").alias("status"), "nulled_count", "fixed_count")


# --- validation ----------------------------------------------------------------

def validation_frames(spark: SparkSession, landing: str, store: str, run_date: dt.date, run_ts: dt.datetime,
                      contract: C.Contract = C.MARKETPLACE, parallelism: int = 16) -> DataFrame:
    """Validation rows for every contract table; tables are checked concurrently."""
    entries = {e.name: e for e in files.list_entries(spark, landing) if not e.is_dir}

    spanning = spanning_names(spark, [entries[t.file_name] for t in contract.tables if t.file_name in entries])

    def one(i_t):
        i, t = i_t
        seq0 = i * 100
        raw_path = f"{landing.rstrip('/')}/{t.file_name}"
        clean_path = run_path(store, t.output_name, run_date)
        raw_ok = t.file_name in entries
        clean_ok = files.has_data_files(spark, clean_path)
        rows = validate_ops.existence_rows(seq0, t.file_name, t.output_name, raw_path, clean_path,
                                           raw_ok, clean_ok)
        if not (raw_ok and clean_ok):
            return rows
        try:
            cleaned = spark.read.format(SNAPSHOT_FORMAT).load(clean_path)
            if not cleaned.columns:
                raise ValueError("no columns")
            facts = validate_ops.snapshot_facts(cleaned, t.file_name, run_date)
        except Exception as exc:  # an unreadable snapshot is a FAIL row, not a job failure
            error = str(exc).strip() or type(exc).__name__
            return rows + [validate_ops.unreadable_row(seq0 + 2, t.file_name, t.output_name, error)]
        e = entries[t.file_name]
        header = read_header(spark, e.path) if e.size > 0 else []
        raw_rows = read_landed_csv(spark, e.path, e.name in spanning, columns=header).count() if header else 0
        return rows + validate_ops.content_checks(seq0 + 2, t.file_name, t.output_name, raw_rows, facts)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(contract.tables)))) as pool:
        rows = [r for rs in pool.map(one, enumerate(contract.tables)) for r in rs]
    return validate_ops.score(validate_ops.report_rows(spark, rows), run_ts)


def validation_job(spark: SparkSession, landing: str, store: str, reports: str, run_date: dt.date,
                   run_ts: dt.datetime, contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    """Reconcile the stored snapshots of ``run_date`` with their raw files."""
    report = validation_frames(spark, landing, store, run_date, run_ts, contract)
    write_report(report, reports, schemas.VALIDATION_REPORT, run_date)
    return read_report(spark, reports, schemas.VALIDATION_REPORT, run_date, schemas.VALIDATION)


# --- the whole run ---------------------------------------------------------------

def intake_run(spark: SparkSession, landing: str, store: str, reports: str, run_date: dt.date,
               run_ts: dt.datetime, contract: C.Contract = C.MARKETPLACE) -> DataFrame:
    """Inventory, profile, quality, cleaning and validation, in that order.

    Returns one row per job with its report's row count and FAIL rows.  Failed
    quality checks do not stop cleaning; validation reads what cleaning wrote.
    """
    reports_by_job = [
        ("inventory", inventory_job(spark, landing, reports, run_date, run_ts, contract)),
        ("profile", profile_job(spark, landing, reports, run_date, run_ts, contract)),
        ("quality", quality_job(spark, landing, reports, run_date, run_ts, contract)),
        ("cleaning", cleaning_job(spark, landing, store, reports, run_date, run_ts, contract)),
        ("validation", validation_job(spark, landing, store, reports, run_date, run_ts, contract)),
    ]
    parts = []
    for job, rep in reports_by_job:
        failed = F.count_if(F.col("status") == "FAIL") if "status" in rep.columns else F.lit(0)
        parts.append(rep.agg(F.count(F.lit(1)).alias("report_rows"), failed.cast("bigint").alias("failed_rows"))
                     .select(F.lit(job).alias("job"), "report_rows", "failed_rows"))
    return _union(parts)


def snapshot(spark: SparkSession, store: str, table: C.TableContract, run_date: dt.date) -> DataFrame:
    """A stored cleaned snapshot, read from its run-date leaf."""
    return read_snapshot(spark, store, table.output_name, run_date, SNAPSHOT_FORMAT)
