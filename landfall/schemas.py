"""Column names and types of every job report, in report order."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVENTORY = _schema(
    ("file_name", S), ("file_path", S), ("row_count", L), ("column_count", L),
    ("columns", S), ("file_size_mb", D), ("inspected_at", TS),
)

PROFILE = _schema(
    ("file_name", S), ("column_name", S), ("column_dtype", S), ("row_count", L),
    ("null_count", L), ("null_percentage", D), ("non_null_count", L),
    ("distinct_count", L), ("sample_values", S), ("profiled_at", TS),
)

QUALITY = _schema(
    ("rule_id", S), ("source_file", S), ("column_name", S), ("rule_type", S),
    ("severity", S), ("status", S), ("failed_count", L), ("total_count", L),
    ("failure_percentage", D), ("message", S), ("checked_at", TS),
)

CLEANING = _schema(
    ("source_file", S), ("output_file", S), ("row_count", L), ("column_count", L),
    ("timestamp_columns_processed", L), ("numeric_column_processed", L),
    ("invalid_timestamp_count", L), ("invalid_numeric_count", L), ("cleaned_at", TS),
)

VALIDATION = _schema(
    ("check_id", S), ("source_file", S), ("cleaned_file", S), ("check_type", S),
    ("severity", S), ("status", S), ("raw_row_count", L), ("cleaned_row_count", L),
    ("failed_count", L), ("total_count", L), ("message", S), ("validated_at", TS),
)

# Folder names of the reports under the reports base path.
INVENTORY_REPORT = "raw_inventory"
PROFILE_REPORT = "raw_profile"
QUALITY_REPORT = "data_quality"
CLEANING_REPORT = "cleaning"
VALIDATION_REPORT = "cleaning_validation"
