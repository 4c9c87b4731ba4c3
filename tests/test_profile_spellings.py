"""Columns of numbers that are spelled in one way, and in several."""

import datetime as dt

import pytest

from landfall.operators import profile
from landfall.sources.csv import FILE_COL, ORD_COL, with_file_order

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

COLUMNS = {
    "ids": (["3", "1", "3", "2"], ("int64", 0, 3, '["3", "1", "2"]')),
    "padded": (["01", "1", "+1", "2"], ("int64", 0, 2, '["1", "2"]')),
    "degrees": (["-1.5", "2.0", None, "1.0E-5"], ("float64", 1, 3, '["-1.5", "2.0", "0.00001"]')),
    "prices": (["1.50", "1.5", None, "2"], ("float64", 1, 2, '["1.5", "2.0"]')),
    "zeros": (["-0.0", "0.0", None, "0.0"], ("float64", 1, 1, '["0.0"]')),
    "close": (["0.1", "0.10000000000000001", None, "0.1"], ("float64", 1, 1, '["0.1"]')),
    "endless": (["inf", "Infinity", None, "1.0"], ("float64", 1, 2, '["inf", "1.0"]')),
    "large": (["9007199254740992", "9007199254740993", None, "1"], ("float64", 1, 2, '["9007199254740992.0", "1.0"]')),
    "flags": (["true", "True", "False", "true"], ("bool", 0, 2, '["True", "False"]')),
    "mixed": (["1", "1.0", "x", None], ("str", 1, 3, '["1", "1.0", "x"]')),
    "empty": ([None, None, None, None], ("float64", 4, 0, "[]")),
}


@pytest.fixture()
def landed(spark, scratch):
    rows = list(zip(*(values for values, _ in COLUMNS.values())))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).coalesce(1).write.parquet(f"{scratch}/rows")
    return with_file_order(spark.read.parquet(f"{scratch}/rows"))


def test_texts_of_one_number_are_one_value(landed):
    report = profile.profile_text_table(landed, "a.csv", [FILE_COL, ORD_COL], TS).collect()
    assert {r.column_name: (r.column_dtype, r.null_count, r.distinct_count, r.sample_values) for r in report} == {
        name: expected for name, (_, expected) in COLUMNS.items()}


def test_columns_with_one_text_per_number_are_not_grouped_again(landed):
    def shuffles(*columns):
        report = profile.profile_text_table(landed.select(FILE_COL, ORD_COL, *columns), "a.csv", [FILE_COL, ORD_COL], TS)
        return report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles("ids", "degrees") < shuffles("ids", "prices")


def test_counts_need_no_pass_of_their_own(landed):
    report = profile.profile_text_table(landed.select(FILE_COL, ORD_COL, "ids", "degrees", "mixed"), "a.csv", [FILE_COL, ORD_COL], TS)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1  # for the samples
