import datetime as dt
import os

import pytest
from landfall.sources import files

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_listing_keeps_empty_and_hidden_files(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), "x\n1\n")
    _write(os.path.join(scratch, "empty.csv"), "")
    _write(os.path.join(scratch, "_hidden.csv"), "x\n")
    _write(os.path.join(scratch, "notes.txt"), "text\n")
    _write(os.path.join(scratch, "Upper.CSV"), "x\n")
    _write(os.path.join(scratch, "sub", "b.csv"), "x\n2\n")
    rows = {r["file_name"]: r["size_bytes"] for r in files.landed_file_listing(spark, scratch).collect()}
    assert rows == {"_hidden.csv": 2, "a.csv": 4, "empty.csv": 0}


def test_listing_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.landed_file_listing(spark, os.path.join(scratch, "missing"))
    _write(os.path.join(scratch, "only.txt"), "x")
    with pytest.raises(FileNotFoundError):
        files.landed_file_listing(spark, scratch)
