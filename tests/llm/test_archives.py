"""Packaged WARC archives: exact round trips, and archives that another writer made."""

import datetime as dt
import hashlib
import io
import os
import zipfile

import pyarrow as pa
import pytest

from landfall.llm.archives import parse_record, read_archives, read_members, warc_record, write_archives

DATE = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
SCHEMA = "digest string, page_id long, url string, html string"


def test_round_trip(spark, scratch):
    copied = "<p>the same page</p>" * 20
    html = {1: None, 2: "", 3: "short", 4: "short", 5: copied, 6: copied, 7: "ä€😀\r\n\r\nWARC/1.1\r\n" * 9, 8: "x" * 3_000_000, 9: copied,
            10: "y" * 99, 11: "y" * 99, 12: "é" * 50, 13: "é" * 50}
    rows = [("clashing", k, None if k == 4 else f"http://host/{k}?a=1%20b&c=ü\n", text) for k, text in html.items()]
    written = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), scratch, DATE, records=3)
    assert written.count() > 3 and written.groupBy().sum("records").first()[0] == len(rows)
    found = {int(r["record_id"]): r for r in read_archives(written).collect()}
    assert sorted(found) == sorted(html)
    for k, text in html.items():
        data = (text or "").encode()
        first = {6: "5", 9: "5", 13: "12"}.get(k)
        r = found[k]
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if first else ("response", None))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["payload"] == (None if first else data)
        assert r["target_uri"] == (None if k == 4 else f"http://host/{k}?a=1%20b&c=%C3%BC%0A")


def test_repeated_rows_and_empty_table(spark, scratch):
    rows = [(None, 1, "u", "z" * 200)] * 3 + [(None, 2, "u", "z" * 200), (None, None, None, None)]
    found = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), scratch, DATE)).collect()
    assert sorted((r["record_id"], r["record_type"]) for r in found) == [
        ("", "response"), ("1", "response"), ("1", "response"), ("1", "response"), ("2", "revisit")]
    empty = write_archives(spark.createDataFrame([], SCHEMA), scratch, DATE)
    assert read_archives(empty).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_a_file_from_another_writer(wide, monkeypatch):
    if wide:  # every size and place goes to the ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as made:
        made.writestr("first.txt", b"a" * 50)
        made.writestr("packed.txt", b"b" * 50, zipfile.ZIP_DEFLATED)
        made.writestr("folder/last.txt", b"PK\x05\x06 and more")
        made.comment = b"a comment with PK\x05\x06 in it"
    data = file.getvalue()
    members = read_members(pa.BufferReader(data))
    assert [(m.name, data[m.start:m.start + m.size]) for m in members] == [
        ("first.txt", b"a" * 50), ("folder/last.txt", b"PK\x05\x06 and more")]


def test_damage_is_noticed(spark, scratch):
    record = warc_record("1", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"payload\r\n", b"pay1oad\r\n"))
    with pytest.raises(ValueError, match="directory"):
        read_members(pa.BufferReader(b"not an archive"))


def test_files_of_failed_attempts_do_not_count(spark, scratch):
    written = write_archives(spark.createDataFrame([(None, 1, "u", "text")], SCHEMA), scratch, DATE)
    with open(os.path.join(scratch, "left-behind.wacz"), "wb") as file:
        file.write(b"half an archive")
    assert read_archives(written).count() == 1
