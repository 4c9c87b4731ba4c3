"""Web pages as WARC records in ZIP-packaged archives, written and read by many tasks.

An archive is a ZIP file with two stored (uncompressed) members: the WARC file,
whose records are each compressed on their own, and an index of where they
stand.  A reader needs the directory at the archive's end and the index; then it
fetches just the bytes of the records it wants.  Payloads that occur several
times are kept once, and the other records refer to that one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import stored

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdx"
RECORDS_IN_ARCHIVE = 100_000
MIN_REVISIT_BYTES = 100
READ_BYTES = 4 << 20  # of neighbouring records that are fetched at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE = "archive string, records long"
_RECORD = ("record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


# Writing

def warc_record(record: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record with the page as an HTTP response; a revisit has the response's head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_urn(record)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {_urn(record) if uri is None else quote(uri, safe=PRINTED)}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{_urn(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


PRINTED = "".join(map(chr, range(33, 127)))  # what a header may hold; the rest is written as %XX


def _urn(record: str) -> str:
    return f"urn:page:{quote(record, safe='')}"


def _record_of(urn: str) -> str:
    return unquote(urn.strip("<>").removeprefix("urn:page:"))


class ArchiveWriter:
    """Writes one archive to any file system, from front to end."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.path, self.records, self._place = path, 0, 0
        self._file = files.open_output_stream(name)
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED)
        self._warc = self._zip.open(zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True)
        self._index: list[str] = []

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, wbits=31)
        packed = packer.compress(record) + packer.flush()
        self._warc.write(packed)
        self._index.append(f"{self._place} {len(packed)}\n")
        self._place += len(packed)
        self.records += 1

    def close(self) -> tuple[str, int]:
        self._warc.close()
        self._zip.writestr(zipfile.ZipInfo(INDEX_MEMBER), "".join(self._index))
        self._zip.close()
        self._file.close()
        return self.path, self.records


def write_archives(pages: DataFrame, folder: str, date: dt.datetime, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", records: int = RECORDS_IN_ARCHIVE) -> DataFrame:
    """Write a record per page to archives in ``folder``, and return the paths of the archives and their ``records``.

    The payload is the page in UTF-8, a null one being empty.  Of pages with
    equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest
    id is a response (all of them, if rows share that id), and the others
    revisit it.  A null id is an empty one.  Every attempt of a task writes
    files of its own; only those in the returned table count.
    """
    html = F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = stored(rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
                   .select(F.col("digest").alias("shared"), "first"), "shared-payloads")
    rows = (rows.join(first, F.col("digest") == F.col("shared"), "left")
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "html", "digest",
                    F.expr("CAST(IF(id <> first, first, NULL) AS string)").alias("refers_to")))
    files, name = fs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)
    stamp = date.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            pages, urls, texts, digests, firsts = batch.columns
            for page, url, text, digest, refers_to in zip(pages.to_pylist(), urls.to_pylist(), texts, digests.to_pylist(), firsts.to_pylist()):
                writer = writer or ArchiveWriter(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz")
                writer.add(warc_record(page, url, text.as_py().encode(), digest, refers_to, stamp))
                if writer.records == records:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], type=pa.string()), pa.array([n for _, n in done], type=pa.int64())],
                                         names=["archive", "records"])

    return stored(rows.mapInArrow(write, _ARCHIVE), "archives")


# Reading

@dataclass
class Member:
    """A stored member of an archive: its name, where its bytes start, and how many they are."""
    name: str
    start: int
    size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """The stored members of a ZIP file of any size, from its central directory."""
    size = file.size()
    tail_start = max(0, size - 22 - 65_535 - 20)  # the end record, its longest comment and the ZIP64 locator
    tail = _read(file, tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # the comment may hold the same four bytes
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = _read(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if wide[:4] != b"PK\x06\x06":
            raise ValueError("no ZIP64 directory where its locator points")
        length, start = struct.unpack_from("<QQ", wide, 40)
    directory, at, members = _read(file, start, length), 0, []
    while at < length:
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, place = _wide_fields(extra, [full, packed, place])
        if method == 0:
            local = _read(file, place, 30)
            members.append(Member(name, place + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at += 46 + name_size + extra_size + comment_size
    return members


def _wide_fields(extra: bytes, fields: list[int]) -> list[int]:
    """Fields that didn't fit into 32 bits, from the ZIP64 part of a member's extra data."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(values) if f == 0xFFFFFFFF else f for f in fields]
        at += 4 + size
    return fields


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within {size} bytes from {start}")
    return data


def _open(path: str) -> pa.NativeFile:
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def parse_record(data: bytes) -> dict:
    """The parts of one WARC record; a payload is checked against its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have the digest of its record")
    record, uri = fields["warc-record-id"].strip("<>"), fields["warc-target-uri"]
    return {"record_id": _record_of(record), "target_uri": None if uri == record else uri,
            "record_type": fields["warc-type"], "refers_to": _record_of(fields["warc-refers-to"]) if revisit else None,
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest, "payload": None if revisit else payload}


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record in the archives whose paths are in the column ``archive``.

    Returns ``record_id`` and ``refers_to`` (page ids, as text), ``target_uri``
    (null if the page had none; white space and other than ASCII as %XX), ``record_type``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and the ``payload`` itself (null
    for revisits).  Each task first reads directories and indexes; the
    records' places are then dealt to all tasks, which fetch only those bytes.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    members = {m.name: m for m in read_members(file)}
                    warc, index = members[WARC_MEMBER], members[INDEX_MEMBER]
                    places = [line.split() for line in _read(file, index.start, index.size).splitlines()]
                starts = [warc.start + int(place) for place, _ in places]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), type=pa.string()), pa.array(starts, type=pa.int64()),
                                                  pa.array([int(n) for _, n in places], type=pa.int64())], names=["archive", "start", "size"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            while rows:
                here, start, end, count = rows[0][0], rows[0][1], rows[0][1], 0
                while count < len(rows) and rows[count][:2] == (here, end) and (not count or end - start < READ_BYTES):
                    end += rows[count][2]
                    count += 1
                if here != path:
                    if file:
                        file.close()
                    path, file = here, _open(here)
                data = memoryview(_read(file, start, end - start))
                records = [parse_record(zlib.decompress(data[at - start:at - start + size], wbits=31)) for _, at, size in rows[:count]]
                yield pa.RecordBatch.from_pylist(records, schema=_RECORD_SCHEMA)
                rows = rows[count:]
        if file:
            file.close()

    places = archives.select("archive").mapInArrow(locate, "archive string, start long, size long")
    stretch = F.expr(f"start div {16 * READ_BYTES}")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # places are few bytes, what they lead to isn't
    return places.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "start").mapInArrow(fetch, _RECORD)


_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
