"""File-system metadata through Hadoop's ``FileSystem`` API.

Listing is metadata only, done once on the driver as Spark itself does when it
plans a scan.  ``binaryFile`` is not used: it skips zero-byte files and names
starting with ``_``, which would make an empty file look missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    size: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None where it isn't on a local or mounted file system."""
    fs, jpath = _fs(spark, path)
    return jpath.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """What tells a file from an earlier one of its name: path, size and time of the last change."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    return status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())


def first_line_end(spark: SparkSession, path: str) -> str:
    """The characters that end the first line of a file: a line feed, a carriage return or both."""
    fs, jpath = _fs(spark, path)
    reader = spark.sparkContext._jvm.java.util.Scanner(fs.open(jpath), "UTF-8")
    try:
        return reader.findWithinHorizon("\\r\\n|\\r|\\n", 0) or "\n"
    finally:
        reader.close()


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Direct children of ``folder``, sorted by name; empty if it is missing."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        out.append(FileEntry(p.getName(), p.toString(), int(st.getLen()), bool(st.isDirectory())))
    return sorted(out, key=lambda e: e.name)


def list_landed_csv(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[FileEntry]:
    """Files directly in ``folder`` whose name ends in ``suffix`` (case-sensitive).

    Raises if the folder is missing or holds no such file.
    """
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        raise FileNotFoundError(f"landing folder not found: {folder}")
    files = [e for e in list_entries(spark, folder) if not e.is_dir and e.name.endswith(suffix)]
    if not files:
        raise FileNotFoundError(f"no {suffix} files in landing folder: {folder}")
    return files


LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
])


def landed_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landed CSV files of ``folder`` as a table: file_name, file_path, size_bytes."""
    rows = [(e.name, e.path, e.size) for e in list_landed_csv(spark, folder)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds at least one visible file."""
    return any(not e.is_dir and not e.name.startswith(("_", ".")) for e in list_entries(spark, folder))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this library created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
