"""Large CSV files whose values hold line breaks, parsed by many tasks.

Where a record begins depends on all quotes before it, so such a file can't be
cut at any line break.  Its lines are stored with their number of quotes so
far, counted per task; one small sum per task then tells for every line whether
it begins inside a value.  Only the lines of records that span several are
brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import files
from landfall.sources.scratch import stored

PLACE_COL = "__place"  # grows with the record's place in the file
TASK_BITS = 33  # of a monotonically increasing id, below the number of its task

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"

_parsed: dict[tuple, DataFrame] = {}


def parse_records(spark: SparkSession, path: str, columns: list[str], options: dict[str, str]) -> DataFrame | None:
    """The records of one headed CSV file as text columns, with their place; None where it has to be parsed whole.

    That is so where some quote stands neither around a value nor doubled in
    one, as quotes then don't tell where values end.  A file is parsed once in
    a session, as long as it doesn't change.
    """
    key = (spark.sparkContext.applicationId, files.version(spark, path), tuple(columns))
    if key not in _parsed:
        lines = _lines(spark, path)
        if lines is None:
            return None
        row = ", ".join(f"c{i} string" for i in range(len(columns)))
        read = {k: v for k, v in options.items() if k not in ("header", "encoding")}
        # inline, so that the parser runs once per record and not once per column
        cells = _joined(lines).select("place", F.inline(F.array(F.from_csv("record", row, read))))
        _parsed[key] = stored(cells, "csv-records")
    return _parsed[key].toDF(PLACE_COL, *columns)


def _lines(spark: SparkSession, path: str) -> DataFrame | None:
    """``place``, ``value``, ``odd`` (its number of quotes is) and ``before`` (odd lines before it) of every line."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            odd = batch.column("odd").to_numpy()
            upto = total + np.cumsum(odd)
            total = int(upto[-1]) if len(upto) else total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(upto - odd)], names=[*batch.schema.names, "before"])

    end = files.first_line_end(spark, path)
    if end == "\r":
        return None
    value = F.expr(r"regexp_replace(value, '\r$', '')" if end == "\r\n" else "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = stored(
        spark.read.option("lineSep", "\n").text(path)
        .select(F.monotonically_increasing_id().alias("place"), value.alias("value"))
        .select("*", (quotes % 2).cast("long").alias("odd"))
        .mapInArrow(count, "place long, value string, odd long, before long"), "csv-lines")
    task = F.shiftright("place", TASK_BITS)
    sums = sorted(lines.groupBy(task.alias("task")).agg(F.sum("odd").alias("odd")).collect())  # one row per task
    earlier = [0, *accumulate(row.odd for row in sums)]
    if earlier[-1] % 2:
        return None
    tasks = spark.createDataFrame([(row.task, n) for row, n in zip(sums, earlier)], "task long, earlier long")
    lines = (lines.join(F.broadcast(tasks), task == F.col("task"))
             .select("place", "value", "odd", (F.col("before") + F.col("earlier")).alias("before")))
    closed = F.concat(F.when(F.col("before") % 2 == 1, '"').otherwise(""), "value",
                      F.when((F.col("before") + F.col("odd")) % 2 == 1, '"').otherwise(""))
    stray = F.col("value").contains('"') & ~closed.rlike(_WELL_QUOTED)
    return None if lines.where(stray).limit(1).count() else lines


def _joined(lines: DataFrame) -> DataFrame:
    """``place`` and ``record`` of all but the header and empty lines between records."""
    inside = (F.col("odd") == 1) | (F.col("before") % 2 == 1)
    single = lines.where(~inside & (F.col("value") != "")).select("place", F.col("value").alias("record"))
    spanning = (lines.where(inside).groupBy(F.expr("before div 2").alias("number"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("lines"))
                .select(F.col("lines")[0]["place"].alias("place"), F.array_join("lines.value", "\n").alias("record")))
    return single.unionByName(spanning).where("place > 0")
