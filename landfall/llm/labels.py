"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(key: str) -> F.Column:
    """Whether a document is kept out of every training sample (one in ``HELD_OUT_PARTS``, by its id's text)."""
    return F.crc32(F.col(f"`{key}`").cast("string")) % HELD_OUT_PARTS == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int],
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``per_class[value]`` documents for each label value, as ``label``, the whole ``text`` and ``part``.

    ``part`` (0 to 2) deals them to three even parts.  The same rows give the
    same sample.  Rows without a label, held-out ones and null texts are left out;
    a document labelled twice takes its larger label.
    """
    known = (labels.where(F.col(f"`{label}`").isNotNull() & ~held_out(id_col))
             .groupBy(F.col(f"`{id_col}`").alias("__id")).agg(F.max(f"`{label}`").cast("int").alias("label")))
    chosen = None
    for value, count in per_class.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("__id"), "__id").limit(count)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text_col}`").alias("text"))
    return (texts.where("text IS NOT NULL").join(F.broadcast(chosen), "__id")  # a few thousand ids at most
            .groupBy("__id").agg(F.max("label").alias("label"), F.min("text").alias("text"))
            .select("label", "text", F.expr("pmod(xxhash64(__id, 1), 3)").alias("part")))
