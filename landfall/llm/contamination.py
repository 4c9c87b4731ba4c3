"""Benchmark items inside training documents, by MinHash containment search.

An item counts as found in a document that holds at least 75 % of its distinct
runs of five words.  Items are parted by the size of their shingle sets.  In
each part an item is known by its smallest shingle hashes: one more than may
be missing, so a document that holds the item holds one of these, however long
it is.  Documents and items that agree in one are candidates, and their
shingles are then compared as text.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75

_AS_HASH = "xxhash64({})"
_AS_TEXT = "array_join({}, ' ')"


def words(text: Column) -> Column:
    """The lower-cased words of a text, parted by ASCII white space; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def runs(column: str, form: str) -> Column:
    """Every run of five words in ``form``; a shorter text is one run, and one without words has none (null).

    The words are bound to a name of their own first.  The optimiser may merge
    projections, and would else split the text again for every single run.
    """
    each = form.format(f"slice(words, i, {SHINGLE_WORDS})")
    return F.expr(f"transform(array({column}), words -> CASE WHEN size(words) > 0 THEN transform("
                  f"sequence(1, greatest(1, size(words) - {SHINGLE_WORDS - 1})), i -> {each}) END)[0]")


def known_items(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every distinct item with a key, its shingles, and the hashes it is known by.

    The parts hold the items with 1, 2-3, 4-7, ... shingles.  ``hashes`` are
    as many of an item's smallest as the largest item of its part may miss,
    plus one, and ``least_runs`` is what a document must have to hold the
    part's smallest item.
    """
    largest = "(shiftleft(2, part) - 1)"
    return (items.select(F.col(f"`{id_col}`").alias("item_id"), F.col(f"`{text_col}`").alias("text")).distinct()
            .select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "item", F.array_distinct(runs("words", _AS_TEXT)).alias("shingles"),
                    F.array_sort(F.array_distinct(runs("words", _AS_HASH))).alias("all_hashes"))
            .withColumn("part", F.floor(F.log2(F.size("shingles"))).cast("int"))
            .select("item_id", "item", "shingles",
                    F.expr(f"slice(all_hashes, 1, {largest} - ({MIN_PERCENT} * {largest} + 99) div 100 + 1)")
                    .alias("hashes"),
                    F.expr(f"({MIN_PERCENT} * shiftleft(1, part) + 99) div 100").alias("least_runs")))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every document that holds a benchmark item, once per item.

    Returns the document's id, ``item_id``, ``n_shingles`` (distinct runs of
    five words in the item), ``n_found`` (those the document has) and
    ``containment`` (their share, at least 0.75).  Texts without words hold
    nothing and are held by nothing; documents with a null id aren't reported.
    Items with fewer than five words are found only as a whole text.
    """
    known = stored(known_items(items, item_id_col, item_text_col), "benchmark-items")
    # Read back, Spark knows how small this is and picks the join by it.
    hashes = stored(known.select("item", "least_runs", F.explode("hashes").alias("hash")), "benchmark-hashes")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    hashed = (texts.select("id", words(F.col("text")).alias("words"))
              .select("id", runs("words", _AS_HASH).alias("runs"))
              .select("id", F.size("runs").alias("n_runs"), F.explode("runs").alias("hash")))
    candidates = stored(hashed.join(hashes, "hash").where("n_runs >= least_runs").select("id", "item").distinct(),
                        "benchmark-candidates")
    return (texts.join(candidates, "id").join(known, "item")
            .select("id", "item_id", "shingles", words(F.col("text")).alias("words"))
            .select("id", "item_id", F.size("shingles").alias("n_shingles"),
                    F.size(F.array_intersect(runs("words", _AS_TEXT), "shingles")).alias("n_found"))
            .where(f"100 * n_found >= {MIN_PERCENT} * n_shingles")
            .select(F.col("id").alias(id_col), "item_id", "n_shingles", "n_found",
                    (F.col("n_found") / F.col("n_shingles")).alias("containment"))
            .distinct())


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """All rows but those whose text holds a benchmark item, whatever their id; null texts hold none."""
    key = F.xxhash64(F.col(f"`{text_col}`"))
    found = find_items(docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text")), items, "key", "text", item_id_col, item_text_col)
    gone = stored(found.select(F.col("key").alias("__key")).distinct(), "benchmark-documents")
    return docs.join(gone, key == F.col("__key"), "left_anti")
