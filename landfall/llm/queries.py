"""Queries over a folder of stored tables, each a function of (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    archives, contamination, licenses, line_dedup, line_quality, packing, secrets, sharding, similar_texts, tokens, toxicity,
)
from landfall.llm.labels import held_out
from landfall.sources.scratch import work_path
from landfall.sources.tables import read_table

SHARDS = 8


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards by their id, for parallel training readers."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys or tokens, to mask them before training.

    The counts and ``base_sha256`` cover assigned secrets, access key ids and
    long hexadecimal strings; ``spans`` lists the matches of all rules as
    kind:start:end.
    """
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    chosen = f"filter(secrets, s -> s.kind IN {base})"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(F.expr(listed.format(chosen)), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"),
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or grants, to keep or leave out text by its terms.

    Phrases count bare mentions.  The score is that of the clearest match: 1
    for a licence's whole wording or a grant by its name, less for a part of
    the wording or a mention alone, and 0 for none.
    """
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.expr("filter(licenses.matches, m -> m.phrase)")
    labels = "array_join(array_sort(array_distinct({}.label)), ',')"
    return found.withColumn("phrases", phrases).select(
        "doc_id", "licenses.n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.expr(labels.format("phrases")).alias("base_labels"),
        F.expr(labels.format("licenses.matches")).alias("labels"),
        F.coalesce(F.array_max("licenses.matches.weight"), F.lit(0.0)).alias("score"),
    )


SEQUENCE_TOKENS = 1024


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), SEQUENCE_TOKENS, tokens.read_tokenizer())


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model fitted to the labelled ones that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.train(docs, labels), name="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by simple measures and the share of content lines."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rated = line_quality.rate_lines(docs.select("doc_id", "text"), line_quality.train(docs, labels))
    return line_quality.verdict(rated).select(
        "doc_id", "lines.n_words", "lines.word_chars", "lines.n_symbols", "lines.n_dup_lines", "lines.n_repeat_words",
        "base_failed", "kept", "lines.content_share")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: all that links of 75 % shared word shingles reach."""
    return similar_texts.similar_groups(read_table(spark, folder, "documents"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds the text of a benchmark item, to keep test items out of training data."""
    return contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus, exactly or nearly."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs, removed="removed_lines")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to packaged WARC archives and read back, equal pages being kept once."""
    written = archives.write_archives(read_table(spark, folder, "pages"), work_path(spark, "archives"),
                                      dt.datetime.now(dt.timezone.utc))
    return archives.read_archives(written).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
