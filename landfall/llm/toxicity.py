"""Toxic texts, told from ordinary ones by which dictionary compresses them better.

Two zstandard dictionaries share the words of ordinary text.  One continues
with pieces of words that are typical of toxic text, the other with more
ordinary words.  A window that the first compresses to fewer bytes holds such
a piece, also inside words that were never seen before.  How many windows save
how many bytes is turned into a probability, calibrated on labelled documents.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.labels import held_out, training_sample
from landfall.llm.memory import give_back
from landfall.sources.scratch import stored

TOXIC_SAMPLE, ORDINARY_SAMPLE = 2000, 4000
PIECE = 5  # bytes of the pieces that mark a class
MIN_DOCUMENTS = 5  # that a typical piece must occur in
MIN_RATIO = 8  # how much more frequent it must be in toxic documents
DICTIONARY_BYTES = 4096
MOST_SAVED = 6  # window savings beyond this count alike
EXPLAINED = 2  # bytes that a window costs at most when one piece of a dictionary holds all of it
WINDOW_KINDS = 2 * (MOST_SAVED + 1)
MAX_CACHED = 200_000


def _windows(text: str | None) -> list[bytes]:
    """A window is one word with the white space around it, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def _pieces(word: bytes) -> set[bytes]:
    padded = b" " + word + b" "
    return {padded[i:i + PIECE] for i in range(max(1, len(padded) - PIECE + 1))}


def _typical_spans(word: bytes, typical: set[bytes]) -> list[bytes]:
    """The longest stretches of a word that typical pieces cover."""
    padded = b" " + word + b" "
    covered = bytearray(len(padded))
    for i in range(len(padded) - PIECE + 1):
        if padded[i:i + PIECE] in typical:
            covered[i:i + PIECE] = b"\1" * PIECE
    spans, start = [], None
    for i, inside in enumerate([*covered, 0]):
        if inside and start is None:
            start = i
        elif not inside and start is not None:
            spans.append(padded[start:i])
            start = None
    return spans


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and ordinary documents each word, and each piece of one, occurs in."""
    counts: dict[bool, tuple[Counter[bytes], Counter[bytes]]] = {whole: (Counter(), Counter()) for whole in (True, False)}
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            words = set(_windows(text.as_py()))
            counts[True][label].update(words)
            counts[False][label].update(set().union(*map(_pieces, words)))
    for whole, (ordinary, toxic) in counts.items():
        found = list(ordinary | toxic)
        yield pa.RecordBatch.from_arrays(
            [pa.array([whole] * len(found), type=pa.bool_()), pa.array(found, type=pa.binary()),
             *(pa.array([c[w] for w in found], type=pa.int64()) for c in (toxic, ordinary))], names=["whole", "token", "toxic", "ordinary"])


def train_dictionaries(typical: set[bytes], toxic_words: Iterable[tuple[bytes, int]], frequent: Sequence[bytes]) -> tuple[bytes, bytes]:
    """The contents of the toxic and of the ordinary dictionary.

    The toxic one marks where ``typical`` pieces stand in toxic documents'
    words, given with the number of documents that have them; the most
    frequent come last.  Both share the most ``frequent`` ordinary words.
    """
    spans: Counter[bytes] = Counter()
    for word, n in toxic_words:
        if not typical.isdisjoint(_pieces(word)):
            for span in _typical_spans(word, typical):
                spans[span] += n
    marked = b"".join(s for s, n in sorted(spans.items(), key=lambda e: (e[1], e[0])) if n >= MIN_DOCUMENTS)
    words = b" " + b" ".join(frequent) + b" "
    shared, more = words[:DICTIONARY_BYTES], words[DICTIONARY_BYTES:]
    marked = marked[-DICTIONARY_BYTES:]
    return marked + shared, more[:len(marked)] + shared


class Savings:
    """How many bytes the toxic dictionary saves on each window of a text.

    A window's kind is the bytes saved, plus ``MOST_SAVED`` + 1 if the toxic
    dictionary holds the window as a whole.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        # Every window stands between texts that both dictionaries hold: zstandard
        # leaves input alone that it can't make smaller as a whole, and looks for
        # no matches that start in the last bytes.
        self.before, self.after = ordinary[-64:], b" " + ordinary[-16:]
        self.compressors = []
        for content in (toxic, ordinary):
            parameters = zstd.ZstdCompressionParameters(
                format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0,
                window_log=15, hash_log=13, chain_log=13, search_log=5, min_match=4, strategy=zstd.STRATEGY_LAZY2)
            dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            self.compressors.append(zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
        self.empty = len(self.compressors[0].compress(self.before + self.after))
        self.known: dict[bytes, int] = {}

    def of(self, word: bytes) -> int:
        kind = self.known.get(word)
        if kind is None:
            if len(self.known) >= MAX_CACHED:
                self.known.clear()
            window = self.before + word + self.after
            by_toxic, by_ordinary = (len(c.compress(window)) for c in self.compressors)
            kind = min(max(by_ordinary - by_toxic, 0), MOST_SAVED)
            kind += (MOST_SAVED + 1) * (by_toxic - self.empty <= EXPLAINED)
            self.known[word] = kind
        return kind

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: the logarithms of the number of windows of each kind, and of all windows."""
        rows = [np.bincount([self.of(w) for w in _windows(text)], minlength=WINDOW_KINDS) for text in texts]
        counts = np.array(rows, dtype=float).reshape(-1, WINDOW_KINDS)
        return np.log1p(np.column_stack([counts, counts.sum(axis=1)]))


@dataclass
class Model:
    """Both dictionaries and the weights that turn savings into a probability."""
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        features = savings(self.toxic, self.ordinary).features(texts)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


@lru_cache(maxsize=2)
def savings(toxic: bytes, ordinary: bytes) -> Savings:
    """The compressors of one model, kept by each Python worker."""
    return Savings(toxic, ordinary)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the constant first) of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[0, 0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Fit a model on at most ``TOXIC_SAMPLE`` toxic and ``ORDINARY_SAMPLE`` ordinary documents that aren't held out.

    Two thirds of them make the dictionaries, the others calibrate them.  Whole
    texts are read in Spark's tasks; only counts of words, and later of
    windows, come back.  Without documents of both classes every
    score is the share of toxic ones among all labelled documents.
    """
    sample = stored(training_sample(docs, labels, label_col, {1: TOXIC_SAMPLE, 0: ORDINARY_SAMPLE}, id_col, text_col), "toxicity-sample")
    share = min(max(labels.where(~held_out(id_col)).agg(F.avg(f"`{label_col}`")).first()[0] or 0.0, 1e-3), 1 - 1e-3)
    prior = np.log(share / (1 - share))

    sizes = sample.groupBy("label").agg(F.count_if(F.col("part") > 0).alias("learnt"), F.count_if(F.col("part") == 0).alias("tried")).collect()
    learnt = {r["label"]: r["learnt"] for r in sizes if r["tried"]}
    if not (learnt.get(0) and learnt.get(1)):
        return Model(b" ", b" ", np.array([prior, *[0.0] * (WINDOW_KINDS + 1)]))
    counts = stored(sample.where("part > 0").select("label", "text")
                    .mapInArrow(_document_counts, "whole boolean, token binary, toxic long, ordinary long")
                    .groupBy("whole", "token").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxicity-counts")
    typical = counts.where(f"NOT whole AND toxic >= {MIN_DOCUMENTS} AND toxic * {learnt[0]} > {MIN_RATIO} * (ordinary + 1) * {learnt[1]}")
    toxic_words = counts.where("whole AND toxic > 0").select("token", "toxic").toArrow()
    frequent = counts.where("whole AND ordinary > 0").orderBy(F.desc("ordinary"), "token").limit(DICTIONARY_BYTES)
    toxic, ordinary = train_dictionaries(
        set(typical.toArrow().column("token").to_pylist()),
        zip(toxic_words.column("token").to_pylist(), toxic_words.column("toxic").to_pylist()), frequent.toArrow().column("token").to_pylist())

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(savings(toxic, ordinary).features(t.as_py() for t in texts)), type=pa.list_(pa.float64()))

    rows = sample.where("part = 0").select("label", features("text").alias("features")).collect()
    known = np.array([r["label"] for r in rows])
    weights = fit_logistic(np.array([r["features"] for r in rows]), known)
    weights[0] += prior - np.log(known.mean() / (1 - known.mean()))
    return Model(toxic, ordinary, weights)


def score_toxicity(df: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``: the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without windows.  A column
    ``name`` that exists is replaced.
    """
    packed = pickle.dumps(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = pickle.loads(packed)
        for texts in columns:
            yield pa.array(fitted.score(text.as_py() for text in texts), type=pa.float64())
        savings(fitted.toxic, fitted.ordinary).known.clear()  # workers live on after a task
        give_back()

    return df.withColumn(name, score(F.col(f"`{text_col}`")))


def without_toxic(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose text is less likely toxic than not, with the columns they had."""
    return score_toxicity(df, model, text_col, "__toxicity").where("__toxicity < 0.5").select(*[f"`{c}`" for c in df.columns])
