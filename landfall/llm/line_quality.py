"""Content and boilerplate lines, labelled by a conditional random field.

A linear chain over a text's lines scores each line's features and each pair
of neighbouring labels; Viterbi decoding finds the best labelling as a whole.
A text is kept when enough of its words stand in content lines.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.labels import training_sample
from landfall.llm.words import located_words, mix, range_hashes, text_bytes

GOOD_SAMPLE, POOR_SAMPLE = 2000, 1500
TRAINING_LINES = 64
CONTENT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ROWS_AT_ONCE = 512

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_BANG = np.arange(256) == ord("!")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character
_END = np.isin(np.arange(256), list(b".!?:"))


@dataclass
class Lines:
    """Measures of texts and of their lines.

    ``counts`` has n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words per text; ``features`` and ``words`` have a row per line,
    and ``bounds`` says which lines are whose.
    """
    counts: np.ndarray
    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def measure(column: pa.Array) -> Lines:
    """Split texts at newlines and measure them; a null text is an empty one."""
    data, bounds = text_bytes(column)
    texts = len(bounds) - 1
    newlines = np.flatnonzero(data == 10)
    line_bounds = np.concatenate([[0], np.cumsum(
        np.bincount(np.searchsorted(bounds, newlines, side="right") - 1, minlength=texts) + 1)]).astype(np.int64)
    first = np.zeros(line_bounds[-1], dtype=bool)
    first[line_bounds[:-1]] = True
    starts = np.empty(len(first), dtype=np.int64)
    starts[first], starts[~first] = bounds[:-1], newlines + 1
    last = np.zeros(len(first), dtype=bool)
    last[line_bounds[1:] - 1] = True
    ends = np.empty(len(first), dtype=np.int64)
    ends[last], ends[~last] = bounds[1:], newlines
    text_of_line = np.repeat(np.arange(texts), np.diff(line_bounds))

    hashes, places, _ = located_words(data, bounds, fold_case=False)
    text_of_word = np.searchsorted(bounds, places, side="right") - 1
    repeated = _in_repeated_windows(hashes, text_of_word)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    word_bounds = np.searchsorted(places, starts), np.searchsorted(places, ends)
    words = word_bounds[1] - word_bounds[0]

    same = range_hashes(data.astype(np.uint64) + 1, starts, ends) + mix(text_of_line.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(same, return_index=True)
    duplicate = words > 0
    duplicate[earliest] = False

    chars = _between(_CHARACTER[data], starts, ends)
    share = np.maximum(chars, 1)
    word_chars = _between(_CHARACTER[data] & ~np.isin(data, [32, 9, 10, 11, 12, 13]), starts, ends)
    symbols = _between(_SYMBOL[data], starts, ends)
    finished = np.zeros(len(starts))
    filled = ends > starts
    finished[filled] = _END[data[ends[filled] - 1]]
    features = np.column_stack([
        np.log1p(words), symbols / share, _between(_UPPER[data], starts, ends) / share,
        _between(_DIGIT[data], starts, ends) / share, _between(_BANG[data], starts, ends) / share,
        _between(repeated, *word_bounds) / np.maximum(words, 1), _between(again, *word_bounds) / np.maximum(words, 1),
        duplicate, np.log1p(word_chars / np.maximum(words, 1)), finished, words == 0])

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_of_line, weights=values, minlength=texts).astype(np.int64)

    counts = np.column_stack([per_text(words), per_text(word_chars), per_text(symbols), per_text(duplicate),
                              per_text(_between(repeated, *word_bounds))])
    return Lines(counts, features, words, line_bounds)


def _between(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marks stand in each stretch."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[ends] - sums[starts]


def _in_repeated_windows(hashes: np.ndarray, text: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words stand in a window of three words that occurs more than once in its text."""
    found = np.zeros(len(hashes), dtype=bool)
    if len(hashes) < size:
        return found
    windows = hashes[:-2] + mix(hashes[1:-1] + np.uint64(1)) + mix(mix(hashes[2:] + np.uint64(2)))
    inside = np.flatnonzero(text[:-2] == text[2:])
    keys = mix(windows[inside]) + mix(text[inside].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = inside[times[which] > 1]
    for k in range(size):
        found[starts + k] = True
    return found


@dataclass
class ChainModel:
    """A two-label chain: label 1 is content.

    ``emit`` weighs the scaled features (the constant first) in favour of
    content, ``switch`` every pair of neighbouring labels.
    """
    mean: np.ndarray
    scale: np.ndarray
    emit: np.ndarray
    switch: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.emit[0] + ((features - self.mean) / self.scale) @ self.emit[1:]

    def decode(self, emissions: list[float]) -> list[int]:
        """The most likely labels of one text's lines (Viterbi)."""
        (stay0, up), (down, stay1) = self.switch.tolist()
        poor, good, back = 0.0, emissions[0], []
        for content in emissions[1:]:
            from_poor = poor + stay0 >= good + down, poor + up > good + stay1
            back.append(from_poor)
            poor, good = (poor + stay0 if from_poor[0] else good + down,
                          (poor + up if from_poor[1] else good + stay1) + content)
        labels = [int(good >= poor)]
        for from_poor in reversed(back):
            labels.append(0 if from_poor[labels[-1]] else 1)
        return labels[::-1]


def fit_chain(sequences: list[np.ndarray], labels: list[int], steps: int = 150, penalty: float = 1e-2) -> ChainModel:
    """Fit a chain to texts whose lines all carry the text's label, by gradient steps on the likelihood.

    Without both labels, or without any text, every line is content.
    """
    width = sequences[0].shape[1] if sequences else 11
    if len(set(labels)) < 2:
        return ChainModel(np.zeros(width), np.ones(width), np.array([1.0, *[0.0] * width]), np.zeros((2, 2)))
    everything = np.concatenate(sequences)
    mean, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-3
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, width + 1))
    present = np.zeros((len(sequences), longest), dtype=bool)
    for k, sequence in enumerate(sequences):
        x[k, :len(sequence), 0] = 1
        x[k, :len(sequence), 1:] = (sequence - mean) / scale
        present[k, :len(sequence)] = True
    truth = np.asarray(labels)
    balance = np.where(truth == 1, 0.5 / (truth == 1).mean(), 0.5 / (truth == 0).mean())
    parameters = np.zeros(width + 1 + 4)
    momentum, variance = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        content, pairs = _expected(x @ parameters[:width + 1], parameters[width + 1:].reshape(2, 2), present)
        wanted = np.zeros_like(pairs)
        neighbours = np.maximum(present.sum(axis=1) - 1, 0)
        wanted[np.arange(len(truth)), truth, truth] = neighbours
        lines = present.sum(axis=1)
        weight = balance / np.maximum(lines, 1)
        emit = np.einsum("nt,ntf->f", (truth[:, None] * present - content) * weight[:, None], x)
        slope = np.concatenate([emit, ((wanted - pairs) * weight[:, None, None]).sum(axis=0).ravel()]) / len(truth)
        slope -= penalty * parameters
        momentum = 0.9 * momentum + 0.1 * slope
        variance = 0.99 * variance + 0.01 * slope ** 2
        parameters += 0.1 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(variance / (1 - 0.99 ** step)) + 1e-8)
    return ChainModel(mean, scale, parameters[:width + 1], parameters[width + 1:].reshape(2, 2))


def _expected(emissions: np.ndarray, switch: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: each line's probability to be content, and how often each pair of labels is expected."""
    count, longest = emissions.shape
    scores = np.stack([np.zeros_like(emissions), emissions], axis=2)
    ahead = np.zeros((count, longest, 2))
    behind = np.zeros((count, longest, 2))
    ahead[:, 0] = scores[:, 0]
    for t in range(1, longest):
        step = np.logaddexp(ahead[:, t - 1, 0, None] + switch[0], ahead[:, t - 1, 1, None] + switch[1]) + scores[:, t]
        ahead[:, t] = np.where(present[:, t, None], step, ahead[:, t - 1])
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    pairs = np.zeros((count, 2, 2))
    for t in range(longest - 2, -1, -1):
        following = scores[:, t + 1] + behind[:, t + 1]
        step = np.logaddexp(switch[None, :, 0] + following[:, 0, None], switch[None, :, 1] + following[:, 1, None])
        behind[:, t] = np.where(present[:, t + 1, None], step, 0)
        both = ahead[:, t, :, None] + switch[None] + following[:, None, :] - total[:, None, None]
        pairs += np.where(present[:, t + 1, None, None], np.exp(np.minimum(both, 0)), 0)
    content = np.exp(np.minimum(ahead[:, :, 1] + behind[:, :, 1] - total[:, None], 0)) * present
    return content, pairs


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> ChainModel:
    """Fit the chain on all lines of at most ``GOOD_SAMPLE`` good and ``POOR_SAMPLE`` poor documents.

    The lines are measured in Spark's tasks, and long documents are learnt
    from in pieces of ``TRAINING_LINES`` lines.
    """
    sample = training_sample(docs, labels, label_col, {1: GOOD_SAMPLE, 0: POOR_SAMPLE}, id_col, text_col)

    @F.arrow_udf("array<array<double>>")
    def measured(texts: pa.Array) -> pa.Array:
        lines = measure(texts)
        return pa.array([lines.features[a:b].tolist() for a, b in zip(lines.bounds, lines.bounds[1:])],
                        type=pa.list_(pa.list_(pa.float64())))

    rows = sample.select("label", measured("text").alias("lines")).collect()
    pieces = [(r["label"], np.array(r["lines"][k:k + TRAINING_LINES])) for r in sorted(rows, key=lambda r: (r["label"], r["lines"]))
              for k in range(0, len(r["lines"]), TRAINING_LINES)]
    return fit_chain([lines for _, lines in pieces], [label for label, _ in pieces])


_RESULT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rate_lines(df: DataFrame, model: ChainModel, text_col: str = "text", name: str = "lines") -> DataFrame:
    """Add ``name``: a struct of measures of the whole text, with the share of its words in content lines.

    Its fields are n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, ``content_share`` (0 without words) and
    ``content_lines`` (the numbers, from 0, of the lines that are content).
    """
    stored = pickle.dumps(model)
    kind = pa.struct([*[(n, pa.int64()) for n in _RESULT], ("content_share", pa.float64()),
                      ("content_lines", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
                 "content_share:double,content_lines:array<int>>")
    def rate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chain = pickle.loads(stored)
        for column in columns:
            parts = [_rated(chain, measure(column.slice(k, ROWS_AT_ONCE)), kind)
                     for k in range(0, len(column), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=kind)

    return df.withColumn(name, rate(F.col(f"`{text_col}`")))


def _rated(chain: ChainModel, lines: Lines, kind: pa.DataType) -> pa.Array:
    emissions = chain.emissions(lines.features).tolist()
    shares, content = [], []
    for a, b in zip(lines.bounds.tolist(), lines.bounds[1:].tolist()):
        labels = np.array(chain.decode(emissions[a:b]), dtype=bool)
        words = lines.words[a:b]
        shares.append(words[labels].sum() / max(words.sum(), 1))
        content.append(np.flatnonzero(labels))
    return pa.StructArray.from_arrays(
        [*map(pa.array, np.ascontiguousarray(lines.counts.T)), pa.array(shares, type=pa.float64()),
         pa.array(content, type=pa.list_(pa.int32()))], fields=list(kind))


def verdict(df: DataFrame, name: str = "lines") -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept`` (not failed, and mostly content)."""
    lines = F.col(name)
    failed = ((lines["n_words"] < MIN_WORDS)
              | (100 * lines["n_repeat_words"] > MAX_REPEATED_PERCENT * lines["n_words"]))
    return df.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (lines["content_share"] >= CONTENT_SHARE))
