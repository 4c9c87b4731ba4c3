import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from landfall.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)]


def test_measures_equal_a_plain_count():
    rng = random.Random(4)
    parts = ["a", "A", "b ", " ", "\n", "\n\n", "é ", "#", "\t", "漢字", "a b c ", "\xa0", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(800)] + [""]
    lines = line_quality.measure(pa.array([*texts, None]))
    assert lines.counts.tolist() == [plain_counts(t) for t in [*texts, ""]]
    assert np.diff(lines.bounds).tolist() == [t.count("\n") + 1 for t in [*texts, ""]]


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(2)
    for _ in range(200):
        model = line_quality.ChainModel(np.zeros(1), np.ones(1), np.zeros(2), rng.normal(size=(2, 2)))
        emissions = rng.normal(size=rng.integers(1, 7)).tolist()

        def score(labels):
            return (sum(e for e, y in zip(emissions, labels) if y)
                    + sum(model.switch[a, b] for a, b in zip(labels, labels[1:])))

        best = max(itertools.product((0, 1), repeat=len(emissions)), key=score)
        assert model.decode(emissions) == list(best)


def test_expected_labels_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    emissions, switch = rng.normal(size=(1, 4)), rng.normal(size=(2, 2))
    weights = {y: np.exp(sum(e for e, k in zip(emissions[0], y) if k) + sum(switch[a, b] for a, b in zip(y, y[1:])))
               for y in itertools.product((0, 1), repeat=4)}
    total = sum(weights.values())
    content, pairs = line_quality._expected(emissions, switch, np.ones((1, 4), dtype=bool))
    assert np.allclose(content[0], [sum(w for y, w in weights.items() if y[t]) / total for t in range(4)])
    for a, b in itertools.product((0, 1), repeat=2):
        assert np.isclose(pairs[0, a, b], sum(w * sum(p == (a, b) for p in zip(y, y[1:])) for y, w in weights.items()) / total)


def test_learns_to_tell_boilerplate_and_takes_odd_rows(spark):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        line = " ".join(rng.choice(["some", "words", "of", "text", "that", "vary"]) + str(rng.randrange(99)) for _ in range(30))
        rows.append((k, "\n".join([line] * (1 if k % 3 else 6)) if k % 3 else "\n".join(["BUY ### NOW!!! " * 9] * 5), int(k % 3 > 0)))
    docs = spark.createDataFrame([(k, t + "\n" + t[::-1] if y else t) for k, t, y in rows] + [(900, None), (901, ""), (None, "x")],
                                 "doc_id int, text string").selectExpr("*", "1 AS lines", "2 AS kept")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id int, quality int")
    model = line_quality.train(docs, labels)
    found = {r.doc_id: r for r in line_quality.verdict(line_quality.rate_lines(docs, model)).collect()}
    assert all((found[k].lines.content_share >= 0.5) == bool(y) for k, _, y in rows)
    assert found[900].base_failed and not found[900].kept and found[901].lines.n_words == 0
    assert line_quality.rate_lines(docs.limit(0), line_quality.train(docs.limit(0), labels)).count() == 0
