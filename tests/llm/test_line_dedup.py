import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import cells, line_dedup


def tokens(line):
    words = line.encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_repeats(rows):
    """(id, line) of each line that is similar to an earlier one, over all pairs."""
    lines = sorted((i, n, tokens(line)) for i, text in rows if text for n, line in enumerate(text.split("\n")))
    return {(i, n) for k, (i, n, a) in enumerate(lines) if a
            and any(100 * len(a & b) >= 75 * len(a | b) for _, _, b in lines[:k])}


def invented_rows(seed, count):
    rng = random.Random(seed)
    known, rows = [["start"]], []
    for i in range(count):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(known)) if rng.random() < 0.5 else [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 4, 9, 30, 60]))]
            for _ in range(rng.randrange(3)):
                line[rng.randrange(len(line))] = f"n{rng.randrange(10**6)}"
            known.append(line)
            lines.append(" ".join(line))
        rows.append((i * 5 % 997, "\n".join(lines)))
    return rows


def test_removes_exactly_the_lines_that_repeat_earlier_ones(spark):
    rows = invented_rows(1, 120) + [(2000, None), (2001, ""), (2002, "\n \n"), (2003, "Start\nstart\n\nend " + "x " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "1 AS id", "doc_id", "2 AS line")
    found = line_dedup.without_repeats(docs, removed="removed")
    assert found.columns == ["text", "id", "doc_id", "line", "removed"]
    gone = plain_repeats(rows)
    expected = {i: None if t is None else "\n".join(l for n, l in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in rows}
    collected = found.collect()
    assert len(collected) == len(rows)
    assert {r.doc_id: r.text for r in collected} == expected
    assert {(r.doc_id, n) for r in collected for n in r.removed} == gone and len(gone) > 50


def test_similarity_join_equals_all_pairs():
    for seed in range(8):
        sets = [tokens(line) for _, text in invented_rows(seed, 60) for line in text.split("\n") if line]
        numbers: dict = {}
        lines = [np.array([numbers.setdefault(t, len(numbers)) for t in s]) for s in sets]
        expected = [k for k, a in enumerate(sets) if any(100 * len(a & b) >= 75 * len(a | b) for b in sets[:k])]
        assert line_dedup.later_matches(lines) == expected


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b\nc"), (1, "a b\nq"), (1, "a b\nq"), (2, "A  b\nnew")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.text) for r in line_dedup.without_repeats(docs).collect())
    assert found == [(0, "a b\nc"), (1, "a b\nq"), (1, "a b\nq"), (2, "new")]
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_keep_the_first_occurrence_of_lines_with_near_copies(spark):
    line = [f"w{k}" for k in range(40)]
    first, near, other = " ".join(line), " ".join([*line[:-1], "changed"]), "a line of its own"
    rows = [(1, first), (1, first), (1, first), (2, f"{near}\n{other}"), (3, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id, r.text) for r in line_dedup.without_repeats(docs).collect())
    assert found == [(1, first), (1, first), (1, first), (2, other), (3, "")]


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "known line"), (2, "known line\nx"), (2, "another line\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_dedup.without_repeats(docs).collect())
    assert found == [(1, "known line"), (2, "another line\ny"), (2, "x")]


def test_large_joins_move_only_texts_that_have_a_row(spark, monkeypatch):
    monkeypatch.setattr(cells, "BROADCAST_BYTES", 0)
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(3, "again"), (None, "no id")], "id long, text string")
    rows = spark.createDataFrame([(3, "x"), (7, "y"), (99, "z")], "key long, v string")
    plain = F.col("id") == F.col("key")
    for how in ("inner", "left", "left_anti"):
        joined = cells.join_texts(texts, rows, {"key": F.col("id")}, how)
        assert sorted(map(str, joined.collect())) == sorted(map(str, texts.join(rows, plain, how).collect()))
    met = cells._among([F.col("key")], rows)(F.pmod(F.xxhash64("id"), F.lit(cells.MARKS)))
    assert sorted(r["id"] for r in texts.where(met).collect()) == [3, 3, 7]


def test_lines_go_alike_however_many_repeat(spark, monkeypatch):
    line = "these eight words stand in more than one"
    docs = spark.createDataFrame([(1, f"{line}\nfirst"), (2, f"second\n{line}"), (3, f"{line} text\nthird"), (4, None), (None, line)],
                                 "doc_id long, text string")
    small = sorted(map(str, line_dedup.without_repeats(docs).collect()))
    monkeypatch.setattr(cells, "BROADCAST_BYTES", 0)
    assert sorted(map(str, line_dedup.without_repeats(docs).collect())) == small
