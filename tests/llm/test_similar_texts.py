import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import cells, similar_texts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """Components over all pairs, as the smallest id reachable from each row."""
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    smallest = {}
    for k, (i, _) in enumerate(rows):
        smallest[root(k)] = min(smallest.get(root(k), i), i)
    return sorted((i, len(sets[k]), smallest[root(k)] if sets[k] else i) for k, (i, _) in enumerate(rows))


def invented_rows(seed, count):
    """Families of texts that change a little from copy to copy, so that links form chains."""
    rng = random.Random(seed)
    rows, text = [], []
    for k in range(count):
        if rng.random() < 0.2 or not text:
            text = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 5, 8, 40, 120]))]
        text = list(text)
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
        rows.append((k * 7 % 1009, " ".join(text).replace("w1", "W1") if k % 2 else "\n".join(text)))
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rows = invented_rows(1, 260) + [(2000, None), (2001, ""), (2002, " \n"), (3000, "one two"), (2999, "ONE\ttwo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS id", "3 AS cell")
    found = sorted(tuple(r) for r in similar_texts.similar_groups(docs).collect())
    assert found == plain_groups(rows)


def test_regions_are_exact_without_comparing_all_pairs():
    for seed in range(6):
        rows = [r for r in invented_rows(seed, 120)]
        numbers: dict = {}
        sets = [np.array(sorted(numbers.setdefault(s, len(numbers)) for s in shingles(t)), dtype=np.uint64) for _, t in rows]
        roots = similar_texts.region_links(sets)
        expected = {i: c for i, _, c in plain_groups([(k, t) for k, (_, t) in enumerate(rows)])}
        for a in range(len(rows)):
            for b in range(a):
                assert (roots[a] == roots[b]) == (expected[a] == expected[b])


@pytest.mark.parametrize("turns", [0, 1, 4])
def test_regions_of_large_cells_lose_no_link(spark, monkeypatch, turns):
    monkeypatch.setattr(similar_texts, "REGION_SHINGLES", 300)
    monkeypatch.setattr(similar_texts, "PIVOT_TURNS", turns)
    rows = invented_rows(3, 120)
    found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == plain_groups(rows)


def test_similarity_to_pivots():
    sets = [np.array(s, dtype=np.uint64) for s in ([1, 2, 3, 4], [3, 4, 5], [9])]
    assert similar_texts._similar_percent(sets, sets[:2]).tolist() == [[100, 40], [40, 100], [0, 0]]


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "q r s t u v"), (None, "a b c d e f"), (5, "q r s t u v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()))
    assert found == [(0, 2, None), (1, 2, 1), (1, 2, 1), (1, 2, 1), (5, 2, 1)]
    assert similar_texts.similar_groups(docs.limit(0)).count() == 0


def test_only_shingles_of_several_texts_are_sent_with_their_sets(spark):
    own = [" ".join(f"t{k}w{i}" for i in range(60)) for k in range(40)]  # invented words
    near = own[0].replace("t0w59", "changed")
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*own, *own, near])], "doc_id long, text string").repartition(4)
    sent = cells._leading_shingles(docs, by_line=False)
    total = 41 * int(cells.leading(np.array([56]))[0])
    shared = sent.groupBy("shingle").agg(F.count_distinct("node").alias("nodes")).where("nodes > 1").count()
    assert shared >= 7 and sent.distinct().count() < total // 4
    assert cells.find_cells(docs).count() == 2
