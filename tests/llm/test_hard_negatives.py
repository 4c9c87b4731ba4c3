"""Hard negatives against scoring everything."""

import math

import numpy as np
import pytest

from landfall.llm.hard_negatives import anchor_tree, hard_negatives, scores_in_windows

SCHEMA = "label int, vec_id long, embedding array<float>, score string"


def expected_rows(rows, step):
    vectors = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for label, i, v, _ in rows
               if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in vectors:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in vectors)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(inside, 1)]
    return found


@pytest.mark.parametrize("block", [4, 1000])
def test_matches_scoring_everything(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = []
    for k in range(400):  # made-up clusters, whose members often have the label of another one
        vector = (centres[k % 4] + 0.2 * rng.normal(size=8)).tolist()
        rows.append((int(rng.integers(3)), k, vector, "a column with a clashing name"))
    rows += [(1, 400 + k, rows[8][2], None) for k in range(30)]  # ties
    rows += [(None, 500, rows[0][2], None), (1, 510, None, None), (1, 520, [None] * 8, None), (1, 530, [math.nan] * 8, None),
             (1, 540, [math.inf] * 8, None), (1, None, rows[0][2], None), (1, 550, [], None), (2, 560, [1.0], None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "id % 10 = 0", block=block)
    assert sorted(map(tuple, found.collect())) == sorted(expected_rows(rows, 10))


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").collect() == []


def test_far_vectors_are_not_scored():
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16) * 200
    anchors = np.rint(centre + rng.normal(size=(50, 16)))
    vectors = np.rint(rng.normal(size=(2000, 16)) * 100)
    tree = anchor_tree(np.arange(50), np.zeros(50), anchors)
    assert tree.parent[0] == -1 and all(0 <= p < k for k, p in enumerate(tree.parent[1:], 1))
    scored = 0
    limit = np.quantile(vectors @ anchors[0], 0.99)
    for k, wanted, scores in scores_in_windows(tree, vectors, lambda k, low, high: high >= limit):
        full = vectors @ tree.vectors[k]
        assert set(np.flatnonzero(full >= limit)) <= set(wanted) and np.array_equal(full[wanted], scores)
        scored += len(wanted)
    assert scored < 0.1 * full.size * len(anchors)
