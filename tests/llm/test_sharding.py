from collections import defaultdict

import numpy as np

from landfall.llm import sharding


def slow_jump(key: int, shards: int) -> int:
    """The published algorithm, one key at a time."""
    here, there = -1, 0
    while there < shards:
        here = there
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        there = int((here + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return here


def test_jump_hash_equals_the_plain_form():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [slow_jump(int(k), shards) for k in keys]


def test_a_new_shard_takes_rows_only_into_itself():
    keys = np.arange(20_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    moved = before != after
    assert set(after[moved]) == {8}
    assert abs(moved.mean() - 1 / 9) < 0.01


def test_slots_are_gapless_also_for_repeated_and_null_keys(spark):
    rows = [(i % 50, "t" * (i % 7)) for i in range(400)] + [(None, None)] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS slot").repartition(5)
    placed = sharding.shard_documents(docs, 4).collect()
    assert len(placed) == len(rows)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for row in placed:
        slots[row.shard].append(row.slot)
        shard_of[row.doc_id].add(row.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert {r.size for r in placed if r.doc_id is None} == {1}
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0
