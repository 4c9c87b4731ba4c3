"""The conversation trie against a plain one, and its parts against simple loops."""

import hashlib
import random
from collections import defaultdict

import pytest

from landfall.llm.ordering import in_order
from landfall.llm.prefix_trie import prefix_trie
from landfall.llm.tree_sums import sums_in_task

SCHEMA = "conv_id long, turn long, role string, text string, words string"


def plain_trie(conversations):
    """The expected nodes; ``conversations`` maps ids to lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].replace("\x0b", " ").replace("\x0c", " ").split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("task_weight", [3, 40, 100_000])
def test_trie_matches_a_plain_one(spark, task_weight):
    rng = random.Random(task_weight)
    # Made-up turns: many share their beginnings, some conversations are copies, one is long.
    conversations = {k: [(rng.choice(["user", ""]), rng.choice(["a", "b c", ""])) for _ in range(rng.randrange(5))] for k in range(60)}
    conversations |= {k: [("system", "be kind and brief"), ("user", "hello")] for k in range(100, 130)}
    conversations[200] = [("user", f"step {k % 7}") for k in range(150)]
    conversations[201] = conversations[200][:90] + [("user", "another way")]
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows + [(None, 0, "user", "no id", "x")], SCHEMA), ids, task_weight=task_weight)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(conversations)


def test_empty_table_gives_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_and_chains_go_on_over_tasks(spark):
    rows = [(7 if k % 3 else k % 5, k, 11 * k) for k in range(400)]
    df = spark.createDataFrame(rows, "g long, k long, h long").repartition(5)
    found = defaultdict(list)
    for r in in_order(df, "g", ["k"], "place", chained=["h"]).collect():
        found[r["g"]].append((r["place"], r["k"], r["h"]))
    for group, values in found.items():
        values.sort()
        chain = 0
        for at, (place, k, h) in enumerate(values, 1):
            chain = (chain * 0x9E3779B97F4A7C15 + 11 * k) % 2**64
            assert (place, h % 2**64) == (at, chain)
        assert [k for _, k, _ in values] == sorted(k for g, k, _ in rows if g == group)


def test_subtree_sums_of_random_trees():
    rng = random.Random(5)
    for shape in (1, 3, 200):
        parent = [-1] + [rng.randrange(max(0, k - shape), k) for k in range(1, 300)]
        value = [rng.randrange(9) for _ in parent]
        weight, expected = [1] * len(parent), list(value)
        for k in range(len(parent) - 1, 0, -1):
            weight[parent[k]] += weight[k]
            expected[parent[k]] += expected[k]
        assert sums_in_task(parent, weight, [value]) == [expected]
