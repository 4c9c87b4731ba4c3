import random

import pytest

from landfall.operators import components


def plain_components(links):
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    groups = {}
    for x in parent:
        groups.setdefault(root(x), set()).add(x)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("in_one_task", [10**6, 3])
def test_components_of_chains_stars_and_random_links(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(components, "LINKS_IN_ONE_TASK", in_one_task)
    rng = random.Random(1)
    links = [(f"c{k}", f"c{k + 1}") for k in range(250)] + [("s", f"s{k}") for k in range(40)]
    links += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    table = spark.createDataFrame([*links, *links[:5], ("x", None), ("s", "s")], "a string, b string")
    groups = {}
    for row in components.connected_components(table).collect():
        groups.setdefault(row.component, []).append(row.node)
    assert all(component in nodes for component, nodes in groups.items())
    assert sorted(map(sorted, groups.values())) == plain_components(links)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
