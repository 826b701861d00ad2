"""Connected components against union-find, on random graphs, a long path and a hub."""

from __future__ import annotations

import random

import pytest

from pvlens.operators.graphs import connected_components


def _expected(links):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("kind", ["random", "path", "hub", "none"])
def test_components_match_union_find(spark, kind):
    rand = random.Random(4)
    links = {
        "random": [(rand.randrange(400), rand.randrange(400)) for _ in range(260)] + [(1, None), (None, None), (5, 5)],
        "path": [(i, i + 1) for i in rand.sample(range(300), 300)],
        "hub": [(7, i) for i in range(200)] + [(900, 901)] * 3,
        "none": [],
    }[kind]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _expected(links)
