"""Connected components against a union-find, on chains, stars and odd edges."""

from __future__ import annotations

import random

from agora.operators.components import connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def test_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    ids = list(range(1000, 3000))
    rng.shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    edges += [(9999, x) for x in range(5000, 5300)]
    edges += [(rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400)) for _ in range(250)]
    edges += [(None, 7), (7, None), (8, 8), edges[0], edges[0][::-1]]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected(edges)
    assert len({got[x] for x in ids}) == 1


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
