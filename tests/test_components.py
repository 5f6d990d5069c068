"""Connected components against a union-find over small invented graphs."""

from __future__ import annotations

import random

from kiln.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graph_with_chain_hub_loops_and_nulls(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1040))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(5, x) for x in range(200, 260)]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(45)]
    edges += [(7777, 7777), (None, 3), (8888, None), (5, 200)]
    assert found(spark, edges) == expected(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}
