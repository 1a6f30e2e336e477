"""Components of graphs that one task holds, and of graphs that many tasks share."""

import numpy as np
import pytest

from gridcast.llm import components


def smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("edges_per_task", [1_000_000, 150])
def test_hubs_chains_and_pairs(spark, rng, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    hub = [(5_000, int(n)) for n in rng.permutation(np.arange(5_001, 5_301))]
    chain = [(n, n + 1) for n in range(100, 130)]
    pairs = [(int(a), int(b)) for a, b in rng.integers(10_000, 10_200, (120, 2)) if a != b]
    edges = hub + chain + pairs + [(5_300, 7), (7, 7)] + hub[:20]
    table = spark.createDataFrame([*edges, (None, 1), (2, None)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    wanted = smallest_reachable([e for e in edges if e[0] != e[1]])
    assert found.items() <= wanted.items()
    assert all(wanted[n] == n for n in wanted.keys() - found.keys())


def test_edges_of_a_hub_are_spread(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    sizes = spark.sparkContext.accumulator(0)
    held = components._contract

    def contract(batches):
        batches = list(batches)
        if sum(b.num_rows for b in batches) > 200:
            sizes.add(1)
        yield from held(iter(batches))

    monkeypatch.setattr(components, "_contract", contract)
    star = spark.range(1, 1_001).selectExpr("0L as a", "id as b")
    assert components.connected_components(star).where("component = 0 and node > 0").count() == 1_000
    assert sizes.value == 0
