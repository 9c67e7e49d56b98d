import random

import pytest

from salescope.llm import components


def expected(edges):
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("few", [components.FEW_EDGES, 5])
def test_chains_stars_and_random_graphs(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(1000 - i, 1001) for i in range(50)] + [(7, 7), (5000, 5000)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = expected(edges)
    groups, wanted = {}, {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    for node, label in want.items():
        wanted.setdefault(label, set()).add(node)
    assert len(found) == len(want) and sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
