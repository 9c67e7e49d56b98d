import math
import random

import numpy as np

from salescope.llm import topk


def brute(rows, k, picked):
    good = {(i, tuple(math.floor(64 * float(np.float32(x))) for x in v)) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in good:
        if picked(i):
            best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i and len(v) == len(q))[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out)


def rows(n):
    rng = random.Random(n)
    data = [(i, [rng.choice([-1.0, 0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(n)]
    data += [(n + i, [0.5] * 6) for i in range(80)]
    return data + [(None, [1.0] * 6), (9000, None), (9020, [None] + [1.0] * 5), (9040, [float("nan")] * 6),
                   (9060, [float("inf")] * 6), (9080, [1.0, 2.0]), (9081, [1.0, 1.0]), (9100, []), data[0], data[20]]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "PAGE", 16)
    monkeypatch.setattr(topk, "SHARD_VECTORS", 300)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    data = rows(600)
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>").selectExpr("*", "1 as size", "2 as rank")
    found = topk.highest_products(table, table.vec_id % 20 == 0, 7).collect()
    assert sorted(map(tuple, found)) == brute(data, 7, lambda i: i % 20 == 0)


def test_pages_are_skipped():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (40, 8))
    points = np.round(centres[rng.integers(0, 40, 8000)] + rng.normal(0, 1, (8000, 8)))
    level = (points ** 2).sum(1).max()
    points = np.column_stack((points, np.sqrt(level - (points ** 2).sum(1))))
    tree = topk.build(points, np.arange(8000), points.mean(0), rng)
    read = []
    tree["children"] = [type("Seen", (dict,), {"__contains__": lambda s, k: (read.append(1), dict.__contains__(s, k))[1]})(c)
                        for c in tree["children"]]
    topk.search(tree, level, np.append(centres[0], 0), 5)
    assert 0 < len(read) < len(tree["children"]) / 2


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.highest_products(table, table.vec_id % 20 == 0, 20).count() == 0
