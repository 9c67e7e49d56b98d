import hashlib
import random
import re

import pytest

from salescope.llm import prefix_trie


def expected(turns, without=()):
    """All nodes, from every beginning of every conversation."""
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "")
    convs = {c: [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == c), key=order)]
             for c in {t[0] for t in turns if t[0] is not None} | set(without)}
    nodes = {}
    for conv, own in convs.items():
        for depth in range(len(own) + 1):
            nodes.setdefault(tuple(own[:depth]), []).append(conv)
    out = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in under if p)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in under), sum(p not in inner for p in under), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_turns():
    # Short made-up turns, so that conversations often share a beginning.
    rng = random.Random(5)
    turns = []
    for conv in range(120):
        said = ["hi there"] * rng.choice([0, 3, 6]) + [rng.choice(["a", "b c", "", None, "d e f"]) for _ in range(rng.randint(0, 5))]
        turns += [(conv, i, ["user", None, "bot"][i % 3], text) for i, text in enumerate(said or ["x"])]
    turns += [(500 + i, None, "user", "same  again") for i in range(40)]
    return turns + [(7, None, "user", "early"), (None, 1, "user", "nobody's")]


@pytest.mark.parametrize("container_turns", [4, 60, 100_000])
def test_nodes_are_all_beginnings(spark, monkeypatch, container_turns):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 16)
    turns = made_up_turns()
    random.Random(1).shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as path", "2 as n")
    none = spark.createDataFrame([(900,), (3,)], "conv_id long")
    found = prefix_trie.prefix_trie(df.repartition(3), none, container_turns)
    assert found.columns == prefix_trie.COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == expected(turns, [900, 3])


def test_no_turns_and_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0
    none = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert list(map(tuple, prefix_trie.prefix_trie(empty, none).collect())) == expected([], [4, 2])
