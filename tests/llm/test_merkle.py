import hashlib

import pyspark.sql.functions as F
import pytest

from salescope.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, arity):
    """Top of the tree over ``nodes``, and for each the digests left and right of its path."""
    steps, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for leaf, at in enumerate(owner):
            run, slot = runs[at // arity], at % arity
            steps[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes, owner = [sha("".join(run)) for run in runs], [at // arity for at in owner]
    return nodes[0], steps


def expected(rows, arity):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    first = lambda v: (v is not None, v if v is not None else 0)
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((first(row[0]), sha("".join(map(field, row))), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    inner = [tree([leaf for _, leaf, _ in sorted(sources[s])], arity) for s in order]
    root, upper = tree([top for top, _ in inner], arity)
    return sorted(((doc_id, leaf, subroot, root, own + above)
                   for s, (subroot, steps), above in zip(order, inner, upper)
                   for (_, leaf, doc_id), own in zip(sorted(sources[s]), steps)), key=repr)


ROWS = [(i * 7 % 101, ["a", "b", "é", None, "Z", ""][min(i % 11, 5)], "en", i, f"Text {i}") for i in range(101)]
ROWS += [(500, "lone", None, None, None), (None, "b", "en", 0, ""), (None, "b", "en", 0, ""), (3, "b", "en", 4, "é\n")]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_digests_and_paths_are_those_of_a_tree_built_by_hand(spark, arity):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, lang string, n_chars long, text string")
    found = merkle.manifest(docs.withColumn("path", F.lit(1)).repartition(5), arity=arity).collect()
    assert sorted(((*r[:4], [tuple(s) for s in r.path]) for r in found), key=repr) == expected(ROWS, arity)


def test_only_untouched_copies_fold_to_the_root(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, lang string, n_chars long, text string")
    copy = F.struct("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(
        F.col("text")).alias("text"))
    found = merkle.audit(docs.withColumn("copy", copy), "copy").collect()
    assert len(found) == len(ROWS)
    for r in found:
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and r.doc_id != 500
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_empty_table_and_single_row(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    one = merkle.manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert one.leaf == one.subroot == one.root == sha("1:1----") and one.path == []
