import random

from salescope.llm.jaccard_join import prefix_depth, similar_documents


def grams(text, width=5):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(rows, threshold=0.8):
    """Links and classes by comparing all pairs of rows."""
    sets = [grams(text) for _, text in rows]
    linked = [[j for j in range(len(rows)) if i != j and sets[i]
               and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in range(len(rows))]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i]] + [label[j] for j in linked[i]]) for i in range(len(rows))]
    groups = {}
    for i, group in enumerate(label):
        groups.setdefault(group, []).append(rows[i][0])
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return sorted(((d, least[label[i]] if sets[i] else d, len(linked[i])) for i, (d, _) in enumerate(rows)),
                  key=repr)


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows, n = [], 0
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                text[rng.randrange(len(text))] = word()
            rows.append((n, " ".join(text)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " ,.!"), (None, rows[0][1]), (None, "one two"), (3, "other text, same id"),
             rows[5], (n + 3, "One, TWO"), (n + 4, "w" * 3_000_000)]
    return rows


def test_links_and_classes_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as class_id", "'x' as label")
    found = similar_documents(docs).collect()
    assert sorted(((r.doc_id, r.class_id, r.links) for r in found), key=repr) == brute(rows)
    kept = {(r.class_id, r.text_key) for r in found if r.keeper}
    assert {c for c, _ in kept} == {r.class_id for r in found}


def test_groups_larger_than_a_block(spark, monkeypatch):
    from salescope.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i * 3] + ["x"] + base[i * 3:])) for i in range(40)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.class_id, r.links) for r in found), key=repr) == brute(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_is_shortened_for_lower_thresholds():
    assert prefix_depth(0.95) > prefix_depth(0.8) > prefix_depth(0.5)
