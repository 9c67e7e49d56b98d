import random

from salescope.llm.decontaminate import best_match, leaked_items, without_leaks


def distance_within(item, text):
    """Least edit distance of ``item`` to any stretch of ``text``, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_table():
    rng = random.Random(1)
    for _ in range(200):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 120)))
        distance, start, end = best_match(item, text)
        assert distance == distance_within(item, text) == distance_within(item, text[start:end])


def test_finds_all_items_within_the_budget(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8)))
    items = [(i, " ".join(word() for _ in range(rng.randint(10, 20)))) for i in range(12)]
    rows = []
    for d in range(60):
        text = [word() for _ in range(rng.choice([3, 10, 40]))]
        if d % 3:
            item = list(rng.choice(items)[1])
            for _ in range(rng.randint(0, len(item) // 12)):
                item[rng.randrange(len(item))] = rng.choice(["", "x", "yz"])
            text.insert(rng.randrange(len(text)), "".join(item).upper().replace(" ", "\n ", 2))
        rows.append((d, " ".join(text)))
    rows += [(900, None), (901, ""), (None, items[0][1]), (902, "zz " * 400_000 + items[1][1])]
    benchmark = items + [(50, None), (51, ""), (52, "a b"), (53, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as item_id")
    found = leaked_items(docs, spark.createDataFrame(benchmark, "item_id long, text string"), pass_chars=500).collect()
    flat = lambda t: " ".join((t or "").lower().split())
    expected = {(d, i) for d, t in rows if d != 902 for i, item in benchmark if len(flat(item)) >= 40
                and distance_within(flat(item), flat(t)) <= int(len(flat(item)) * 0.05)} | {(902, 1)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    texts = dict(rows)
    for r in found:
        item = flat(dict(benchmark)[r.item_id])
        assert distance_within(item, flat(texts[r.doc_id][r.start:r.end])) == r.distance


def test_leaking_documents_go(spark):
    item = "what is the capital of the smallest country in the world by area"
    docs = spark.createDataFrame([(1, f"q: {item}?", "x"), (2, "clean", "y"), (3, None, "z")],
                                 "doc_id long, text string, leaked_id string")
    out = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == {2, 3}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert without_leaks(docs, empty).count() == 3
    assert leaked_items(docs.limit(0), empty).count() == 0
