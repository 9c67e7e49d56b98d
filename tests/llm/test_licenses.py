import random

from salescope.llm.licenses import NOTICES, align, license_notices, word_hashes


def in_order(a, b):
    """Longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_covers_what_is_there():
    rng = random.Random(1)
    template = [f"t{i}" for i in range(30)]
    for _ in range(50):
        text = [w for w in template if rng.random() > 0.1]
        for _ in range(3):
            text.insert(rng.randrange(len(text)), "new")
        words, at = word_hashes([" ".join(template), " ".join(["x"] * 20 + text + ["y"] * 20)])
        matched, start, end = align(words[:at[1]], words[at[1]:], 20)
        assert matched >= in_order(template, text) - 1 and 20 <= start < end <= 20 + len(text)


def test_short_notices_with_a_changed_word(spark):
    rows = [(1, "Contact us. All rights reserved."), (2, "Distributed under the MIT License"), (3, "Released under the MIT terms"),
            (4, "Copyright. All rights reserved"), (5, "under the MIT roof")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [
        (1, "All-rights-reserved", 0.75), (2, "MIT-short", 0.8), (3, "MIT-short", 0.8), (4, "All-rights-reserved", 1.0)]


def test_notices_and_spans(spark):
    filler = "lorem ipsum dolor sit amet " * 20
    rows = [(1, f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"),
            (2, f"{filler} {NOTICES['MIT'].replace('free of charge', 'gratis').upper()} {filler}"),
            (3, f"{filler} the version of the licence"), (4, None), (5, ""), (6, NOTICES["CC-BY-NC-4.0"] + " é " + NOTICES["CC-BY-NC-4.0"]),
            (None, NOTICES["GPL-3.0"]), (7, "w " * 500_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as license")
    found = license_notices(docs).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (None, "GPL-3.0")}
    assert sum(r.doc_id == 6 for r in found) == 2
    texts = dict(rows)
    apache = next(r for r in found if r.doc_id == 1)
    assert texts[1][apache.start:apache.end] == "Licensed under the Apache License, Version 2.0"
    mit = next(r for r in found if r.doc_id == 2)
    assert 0.8 < mit.coverage < 1 and texts[2][mit.start:mit.end].startswith("PERMISSION IS HEREBY")
    assert license_notices(docs.limit(0)).count() == 0
