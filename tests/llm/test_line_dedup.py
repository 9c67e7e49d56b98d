import random

from salescope.llm.line_dedup import repeated_lines, without_repeated_lines


def words(line):
    return set("".join(c if c.isalnum() else " " for c in line.lower()).split())


def brute(rows, threshold=0.8, least=1):
    """Every line that has an earlier line at the threshold, by comparing all pairs."""
    last = 1 << 63
    lines = sorted((last if d is None else d, i, words(line)) for d, text in rows
                   for i, line in enumerate((text or "").split("\n")) if len(words(line)) >= least)
    gone = [(None if d == last else d, i) for k, (d, i, s) in enumerate(lines)
            if any((e, j) < (d, i) and len(s & t) >= threshold * len(s | t) for e, j, t in lines[:k])]
    return sorted(gone, key=repr)


def corpus(seed=3):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyz") * rng.choice([1, 1, 1, 2, 3]) + str(rng.choice([1, 2, 33]))
    pool = [[word() for _ in range(rng.choice([2, 5, 6, 12, 60]))] for _ in range(40)]
    rows = []
    for d in range(120):
        lines = []
        for _ in range(rng.choice([1, 4, 9])):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                line[rng.randrange(len(line))] = word()
            lines.append(" ".join(line))
        rows.append((d, "\n".join(lines)))
    return rows + [(500, None), (501, ""), (502, "\n\n"), (None, rows[3][1]), (503, " ".join(f"v{i}" for i in range(50_000)))]


def pairs(found):
    return sorted(((r.doc_id, r.line) for r in found.collect()), key=repr)


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as line", "'a' as words")
    assert pairs(repeated_lines(docs)) == brute(rows)


def test_frequent_words_are_split_into_blocks(spark):
    rows = corpus(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert pairs(repeated_lines(docs, block_lines=16)) == brute(rows)


def test_second_look_at_lines_with_many_unlike_candidates(spark, monkeypatch):
    from salescope.llm import line_dedup

    monkeypatch.setattr(line_dedup, "SURE_CANDIDATES", 1)
    rows = corpus(5)
    assert pairs(repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == brute(rows)


def test_long_unlike_lines_are_not_compared_word_by_word(spark, monkeypatch, tmp_path):
    from salescope.llm import line_dedup

    compare, folder = line_dedup.compare, str(tmp_path)

    def counted(batches):
        import uuid

        for batch in batches:
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                file.write(str(batch.num_rows))
            yield from compare(iter([batch]))

    monkeypatch.setattr(line_dedup, "compare", counted)
    rng = random.Random(1)
    rows = [(d, " ".join(rng.sample([f"w{i}" for i in range(2000)], 150))) for d in range(60)]
    rows.append((60, rows[7][1].replace(" ", " new ", 1)))
    assert pairs(repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == brute(rows) == [(60, 0)]
    # One likeliest match a line at most.
    assert sum(int(file.read_text()) for file in tmp_path.iterdir()) <= len(rows)


def test_removal_keeps_columns_and_first_lines(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort one", "a"), (2, f"{line}\nother", "b"), (3, line, "c"), (4, None, "d"), (5, "", "e")],
        "doc_id long, text string, gone string")
    out = without_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=repr) == [
        (1, f"{line}\nshort one", "a"), (2, "other", "b"), (4, None, "d"), (5, "", "e")]


def test_copies_of_short_and_unspaced_lines_go(spark):
    docs = spark.createDataFrame(
        [(1, "All rights reserved.\n\n---\n今日は天気がいいので散歩に行きます。"), (2, "Home\nall rights reserved\n\n---\nnew"),
         (3, "今日は天気がいいので散歩に行きます。\nHome\nHome page")], "doc_id long, text string")
    assert pairs(repeated_lines(docs)) == [(2, 1), (3, 0), (3, 1)]
    assert [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()][1:] == ["Home\n\n---\nnew", "Home page"]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
