import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from salescope.llm.personal_data import disclosing_words, found_entities, sanitised_text, sensitive_spans, summary


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(int(d) * 2))) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    """Entities by the patterns as Python reads them."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0])]


def test_entities_equal_python_patterns(spark):
    # Random strings of the characters that the patterns treat specially, and invented data.
    rng = random.Random(1)
    bits = ["a", "b.c", "@", ".", "1", "12", "255", "256", "0", "+", "-", " ", "(", ")", "é", "_", "\U0001f600", "x@y.z", "\n",
            "4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.1", "000001"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    texts += [None, "", "9" * 50_000, "a" * 50_000, "1." * 20_000, "a@b.cc " * 300, "+1" + " " * 9000 + "2", "a@b.cc_x@d.ee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as entities", "2 as held")
    for r in summary(sensitive_spans(docs)).collect():
        want = expected(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id][:200]
        assert r.spans.startswith(listed)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x for k, _, _ in want) for x in ("email", "ip", "card", "phone"))


def test_disclosing_words_are_found_and_replaced(spark):
    # Invented: one address always appears beside the same nickname.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    texts = [" ".join(word() for _ in range(30)) for _ in range(300)]
    for i in range(6):
        texts[i] = f"{word()} {word()} write to Zorbulon at z@mail.example {word()}"
    texts[20] += " zorbulon"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sensitive_spans(docs).join(docs, "doc_id")
    rows = {r.doc_id: r for r in found.withColumn("clean", sanitised_text(F.col("text"), F.concat("entities", "terms"))).collect()}
    assert {t.value for r in rows.values() for t in r.terms} <= {"zorbulon", "write"}
    assert "zorbulon" in {t.value for t in rows[20].terms}
    assert "orbulon" not in rows[0].clean and "[EMAIL]" in rows[0].clean
    assert rows[100].clean == texts[100]


def test_entities_met_once_have_disclosing_words(spark):
    # Invented: each address stands in one text only, or in exact copies of it, beside a name of its own.
    common = "please send all of your questions about the order"
    texts = [f"{common} {i}" for i in range(300)]
    texts[0] = f"{common} to Zorbulon at z@mail.example"
    texts[1:41] = [f"{common} to Quexitar at q@mail.example"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.doc_id: {t.value for t in r.terms} for r in sensitive_spans(docs).collect()}
    assert terms[0] == {"zorbulon"}
    assert all(terms[i] == {"quexitar"} for i in range(1, 41))
    assert not any(terms[i] for i in range(41, 300))


def test_places_are_those_of_the_original_text(spark):
    # Invented names. Lower case makes two characters of each dotted capital I.
    common = "please send all of your questions about the order"
    texts = [f"{common} {i}" for i in range(300)]
    texts[0] = f"\u0130\u0130\u0130 {common} to Zorbulon at z@mail.example, ZORBULON"
    texts[1] = "Zorbulon1 \u00e9zorbulon zorbulon@mail.example zorbulon"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.terms for r in sensitive_spans(docs).where("doc_id < 2").collect()}
    assert [texts[0][t.start:t.end] for t in found[0] if t.value == "zorbulon"] == ["Zorbulon", "ZORBULON"]
    assert all(texts[i][t.start:t.end].lower() == t.value for i in found for t in found[i])
    assert all([(t.kind, t.start) for t in terms] == sorted((t.kind, t.start) for t in terms) for terms in found.values())
    assert [t.start for t in found[1] if t.value == "zorbulon"] == [texts[1].rindex("zorbulon")]


def test_disclosures_equal_a_count_by_hand(spark):
    # Random words around invented addresses.
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words = [rng.choice(["alpha", "beta", "gamma", "delta", "Omega", "kappa", "of"]) for _ in range(rng.randint(3, 25))]
        if rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), f"{rng.choice('xyz')}@mail.example")
        texts.append(" ".join(words))
    together, holders, documents = {}, {}, {}
    for text in texts:
        for word in set(re.findall(r"\w+", text.lower())):
            documents[word] = documents.get(word, 0) + 1
        for m in re.finditer(r"[xyz]@mail\.example", text):
            holders[m[0]] = holders.get(m[0], 0) + 1
            words = lambda side: [w for w in re.findall(r"\w+", side.lower()) if len(w) >= 3]
            for word in {*words(text[:m.start()])[-8:], *words(text[m.end():])[:8]}:
                together[m[0], word] = together.get((m[0], word), 0) + 1
    want = {}
    for (entity, word), met in together.items():
        share = holders[entity] / len(texts)
        value = 1 - math.log(min((met + share) / (documents[word] + 1), 1)) / math.log(share)
        want[word] = max(want.get(word, 0), value)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = found_entities(docs).where("size(entities) > 0")
    found = {r.word: r.disclosure for r in disclosing_words(docs, held, least=0.0).collect()}
    assert found.keys() == {w for w, v in want.items() if v >= 0}
    assert all(abs(found[w] - want[w]) < 1e-9 for w in found)


def test_very_many_addresses_in_one_text(spark):
    text = "Zorbulon a@b.cc " * 100_000
    docs = spark.createDataFrame([(i, f"plain words {i}") for i in range(50)] + [(99, text)], "doc_id long, text string")
    row = sensitive_spans(docs).where("doc_id = 99").selectExpr(
        "size(entities) as found", "entities[99999].start as last", "size(terms) as words", "terms[99999].end as word_end").first()
    assert row == (100_000, len(text) - 7, 100_000, len(text) - 8)


def test_empty_table(spark):
    assert sensitive_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
