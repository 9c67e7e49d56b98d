import hashlib
import random
import re

from salescope.llm.secrets import found_secrets, summary


def expected(text):
    """Credentials by the patterns as Python reads them."""
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, g, least) in enumerate(rules)
             for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_credentials_equal_python_patterns(spark):
    # Random strings of invented keys and values.
    rng = random.Random(1)
    bits = ["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "é", "a1b2c3", "0123456789abcdef",
            "AKIA", "ABCDEFGH12345678", "\n", "x", "tokeN=AKIA", "/", "\U0001f600"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "f" * 50_000, "token" + " " * 50_000 + "=", "secret=abcdef " * 300]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, owner int")
    found = summary(found_secrets(docs)).collect()
    assert len(found) == len(texts)
    for r in found:
        want = expected(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id][:200]
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for k, _, _ in want) for x in ("assign", "access", "hex"))


def test_copied_examples_and_live_values(spark):
    # Invented credentials: one that every source quotes, one that a single source holds.
    example, live = "password=example12345", "token: q7Zx91LmPw04Ks"
    rows = [(i, f"see {example} here", f"s{i}") for i in range(5)]
    rows += [(10, f"set {live} now", "s1"), (11, "curl -H q7Zx91LmPw04Ks host", "s1"), (None, None, None), (12, "example12345", None)]
    found = {r.doc_id: r for r in summary(found_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert (found[0].n_live, found[0].n_example) == (0, 1) and (found[10].n_live, found[10].n_example) == (1, 0)
    assert found[11].spans == "reused:8:22" and found[11].n_reused == 1
    assert found[12].spans == "" and found[None].spans == ""


def test_short_and_dotted_live_values_are_found_again(spark):
    # Invented credentials.
    rows = [(1, "password=q7Zx91Lm", "a"), (2, "mail me q7Zx91Lm.", "a"), (3, "token: ey1Jh.b2Xc.Zz09", "b"), (4, "ey1Jh.b2Xc.Zz09 (old)", "b"),
            (5, "The secret: Kq3vTz81.", "c"), (6, "was Kq3vTz81 before", "c")]
    found = {r.doc_id: r.spans for r in summary(found_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert (found[2], found[4], found[6]) == ("reused:8:16", "reused:0:15", "reused:4:12")
    assert found[1] == "assign:0:17"


def test_very_many_credentials_in_one_text(spark):
    # Invented: every value occurs twice, once without its key word.
    text = " ".join(f"token=a{i:07d}bcde x a{i:07d}bcde" for i in range(50_000))
    row = summary(found_secrets(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"))).first()
    assert (row.n_assign, row.n_reused) == (50_000, 50_000)
    assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in expected(text)).encode()).hexdigest()


def test_empty_table(spark):
    assert found_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
