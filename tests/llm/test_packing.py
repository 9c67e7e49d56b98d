import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from salescope.llm import packing


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(100):
        steps = [rng.randint(1, 6) for _ in range(rng.randint(1, 30))]
        places, penalties = np.cumsum([0] + steps), np.array([rng.randint(0, 5) for _ in range(len(steps) + 1)])
        best = [0] + [None] * len(steps)
        for i in range(1, len(places)):
            best[i] = min(best[j] + 10 - (places[i] - places[j]) + penalties[i]
                          for j in range(i) if places[i] - places[j] <= 10)
        cuts = packing.choose_cuts(places, penalties, 10)
        assert cuts[0] == 0 and cuts[-1] == len(places) - 1
        assert all(0 < places[b] - places[a] <= 10 for a, b in zip(cuts, cuts[1:]))
        assert sum(10 - (places[b] - places[a]) + penalties[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def rows():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 9))) + rng.choice(["", "", ",", ".\n", "'s"])
    texts = [" ".join(word() for _ in range(rng.choice([1, 40, 900]))) for _ in range(120)]
    texts += [None, "", " ", "a  b", "a   b", "x\n  y", "x \n y", "x\n\n y", "  a b", "a\tb \tc", "<|endoftext|> z",
              " lead", "trail ", "it's 12²٣ don't", "x \n\ny", "é \U0001f600", "q" * 30_000, "\x1c a\x85 b"]
    return [(i if i % 50 else None, t) for i, t in enumerate(texts)] + [(7, texts[7])]


def test_pieces_give_back_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROUND", 20_000)
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "1 as length").coalesce(2)
    found = packing.pack_sequences(docs).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    encoded = {}
    for doc_id, text in data:
        encoded.setdefault(doc_id, []).append(
            np.array(reference.encode(text or "", add_special_tokens=False).ids + [1], "<u4"))
    assert sum(r.length for r in found) == sum(len(i) for many in encoded.values() for i in many)
    for r in found:
        assert any(len(i) == r.doc_tokens and zlib.crc32(i[r.start:r.start + r.length].tobytes()) == r.ids_crc32
                   for i in encoded[r.doc_id])
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 2048
    assert sum(r.length for r in found) > 0.9 * 2048 * (len(sequences) - 2)


def test_empty_table(spark):
    assert packing.pack_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
