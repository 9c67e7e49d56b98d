import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from salescope.llm import token_files
from tests.llm.test_packing import rows


def test_files_give_back_every_document_in_order(spark, scratch_dir):
    data = rows() + [(900, "Ça VA ? bien sûr it's don'T 12³ é İstanbul ΣΑΣ <|startoftext|> x\x1cy")]
    random.Random(3).shuffle(data)
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "'x' as ids").repartition(5)
    token_files.write_tokens(docs, f"{scratch_dir}/tokens")
    tokens = token_files.read_tokens(spark, f"{scratch_dir}/tokens")
    found = {r.start: r for r in token_files.token_checksums(tokens).collect()}
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    reference.encode_special_tokens = True
    at = 0
    for doc_id, text in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[at]) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert len(found) == len(data)


def test_lookups_read_few_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "INDEX_ROWS", 1000)
    docs = spark.range(0, 40_000, 2).selectExpr("id as doc_id", "'word ' || id as text")
    token_files.write_tokens(docs, f"{scratch_dir}/tokens")
    stored = spark.read.orc(f"{scratch_dir}/tokens")
    reader = lambda doc_id: stored.where(f"doc_id = {doc_id}").mapInArrow(lambda b: b, stored.schema)
    assert reader(30_000).count() == 1 and reader(30_001).count() == 0
    plan = stored.where("doc_id = 3")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,3)" in plan


def test_empty_table(spark, scratch_dir):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/tokens")
    assert token_files.token_checksums(token_files.read_tokens(spark, f"{scratch_dir}/tokens")).count() == 0
