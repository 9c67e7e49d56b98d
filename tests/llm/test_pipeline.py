import os

import corpus_pipeline
from tests.conftest import data


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = docs.limit(60).unionByName(spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "?", None, None, 1)], docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, odd, folder)
        assert out.columns == docs.columns
        assert {None, "", "?"} <= {r.text for r in out.collect()}


def test_near_duplicates_leave_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text), (1, text + " x"), (1, text + " x"), (2, "other words stand here"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, text + " x"), (2, "other words stand here"), (5, None), (5, None)]


def test_whole_run_ends_in_packed_pieces(spark):
    rows = corpus_pipeline.run(spark, data("sf0.001"))
    assert rows.columns[:3] == ["doc_id", "start", "length"] and rows.count() > 0
