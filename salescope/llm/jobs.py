"""One job per query on a text corpus: ``job(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``. Each job applies an operator
with its production parameters to the whole table and shapes its result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    decontaminate, html_text, jaccard_join, licenses, line_dedup, packing, personal_data, secrets, token_files, topk, toxicity,
)
from salescope.llm.shared import shared_folder, table


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return topk.highest_products(vectors, F.col("vec_id") % 20 == 0, 20).select(
        "query_id", "rank", "vec_id", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with coverage and place."""
    return licenses.license_notices(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, places, and words that disclose it."""
    return personal_data.summary(personal_data.sensitive_spans(table(spark, folder, "documents")))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts, places, and how many look live."""
    return secrets.summary(secrets.found_secrets(table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 2048 tokens."""
    return packing.pack_sequences(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    found = jaccard_join.similar_documents(table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "links", "keeper")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with small edits."""
    return decontaminate.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(table(spark, folder, "pages"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, with the line they repeat."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, read back from the ORC files that hold them all."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(table(spark, folder, "documents"), path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))
