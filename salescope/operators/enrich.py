"""Product enrichment: normalised names, the categorisation service, category prediction."""

from __future__ import annotations

import time
from typing import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import classify
from salescope.functions.text import normalized_name
from salescope.session import shared_dir
from salescope.sources import Sources

MAX_ATTEMPTS = 3
BACKOFF_S = 20.0
LANGUAGE = "English"

RESULT_SCHEMA = "content string, job_id string, attempts int, error string"


def normalize_product_names(product: DataFrame) -> DataFrame:
    """product_id, the name unchanged, and its lower-case matching form ('' for NULL)."""
    return product.select("product_id", F.col("name").alias("product_name"),
                          normalized_name("name").alias("normalized_name"))


def categorize_products(product: DataFrame, client_factory: Callable | None = None,
                        replies: DataFrame | None = None, language: str = LANGUAGE,
                        max_attempts: int = MAX_ATTEMPTS, backoff_s: float = BACKOFF_S,
                        sleep: Callable[[float], None] | None = None,
                        partitions: int = 16) -> DataFrame:
    """Submit each distinct normalised product name once; record job id or error per product.

    ``client_factory()`` returns ``client(content, language, attempt, scripted)
    -> (status, body) | None`` and is called once per task, so an HTTP session
    is reused across a partition. With ``replies`` (a table of scripted
    service answers keyed by content and attempt) the answers are attached to
    each content by a join and replayed instead, without waiting between
    attempts. At most ``partitions`` tasks call the service concurrently.
    Contents are deduplicated before submission, so equal names get
    equal results and each (content, attempt) is submitted once; the result
    is checkpointed to the shared folder, so later actions never resubmit.
    """
    contents = normalize_product_names(product).select(
        "product_id", F.col("normalized_name").alias("content"))
    distinct = contents.select("content").distinct()
    if replies is not None:
        answers = (replies.filter(F.col("attempt").between(1, max_attempts))
                   .dropDuplicates(["content", "attempt"])
                   .groupBy("content")
                   .agg(F.collect_list(F.struct("attempt", "http_status", "body"))
                        .alias("replies")))
        distinct = distinct.join(answers, "content", "left")
        client_factory = client_factory or classify.scripted_client
        sleep = sleep or (lambda s: None)
    if client_factory is None:
        raise ValueError("categorize_products needs a client_factory or scripted replies")
    sleep = sleep or time.sleep
    # At most ``partitions`` tasks call the service at once.
    distinct = distinct.repartition(partitions, "content")
    shared_dir(product.sparkSession)
    # Executors run the retry loop from the classify module, shipped by value.
    cloudpickle.register_pickle_by_value(classify)
    results = distinct.mapInPandas(
        classify.classify_partitions(client_factory, language, max_attempts, backoff_s, sleep),
        RESULT_SCHEMA)
    results = results.checkpoint(eager=True)
    return contents.join(results, "content", "left").select(
        "product_id", "content", F.lit(language).alias("language"), "job_id",
        F.col("attempts").cast("int").alias("attempts"), "error")


def predict_missing_category(src: Sources, num_features: int = 1 << 12,
                             seed: int = 7) -> DataFrame:
    """Learn category from product text and attributes; predict it where it does not resolve.

    Training rows are catalogue products whose category name resolves;
    features are TF-IDF weights of hashed words and word pairs of the
    normalised name, colour, class and style codes, plus log list price. A
    multinomial naive Bayes model is fitted with Spark ML (one aggregation
    pass, so training cost grows linearly with the catalogue). Returns every
    product whose category does not resolve with its predicted category and
    the model's confidence; both are NULL if no category resolves at all.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, RegexTokenizer,
                                    StringIndexer, VectorAssembler)
    from pyspark.ml.functions import vector_to_array

    from salescope.operators.marts import dim_product

    products = dim_product(src).join(
        src.product.select("product_id", "product_class", "style"), "product_id")
    text = F.concat_ws(" ", normalized_name("product_name"),
                       F.concat(F.lit("color_"), F.lower(F.trim(F.coalesce("color", F.lit("none"))))),
                       F.concat(F.lit("class_"), F.lower(F.trim(F.coalesce("product_class", F.lit("none"))))),
                       F.concat(F.lit("style_"), F.lower(F.trim(F.coalesce("style", F.lit("none"))))))
    data = products.select(
        "product_id", "product_name", "product_category", text.alias("text"),
        F.log1p(F.coalesce(F.col("list_price").cast("double"), F.lit(0.0))).alias("log_price"))
    labeled = data.filter(F.col("product_category").isNotNull())
    unlabeled = data.filter(F.col("product_category").isNull())
    if labeled.isEmpty():
        return unlabeled.select("product_id", "product_name", F.lit(None).cast("string").alias("predicted_category"),
                                F.lit(None).cast("double").alias("confidence"))

    label = StringIndexer(inputCol="product_category", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    idf_words = IDF(inputCol="tf_words", outputCol="idf_words")
    idf_pairs = IDF(inputCol="tf_pairs", outputCol="idf_pairs")
    assemble = VectorAssembler(inputCols=["idf_words", "idf_pairs", "log_price"],
                               outputCol="features", handleInvalid="keep")
    model_stage = NaiveBayes(modelType="multinomial", smoothing=0.5)
    pipeline = Pipeline(stages=[label, tokens, pairs, tf_words, tf_pairs, idf_words, idf_pairs,
                                assemble, model_stage])
    model = pipeline.fit(labeled)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_name.transform(model.transform(unlabeled))
    return scored.select(
        "product_id", "product_name", "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"))


NORMALIZE_PRODUCT_NAMES_SQL = """
SELECT product_id, name AS product_name, lower(COALESCE(name, '')) AS normalized_name
FROM product
"""

# The retry rules restated over the scripted replies: attempt k answers with
# the (content, k) reply; only 429 moves on to the next attempt.
CATEGORIZE_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, lower(COALESCE(name, '')) AS content FROM product),
r AS (SELECT DISTINCT content, attempt, http_status, body FROM classify_reply
      WHERE attempt BETWEEN 1 AND 3),
d AS (SELECT DISTINCT content FROM c),
s AS (
  SELECT d.content, r1.http_status AS s1, r2.http_status AS s2, r3.http_status AS s3,
         r1.body AS b1, r2.body AS b2, r3.body AS b3
  FROM d LEFT JOIN r r1 ON r1.content = d.content AND r1.attempt = 1
  LEFT JOIN r r2 ON r2.content = d.content AND r2.attempt = 2
  LEFT JOIN r r3 ON r3.content = d.content AND r3.attempt = 3),
f AS (
  SELECT content,
         CASE WHEN s1 = 429 THEN (CASE WHEN s2 = 429 THEN 3 ELSE 2 END) ELSE 1 END AS attempts,
         CASE WHEN s1 = 429 THEN (CASE WHEN s2 = 429 THEN s3 ELSE s2 END) ELSE s1 END AS st,
         CASE WHEN s1 = 429 THEN (CASE WHEN s2 = 429 THEN b3 ELSE b2 END) ELSE b1 END AS body
  FROM s),
j AS (
  SELECT content, attempts, st,
         CASE WHEN st = 200 AND json_valid(body)
              THEN NULLIF(json_extract_string(body, '$.job_id'), '') END AS job_id
  FROM f)
SELECT c.product_id, c.content, 'English' AS language, j.job_id, j.attempts,
       CASE WHEN j.st IS NULL THEN 'no reply from service'
            WHEN j.st = 429 THEN 'rate limited after 3 attempts'
            WHEN j.st <> 200 THEN 'service returned HTTP ' || j.st
            WHEN j.job_id IS NULL THEN 'reply carries no job_id' END AS error
FROM c JOIN j ON j.content = c.content
"""
