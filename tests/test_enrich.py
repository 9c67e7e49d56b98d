"""Name normalisation, the categorisation client's retry rules, the category model."""

import json

import pytest

from conftest import data
from handmade import star
from salescope import schemas
from salescope.functions.classify import submit_with_retries
from salescope.operators import enrich
from salescope.sources import load_sources


def scripted(*replies):
    answers = dict(enumerate(replies, start=1))
    return lambda attempt: answers.get(attempt)


JOB = json.dumps({"job_id": "job-1"})


def test_retry_then_success():
    waits = []
    out = submit_with_retries(scripted((429, "{}"), (429, "{}"), (200, JOB)), 3, 20.0, waits.append)
    assert (out.job_id, out.attempts, out.error) == ("job-1", 3, None)
    assert waits == [20.0, 20.0]


@pytest.mark.parametrize("replies,attempts", [
    (((429, "{}"), (429, "{}"), (429, "{}"), (200, JOB)), 3),
    (((500, "{}"), (200, JOB)), 1),
    (((200, json.dumps({"status": "queued"})),), 1),
    (((200, json.dumps({"job_id": ""})),), 1),
    (((200, "not json"),), 1),
    ((), 1),
])
def test_errors_are_recorded_not_raised(replies, attempts):
    out = submit_with_retries(scripted(*replies), 3)
    assert out.job_id is None and out.attempts == attempts and out.error


def test_a_failed_request_is_recorded():
    def send(attempt):
        raise ConnectionError("connection reset")

    out = submit_with_retries(send, 3)
    assert out.job_id is None and out.attempts == 1 and "ConnectionError" in out.error


def test_normalized_names(spark):
    # Made-up names: case, padding, a no-break space, an accent and a NULL.
    rows = [(1, "Road RACER"), (2, "road racer"), (3, "  Solvé X "), (4, None)]
    product = spark.createDataFrame(rows, "product_id bigint, name string")
    out = {r["product_id"]: r["normalized_name"]
           for r in enrich.normalize_product_names(product).collect()}
    assert out == {1: "road racer", 2: "road racer", 3: "  solvé x ", 4: ""}
    again = enrich.normalize_product_names(
        product.selectExpr("product_id", "lower(coalesce(name, '')) AS name")).collect()
    assert {r["product_id"]: r["normalized_name"] for r in again} == out


def test_categorize_submits_each_content_once(spark):
    calls = []

    class Client:
        def __call__(self, content, language, attempt, scripted_replies):
            calls.append((content, attempt))
            if content == "slow" and attempt == 1:
                return 429, "{}"
            return 200, json.dumps({"job_id": f"job-{content}"})

    # Made-up products; two share a name that differs only in case.
    product = spark.createDataFrame(
        [(1, "Slow"), (2, "slow"), (3, "Fast"), (4, None)], "product_id bigint, name string")
    out = {r["product_id"]: r for r in enrich.categorize_products(
        product, client_factory=Client, partitions=1, sleep=lambda seconds: None).collect()}
    assert out[1]["job_id"] == out[2]["job_id"] == "job-slow" and out[1]["attempts"] == 2
    assert out[4]["content"] == "" and out[3]["attempts"] == 1
    assert out[1]["language"] == "English"


def test_category_model_held_out_accuracy(spark):
    src = load_sources(spark, data("sf0.01"))
    mapped = enrich.predict_missing_category  # the model is trained on mapped products only
    from salescope.operators.marts import dim_product
    labels = {r["product_id"]: r["product_category"] for r in dim_product(src).collect()
              if r["product_category"] is not None}
    ids = sorted(labels)
    held_out = set(ids[::5])
    # Hide the category of every fifth mapped product and predict it back.
    hidden = src.replace(product=src.product.selectExpr(
        *[f"CASE WHEN product_id IN ({','.join(map(str, held_out))}) THEN NULL "
          "ELSE subcategory_id END AS subcategory_id" if c == "subcategory_id" else c
          for c in schemas.PRODUCT.fieldNames()]))
    predicted = {r["product_id"]: r["predicted_category"] for r in mapped(hidden).collect()}
    hits = sum(predicted[i] == labels[i] for i in held_out)
    majority = max(list(labels.values()).count(c) for c in set(labels.values())) / len(labels)
    assert hits / len(held_out) > max(0.5, majority)


def test_one_submission_per_distinct_content_and_attempt(spark):
    calls = spark.sparkContext.accumulator(0)

    def factory():
        import json as json_codec

        def client(content, language, attempt, scripted_replies):
            calls.add(1)
            if content.startswith("busy") and attempt < 3:
                return 429, "{}"
            return 200, json_codec.dumps({"job_id": f"job-{content}"})
        return client

    # Made-up products: six rows, four distinct names once lower-cased.
    product = spark.createDataFrame(
        [(1, "Busy A"), (2, "busy a"), (3, "Calm"), (4, "CALM"), (5, "busy b"), (6, None)],
        "product_id bigint, name string")
    out = enrich.categorize_products(product, client_factory=factory, partitions=3,
                                     sleep=lambda seconds: None).collect()
    attempts = {r["content"]: r["attempts"] for r in out}
    assert attempts == {"busy a": 3, "calm": 1, "busy b": 3, "": 1}
    assert calls.value == sum(attempts.values())
    assert all(r["job_id"] and r["error"] is None for r in out)


def test_prediction_without_products_or_categories(spark):
    src = star(spark)
    assert enrich.predict_missing_category(src.replace(product=src.product.limit(0))).count() == 0
    found = enrich.predict_missing_category(src.replace(product_category=src.product_category.limit(0))).collect()
    assert len(found) == 3 and {r.predicted_category for r in found} == {None}
