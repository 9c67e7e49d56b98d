"""Toxicity scores from subword embeddings.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself; a document is the mean of its words, and a linear softmax turns
that into a probability. Vectors and softmax are trained jointly, so misspelt or
inflected words that were never seen share most of their n-grams with known ones.

The model is fitted on a bounded sample of labelled documents, in a task of its
own, and applied to all documents in the tasks. Spark's driver holds the fitted
weights only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices
from salescope.llm.words import mix

# The model is fitted on at most so many labelled documents, none longer than so many characters.
SAMPLE_DOCUMENTS = 5000
SAMPLE_CHARS = 8000
BUCKETS = 1 << 18
# Buckets that fewer documents of the sample hold are not trained.
LEAST_DOCUMENTS = 3
DIMENSIONS = 4
EPOCHS = 8
RATE = 2.0
BATCH = 64
# A word counts for at most this share of its text, so neither a repeated word
# nor the few words of a short text outweigh what long texts teach.
LARGEST_SHARE = 0.01
WORD = re.compile(r"[^\W\d_]+")
KNOWN_WORDS = 300_000


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of 3 to 5 letters of each word and of each whole word.

    Returns the buckets, word by word, and the offset where each word's begin.
    """
    size = np.array([len(w) + 2 for w in words], np.int64)
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(codes))
    found, owner = [], []
    total = np.zeros(len(codes), np.uint64)
    for n in range(1, 6):
        total = mix(total + np.concatenate((codes[n - 1:], np.zeros(min(n - 1, len(codes)), np.uint64))))
        if n >= 3:
            found.append(total[left >= n])
            owner.append(word[left >= n])
    found.append(mix(np.bincount(word, (mix(codes * left.astype(np.uint64)) >> np.uint64(24)).astype(np.float64),
                                 len(words)).astype(np.uint64)))
    owner.append(np.arange(len(words)))
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    ids = (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int32)
    return ids, np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(words)))))


def shares(text: str | None) -> dict[str, float]:
    """The words of a text with the share of it that each counts for."""
    counts = Counter(WORD.findall((text or "").lower()))
    total = sum(counts.values())
    return {word: min(n / total, LARGEST_SHARE) for word, n in counts.items()}


def bags(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text with their weights."""
    held = [shares(t) for t in texts]
    place = {word: i for i, word in enumerate(dict.fromkeys(w for h in held for w in h))}
    ids, offsets = subwords(list(place))
    size = np.diff(offsets)
    out = []
    for h in held:
        own = np.fromiter((place[w] for w in h), np.int64, len(h))
        each = size[own]
        at = np.repeat(offsets[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
        buckets, into = np.unique(ids[at], return_inverse=True)
        weights = np.repeat(np.fromiter(h.values(), np.float64, len(h)) / each, each)
        out.append((buckets, np.bincount(into, weights, len(buckets)).astype(np.float32)))
    return out


class Model:
    """A trained model, folded into one weight per bucket (both layers are linear)."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability that each text is toxic; ``known`` keeps the weights of words met before."""
        held = [shares(t) for t in texts]
        new = list({w for h in held for w in h if w not in known})
        if new:
            ids, offsets = subwords(new)
            known.update(zip(new, (np.add.reduceat(self.weights[ids], offsets[:-1]) / np.diff(offsets)).tolist()))
        logits = np.array([sum(known[w] * share for w, share in h.items()) for h in held]) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def train(texts: list[str | None], toxic: list[int], seed: int = 7) -> Model:
    """Fit vectors and softmax jointly with AdaGrad.

    Buckets that too few of the texts hold keep a zero vector. A text of the
    rarer class counts for more, by the square root of how rare it is, so a few
    toxic texts among thousands still teach their words. With labels of one class only, every text gets that class; without any, class 0.
    """
    if len(set(toxic)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 20.0 if toxic and toxic[0] else -20.0)
    labels = np.array(toxic, np.int64)
    docs = [b for start in range(0, len(texts), 256) for b in bags(texts[start:start + 256])]
    held = np.bincount(np.concatenate([ids for ids, _ in docs]), minlength=BUCKETS) >= LEAST_DOCUMENTS
    docs = [(ids[held[ids]], weights[held[ids]]) for ids, weights in docs]
    worth = np.sqrt(len(docs) / (2 * np.bincount(labels, minlength=2)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, BUCKETS)).astype(np.float32) * held
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full(BUCKETS, 1e-8, np.float32)
    soft_squares, bias_squares = np.full((DIMENSIONS, 2), 1e-4), np.full(2, 1e-4)
    for _ in range(EPOCHS):
        order = rng.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            ids = np.concatenate([docs[k][0] for k in chosen])
            weights = np.concatenate([docs[k][1] for k in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(docs[k][0]) for k in chosen])
            documents = np.stack([np.bincount(owner, weights * v[ids], len(chosen)) for v in vectors], 1)
            logits = documents @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen]] -= 1
            error = chance * worth[labels[chosen], None] / len(chosen)
            back = error @ softmax.T
            steps = np.stack([np.bincount(ids, weights * back[owner, k], BUCKETS) for k in range(DIMENSIONS)])
            squares += (steps ** 2).mean(0)
            vectors -= (RATE * steps / np.sqrt(squares)).astype(np.float32)
            slope = documents.T @ error
            soft_squares += slope ** 2
            softmax -= RATE * 0.1 * slope / np.sqrt(soft_squares)
            bias_squares += error.sum(0) ** 2
            bias -= RATE * 0.1 * error.sum(0) / np.sqrt(bias_squares)
    return Model(((softmax[:, 1] - softmax[:, 0]) @ vectors).astype(np.float32), float(bias[1] - bias[0]))


def scorer(model):
    """Function from documents to their scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = Model(*model.value), {}
        for batch in slices(batches, "text"):
            if len(known) > KNOWN_WORDS:
                known.clear()
            scores = pa.array(fitted.scores(batch.column("text").to_pylist(), known), pa.float64())
            yield batch.set_column(batch.schema.get_field_index("text"), "score", scores)

    return score


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model that all rows (``doc_id``, ``toxic``, ``text``) of a task teach, as one row."""
    sample = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["doc_id"])
    model = train([row["text"] for row in sample], [row["toxic"] for row in sample])
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a sample of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) covers.

    The sample holds up to ``SAMPLE_DOCUMENTS`` documents of at most
    ``SAMPLE_CHARS`` characters, taken in the order of a hash of the doc_id. Null
    texts, labels and ids are left out.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = F.length("text") <= SAMPLE_CHARS
    # The texts themselves are only joined to the chosen ids, whose number is bounded.
    chosen = (docs.where(usable).select("doc_id").distinct().join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    sample = (docs.where(usable).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))
    model = sample.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    # Without any row there may be no task either.
    return Model(np.frombuffer(model.weights, np.float32), model.bias) if model else train([], [])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row of ``docs``.

    Whole texts are scored. Null, empty and wordless texts get the model's prior.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scorer(shared), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.drop("text").schema.add("score", "double")
    return rows.mapInArrow(scorer(shared), schema).where(F.col("score") < threshold).select("row.*")
