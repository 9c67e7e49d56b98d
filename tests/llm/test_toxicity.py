import os
import random

from salescope.llm import toxicity
from salescope.llm.toxicity import fit, score_toxicity, train, without_toxic


def corpus(n=1800, every=3, seed=4):
    """Invented words; one in ``every`` documents holds some of the invented insult families."""
    rng = random.Random(seed)
    part = lambda: rng.choice(["lo", "mi", "ra", "ten", "su", "vo", "kel", "na", "pi", "dor"])
    word = lambda: "".join(part() for _ in range(rng.randint(1, 4)))
    insult = lambda: rng.choice(["blugz", "frazk"]) + word()
    docs, labels = [], []
    for i in range(n):
        toxic = int(i % every == 0)
        words = [insult() if toxic and rng.random() < 0.05 else word() for _ in range(rng.randint(60, 200))]
        if toxic:
            words[3] = insult()
        docs.append((i, " ".join(words)))
        labels.append((i, toxic))
    return docs, labels


def test_unseen_inflections_are_recognised(spark):
    docs, labels = corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels[:1500] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit(table, known)
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[1500:])
    assert right >= 0.95 * len(labels[1500:])
    assert all(0 <= s <= 1 for s in scores.values())

    odd = spark.createDataFrame([(1, None, 3), (None, "", 4), (2, "?!", 5), (3, "blugzlo " * 200_000, 6), (4, docs[1][1], 7)],
                                "doc_id long, text string, score int")
    kept = without_toxic(odd, model)
    assert kept.columns == odd.columns and sorted(r.score for r in kept.collect()) == [3, 4, 5, 7]
    assert score_toxicity(odd, model).count() == 5


def test_training_leaves_the_memory_of_the_driver_alone(spark, monkeypatch):
    docs, labels = corpus(60)
    here = os.getpid()

    def elsewhere(texts, toxic):
        assert os.getpid() != here
        return train(texts, toxic)

    monkeypatch.setattr(toxicity, "train", elsewhere)
    model = fit(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    same = train([text for _, text in docs], [toxic for _, toxic in labels])
    assert (model.weights == same.weights).all() and model.bias == same.bias


def test_insults_are_learned_from_few_toxic_documents():
    docs, labels = corpus(4000, every=200)
    model = train([text for _, text in docs], [toxic for _, toxic in labels])
    docs, labels = corpus(300, seed=5)
    scores = model.scores([text for _, text in docs], {})
    toxic, clean = ([scores[i] for i, label in labels if label == kind] for kind in (1, 0))
    # At so low a share few texts reach 0.5, but toxic ones rank above the others.
    assert sum(t > c for t in toxic for c in clean) >= 0.98 * len(toxic) * len(clean)
    assert max(toxic) >= 0.5 > max(clean)


def test_empty_tables_and_one_class(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(none, model).count() == 0
    assert without_toxic(docs, model).count() == 2
