import random

import pytest

from wherewise.llm import toxicity

SYLLABLES = ["an", "the", "ing", "or", "re", "on", "es", "ti", "ou", "ble", "sh", "nd"]


def texts(seed, n, insults=()):
    """Invented prose; the toxic share holds invented insults."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(SYLLABLES) for _ in range(rnd.randint(1, 4)))
    return [" ".join(rnd.choice(insults) if insults and rnd.random() < .08 else word() for _ in range(rnd.randint(40, 200)))
            for _ in range(n)]


INSULTS = ["grobnik", "grobnard", "zwuff", "pluggerhead"]


@pytest.fixture(scope="module")
def model():
    return toxicity.fit(texts(1, 120, INSULTS), texts(2, 400))


def test_held_out_accuracy(model):
    evidence = model.scorer()
    toxic, clean = ([model.score(evidence(t)) for t in texts(k, 150, i)] for k, i in ((3, INSULTS), (4, ())))
    assert sum(s >= 0.7 for s in toxic) >= 140 and sum(s >= 0.7 for s in clean) <= 3
    assert all(0 <= s <= 1 for s in toxic + clean)


def test_few_insults_far_apart_do_not_add_up(model):
    evidence, filler = model.scorer(), "the " * 300
    spread, close = filler.join(INSULTS), " ".join(INSULTS)
    assert evidence(spread) == max(map(evidence, INSULTS)) < evidence(close) == evidence(filler + close + " " + filler)


def test_scores_and_filter(spark, documents, model):
    rows = list(enumerate(texts(5, 20, INSULTS) + texts(6, 20))) + [(90, None), (91, ""), (None, "x"), (1, "x"), (1, "x")]
    docs = documents(rows)
    scores = toxicity.score_documents(docs, model).collect()
    assert len(scores) == len(rows) and all(r.predicted == (r.score >= 0.7) for r in scores)
    assert {r.score for r in scores if r.doc_id in (90, 91)} == {0.0}
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(1 - r.predicted for r in scores)


def test_training_uses_labels_only(spark, documents):
    rows = list(enumerate(texts(7, 60, INSULTS) + texts(8, 200)))
    labels = [(i, int(i < 60)) for i, _ in rows] + [(3, None), (None, 1), (5, 1)]
    model = toxicity.train(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert b"grobnik" in model.toxic and b"grobnik" not in model.ordinary


def test_without_labels_nothing_is_toxic(spark, documents):
    model = toxicity.train(documents([(1, "text")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score_documents(documents([(1, "text")]), model).collect()] == [0.0]
    assert toxicity.score_documents(documents([]), model).count() == 0
