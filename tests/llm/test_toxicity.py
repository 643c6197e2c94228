"""Toxicity on held-out texts. All texts are made up for this test, insults included."""

import random
import zlib

import numpy as np

from bugsift.llm.toxicity import LabelModel, score_toxicity


def test_held_out_accuracy(spark):
    """Toxic texts use an English insult or inflected words of a stem that only the reviews can teach."""
    rng = random.Random(2)
    plain = ["".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts, toxic = {}, {}
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(5, 60))
        toxic[i] = int(i % 6 == 0)
        if toxic[i]:
            insult = lambda: rng.choice(["idiot", "Moron,", "zurk" + rng.choice(plain), "zurk" + rng.choice(plain)])
            words[2:2] = [insult(), "you", insult()]
        texts[i] = " ".join(words)
    texts |= {1000: None, 1001: "", 1002: "word " * 50_000}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([*toxic.items(), (5, 0), (None, 1), (1001, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert found.keys() == texts.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in found.items())
    unseen = [i for i in toxic if found[i]["held_out"]]
    assert np.mean([found[i]["predicted"] == toxic[i] for i in unseen]) > 0.97
    assert not any(found[i]["predicted"] for i in (1000, 1001, 1002))


def test_without_reviews_the_lexicons_decide(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "good morning"), (2, "good morning"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert sorted((r["doc_id"] or 0, r["predicted"]) for r in score_toxicity(docs, none).collect()) == [(0, 0), (1, 1), (2, 0), (2, 0)]
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_label_model_finds_error_rates():
    """Two independent voters and one that copies the first: the copy adds little."""
    rng = np.random.default_rng(4)
    truth = rng.random(40_000) < 0.2
    review = np.where(rng.random(len(truth)) < 0.97, truth, ~truth)
    first = np.where(truth, rng.random(len(truth)) < 0.8, rng.random(len(truth)) < 0.1)
    second = np.where(truth, rng.random(len(truth)) < 0.6, rng.random(len(truth)) < 0.05)
    ballots = np.column_stack([first, first, second, review]).astype(float)
    model = LabelModel(*np.unique(ballots, axis=0, return_counts=True))
    assert np.allclose(model.rates[:, 2], [0.05, 0.6], atol=0.08)
    assert model.correlations[0, 1] > 0.9 and model.weights[0] < 0.6 < model.weights[2]
    assert np.mean((model.posterior(ballots) >= 0.5) == truth) > 0.96
