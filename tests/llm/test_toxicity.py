"""Toxicity grades: held-out accuracy, order of grades, odd rows. All texts and insults are made up."""

import random

import numpy as np

from folioflow.llm.toxicity import Sample, fit_ordinal, fit_toxicity, toxicity_grades

NEUTRAL = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
RUDE = ["blargface", "snotwit", "grubhead", "zonkbrain"]


def made_up(rng, toxic):
    words = rng.choices(NEUTRAL, k=rng.choice([20, 60, 300]))
    for _ in range(rng.choice([3, 12]) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "s", "ish"]))
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    toxic = [int(rng.random() < 0.2) for _ in range(1200)]
    rows = [(i, made_up(rng, t), "x") for i, t in enumerate(toxic)]
    odd = [(2000, None, "x"), (2001, "", "x"), (2001, "", "x"), (None, "wordaa", "x"), (2002, "wordaa " * 100_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, severity string")
    labels = spark.createDataFrame(
        [(i, t) for i, t in enumerate(toxic[:800])] + [(0, toxic[0]), (None, 1), (1, None)], "doc_id long, toxic int"
    )
    grades = toxicity_grades(spark, fit_toxicity(docs, labels))
    got = {r.doc_id: r.g for r in docs.select("doc_id", grades("text").alias("g")).collect()}
    assert np.mean([(got[i].toxic_chance >= 0.3) == bool(toxic[i]) for i in range(800, 1200)]) > 0.98
    assert all(got[i].grade == 0 and got[i].toxic_chance < 0.3 for i in (2000, 2001, None, 2002))
    assert docs.limit(0).select(grades("text")).count() == 0


def test_severity_follows_grades():
    rng = random.Random(4)
    grades = [i % 3 for i in range(600)]
    texts = [" ".join(rng.choices(NEUTRAL, k=30) + ["mildslur"] * (g > 0) + ["grossslur"] * (g > 1)) for g in grades]
    model = fit_ordinal(Sample.of(texts), grades)
    severity = model.exceed(texts).sum(1)
    assert list(model.thresholds) == sorted(model.thresholds)
    means = [severity[np.array(grades) == g].mean() for g in range(3)]
    assert means[0] < means[1] < means[2]


def test_no_labels_of_two_kinds(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert model.exceed(["a b"])[0, 0] < 1e-6
