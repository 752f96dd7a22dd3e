"""Quality classifier: held-out accuracy and odd rows. All texts are made up for the test."""

import random

import numpy as np

from folioflow.llm.quality_classifier import METADATA, fit_quality, quality_chance


def made_up(rng, good):
    words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([15, 80, 300]))]
    if good:
        return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join([words[0]] * len(words)), " | ".join(words)])


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(8)
    good = [int(rng.random() < 0.8) for _ in range(1500)]
    rows = []
    for i, g in enumerate(good):
        text = made_up(rng, g)
        source = rng.choice(["a", "b"] if g or rng.random() < 0.3 else ["c"])
        rows.append((i, text, source, "en", len(text)))
    odd = [(3000, None, None, None, None), (3001, "", "a", "en", 0), (None, rows[0][1], "a", "en", -5), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, n_chars int")
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good[:1000])] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    without = fit_quality(docs.filter("doc_id < 1000"), labels)
    assert not np.allclose(model.text.weights, without.text.weights)  # unlabelled documents take part
    chance = quality_chance(spark, model)
    scored = docs.select("doc_id", chance("text", *METADATA).alias("c")).collect()
    got = {r.doc_id: r.c for r in scored}
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.c <= 1 for r in scored)
    assert np.mean([(got[i] >= 0.5) == bool(good[i]) for i in range(1000, 1500)]) > 0.97


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en", 3)], "doc_id long, text string, source string, lang string, n_chars int")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_chance(spark, model)("text", *METADATA).alias("c")).first().c == 1
    assert docs.limit(0).select(quality_chance(spark, model)("text", *METADATA)).count() == 0
