"""Runs against a search over every period."""

import random

import numpy as np

from folioflow.llm.periodic_runs import find_runs, periodic_runs


def runs_by_trying_all_periods(words, least=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repetitive_words(rng):
    """Made-up sequences of the kinds that are hard to get right."""
    kind = rng.randrange(5)
    if kind == 0:  # regions of one period that meet out of step
        part = [rng.randint(0, 2) for _ in range(rng.randint(1, 6))]
        return sum(((part * 99)[rng.randint(0, 5) :][: rng.randint(10, 90)] for _ in range(rng.randint(2, 6))), [])
    if kind == 1:  # Fibonacci words
        a, b = [0], [0, 1]
        for _ in range(rng.randint(5, 11)):
            a, b = b, b + a
        return b
    if kind == 2:  # periodic stretches that repeat themselves
        part = [rng.randint(0, 1) for _ in range(rng.randint(1, 5))]
        stretch = (part * 200)[: rng.randint(40, 150)]
        return stretch * rng.randint(2, 3) + [9] * rng.randint(0, 3) + stretch
    if kind == 3:  # Thue-Morse words
        return [i.bit_count() % 2 for i in range(rng.randint(1, 300))] * rng.randint(1, 2)
    part = [rng.randint(0, 50) for _ in range(rng.randint(20, 150))]
    return part[:30] + (part * 5)[: rng.randint(1, 500)] + part


def test_runs_equal_a_search_over_every_period():
    rng = random.Random(11)
    for _ in range(300):
        a, b = repetitive_words(rng), repetitive_words(rng)
        found = find_runs(np.array(a + [w + 100 for w in b], np.int32), np.array([len(a), len(b)]))
        moved = [(start + len(a), length, q) for start, length, q in runs_by_trying_all_periods(b)]
        assert [tuple(r) for r in found.tolist()] == sorted(runs_by_trying_all_periods(a) + moved, key=lambda r: (r[0], r[2]))


def test_texts_lose_all_but_the_first_period_of_each_run(spark):
    song = "la la ti " * 6
    texts = [None, "", " \n", "one two", f"so {song}end", "x " * 30 + "y", "tea tea tea " * 4, f"{song}\n{song}"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = table.select("doc_id", "text", periodic_runs()("text").alias("r")).orderBy("doc_id").collect()
    for row in rows:
        words = [w.decode() for w in (row.text or "").encode().split()]
        expected = runs_by_trying_all_periods(words)
        assert [tuple(r) for r in row.r.runs] == expected
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert row.r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows[4].r.collapsed == "so la la ti end"
    assert table.limit(0).select(periodic_runs()("text")).collect() == []
