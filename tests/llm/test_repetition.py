"""Repetition measures against a brute-force version on random and odd texts."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from folioflow.llm.repetition import FIELDS, longest_repeats, measure, passes_rules, repetition_measures


def brute_repeats(codes):
    n = len(codes)
    out = []
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and i + k < n and j + k < n and codes[i + k] == codes[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 6))
def test_longest_repeats(codes, at_least):
    want = [k if k >= at_least else 0 for k in brute_repeats(codes)]
    assert longest_repeats(np.array(codes, np.int64), at_least).tolist() == want


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    longest = max((k for k in brute_repeats(words) if k >= 5), default=0)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), longest)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab# \n\xa0é", max_size=80), max_size=4))
def test_measures_match_brute_force(texts):
    got = measure(texts, 5)
    assert list(zip(*(got[f].tolist() for f in FIELDS))) == [brute_measures(t) for t in texts]


def test_odd_rows_and_rules(spark):
    # Made up for the test: a null, an empty text, a repeated row, a long text that repeats a passage.
    plain = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", "one two", plain, plain, f"{passage} {plain} {passage}", "and " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("n_words", repetition_measures()("text"))
    rows = {r.i: r for r in df.select("i", "n_words", passes_rules(df["n_words"]).alias("ok")).collect()}
    assert [rows[i].ok for i in range(len(texts))] == [False, False, False, True, True, False, False]
    assert rows[5].n_words.longest_repeat == 60 and rows[6].n_words.n_repeat_words == 50_000
    assert df.limit(0).count() == 0
