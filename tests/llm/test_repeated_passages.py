"""Repeated passages against a count of every string."""

import random
from collections import Counter

import numpy as np
import pytest

from folioflow.llm.repeated_passages import remove_repeated_passages
from folioflow.llm.suffix_sorting import common_prefixes, suffix_array


@pytest.mark.parametrize("n_symbols", [12, 2000])  # few symbols are spread bucket by bucket, many one by one
def test_suffixes_and_common_prefixes_equal_sorted_ones(n_symbols):
    rng = random.Random(n_symbols)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 3, 10])) for _ in range(rng.randint(0, 60))]
        text = (text[:4] * 15 if rng.random() < 0.3 else text) + [0]
        suffixes = suffix_array(np.array(text, np.int16), n_symbols)
        assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, common = common_prefixes(np.array(text, np.int16), suffixes, np.full(len(text), len(text)))
        for x, y in zip(suffixes[:-1], suffixes[1:]):
            shared = next(k for k in range(len(text)) if text[x + k] != text[y + k])
            assert (before[y], common[y]) == (x, shared)


def strings_counted(docs, length):
    docs = list(dict.fromkeys(docs))  # equal rows are one document
    texts = {row: (row[1] or "").encode() for row in docs}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    result = {}
    for row, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = [i for i in range(len(t)) if gone[i] and (i == 0 or not gone[i - 1])]
        result[row] = (len(t), len(spans), bytes(b for b, g in zip(t, gone) if not g))
    return result


@pytest.mark.parametrize("max_texts", [5_000, 2])
def test_removal_equals_counting_every_string(spark, max_texts):
    rng = random.Random(7)
    words = ["tea", "über", "a", "\n", "\0", "green", "日本", "leaf,"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(6)]
    texts = ["".join(rng.choices([*passages, *words, "xyz" * 15], k=rng.randint(0, 12))) for _ in range(80)]
    docs = [*enumerate(texts), (80, None), (81, ""), (82, texts[3]), (None, texts[4]), (5, texts[5]), (5, texts[6]), (84, "a" * 300)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, tie int")
    rows = remove_repeated_passages(table, length=30, max_texts=max_texts).collect()
    expected = strings_counted(docs, 30)
    assert sorted((repr(r.doc_id), r.n_bytes, len(r.removed), bytes(r.kept)) for r in rows) == sorted(
        (repr(d[0]), *expected[d]) for d in docs
    )


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).collect() == []
