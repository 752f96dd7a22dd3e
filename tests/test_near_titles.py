"""The similarity join of titles loses no pair, and unrelated titles of common words hardly ever meet in it."""

import itertools
import random

import numpy as np
import pytest

from folioflow.operators.dedup import common_word_keys, near_duplicate_titles


def word_sets(rng, n, sizes, n_words):
    return [frozenset(rng.sample(range(n_words), rng.choice(sizes))) for _ in range(n)]


def varied(rng, words, changes, n_words):
    out = set(words)
    for _ in range(changes):
        out ^= {rng.choice(sorted(words)) if rng.random() < 0.5 else rng.randrange(n_words)}
    return frozenset(out)


@pytest.mark.parametrize(("t_num", "t_den"), [(9, 10), (3, 5)])
def test_all_similar_titles_are_found(spark, t_num, t_den):
    rng = random.Random(1)
    sets = word_sets(rng, 60, (3, 4, 5, 8, 12, 24, 25, 50, 120), 500)
    sets += [varied(rng, s, rng.randrange(1, 2 + len(s) * (t_den - t_num) // t_den), 500) for s in sets for _ in range(3)]
    sets = [s for s in sets if len(s) >= 3]
    titles = spark.createDataFrame(
        [(1, i, " ".join(f"w{w}" for w in s)) for i, s in enumerate(sets)], "shard_id int, item_id long, title string"
    )
    got = [(r.item_id_a, r.item_id_b) for r in near_duplicate_titles(titles, t_num, t_den).collect()]
    want = {
        (i, j) for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2) if len(a & b) * t_den >= len(a | b) * t_num
    }
    assert len(got) == len(want) > 60
    assert set(got) == want


def test_unrelated_titles_hardly_ever_share_a_key():
    """With one word as the key, 3,000 titles from 300 words would meet in over 100,000 pairs."""
    rng = random.Random(2)
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 300)
    holders = {}
    for i, s in enumerate(word_sets(rng, 3000, (9, 10, 11, 12), 300)):
        for key in common_word_keys(hashes[sorted(s)], 9, 10, 9).tolist():
            holders.setdefault(key, set()).add(i)
    assert sum(len(h) * (len(h) - 1) // 2 for h in holders.values()) < 10_000
