"""Near-duplicate groups against brute force, on random edits of shared texts and on odd rows."""

import random
import re

from folioflow.llm import near_duplicates
from folioflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, n long"


def brute_groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    return {d: (len(sets[d]), group[d]) for d in sets}


def edited_texts():
    """Made up for the test: texts and copies of them with a few or many words replaced."""
    rng = random.Random(5)
    texts = []
    for base in range(6):
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(25):
            share = rng.choice([0, 0.01, 0.03, 0.06, 0.1])
            texts.append(" ".join(f"x{rng.random()}" if rng.random() < share else w for w in words))
    odd = [None, "", " \n", "One", "one", "one two", "ONE  two", "é É", "a b c", "a b c " * 3000]
    return list(enumerate(texts + odd))


def test_groups_match_brute_force(spark):
    rows = edited_texts()
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], SCHEMA)
    for width in (2, 5):
        got = near_duplicate_groups(df, width).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, width, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c", 1), (1, "a b c", 1), (None, "a b c", 2), (2, "A b c", 3)], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(df).collect()) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False),
    ]
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_texts_from_templates_match_brute_force(spark, monkeypatch):
    """Texts that share most words with very many others, just below and above the similarity."""
    monkeypatch.setattr(near_duplicates, "_CROWD", 2)
    rng = random.Random(9)
    templates = [[f"t{t}w{i}" for i in range(rng.choice([9, 12, 30, 70]))] for t in range(3)]
    rows = []
    for i in range(240):
        words = list(rng.choice(templates))
        for _ in range(rng.choice([1, 2, len(words) // 10, len(words) // 8])):
            words[rng.randrange(len(words))] = f"name{rng.randrange(40)}"
        rows.append((i, " ".join(words[: rng.choice([len(words), len(words) - 1])])))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in got}
    assert groups == brute_groups(rows, 1, 80) and len({c for _, c in groups.values()}) > 5


def test_pairs_just_at_the_similarity_are_found(spark):
    """Pairs that share exactly four fifths of their shingles: at most one in a thousand may escape."""
    pairs = 3000
    rows = [(2 * i + k, " ".join([*(f"p{i}w{j}" for j in range(8)), f"p{i}end{k}"])) for i in range(pairs) for k in (0, 1)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1)
    assert found.filter("not kept").count() >= 0.999 * pairs
