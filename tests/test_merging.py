"""Works merged into one document and author entries into persons, against plain Python."""

import itertools
import random
from collections import Counter, defaultdict

from folioflow.operators.merging import merge_works, resolve_author_identities

DOC = "shard_id int, item_id long, title string, authors string, abstract string, year string, identifiers string, hash string"


def test_most_frequent_values_win(spark):
    docs = [
        (1, 1, "A", "x", None, "2001", "doi:1\nisbn:5", None),
        (1, 2, "B", "x", None, "2002", "doi:2", None),
        (2, 1, "B", "y", "long", None, "isbn:4\npmid:7", None),
        (3, 9, "Z", "z", None, None, None, "h"),
    ]
    clusters = [(1, 1, 1, 0), (1, 2, 1, 0), (2, 1, 1, 0), (3, 9, 3, 9), (1, 0, 1, 0)]
    got = merge_works(
        spark.createDataFrame(docs, DOC),
        spark.createDataFrame(clusters, "shard_id int, item_id long, cluster_shard_id int, cluster_item_id long"),
    )
    assert sorted(got.collect()) == [
        (1, 0, 3, 2, "B", "x", "long", "2002", "doi:2\nisbn:5\npmid:7", None),
        (3, 9, 1, 1, "Z", "z", None, None, None, "h"),
    ]


def test_persons_match_all_pairs(spark):
    rng = random.Random(3)
    names = ["Ada", " ada", "Bo", "BO ", "Cy", "Di", "Ed", None]
    creators = [(s, c, rng.choice(names), None) for s in (1, 2) for c in range(30)]
    links = [(s, i, rng.randrange(32), 1, k) for s in (1, 2) for i in range(25) for k in range(rng.randrange(4))]

    key = {(s, c): (n or "").strip().lower() for s, c, n, _ in creators}
    items, coauthors = defaultdict(set), defaultdict(set)
    for s, i, c, *_ in links:
        if (s, c) in key:
            items[s, c].add((s, i))
    for a, b in itertools.permutations(key, 2):
        if key[a] and key[b] and key[a] != key[b] and items[a] & items[b]:
            coauthors[a].add(key[b])
    person = {e: e for e in key}
    for _ in key:
        for a, b in itertools.combinations(sorted(key), 2):
            if key[a] and key[a] == key[b] and coauthors[a] & coauthors[b]:
                person[a] = person[b] = min(person[a], person[b])
    sizes = Counter(person.values())
    held = defaultdict(set)
    for e, p in person.items():
        held[p] |= items[e]
    want = sorted((*e, *p, sizes[p], len(held[p])) for e, p in person.items())

    got = resolve_author_identities(
        spark.createDataFrame(creators, "shard_id int, creator_id long, first_name string, last_name string"),
        spark.createDataFrame(links, "shard_id int, item_id long, creator_id long, creator_type_id int, order_index int"),
    )
    assert sorted(map(tuple, got.collect())) == want
    assert max(sizes.values()) > 2


def test_entries_with_many_common_coauthors_are_linked_once(spark, monkeypatch):
    """Two entries of one name share twenty co-authors: one link says as much as twenty."""
    from folioflow.operators import merging

    links_used = []
    components = merging.connected_components
    monkeypatch.setattr(merging, "connected_components", lambda nodes, m: links_used.append(m.count()) or components(nodes, m))
    creators = [(s, c, "Ada" if c == 0 else f"Name{c}", None) for s in (1, 2) for c in range(21)]
    links = [(s, 5, c, 1, c) for s in (1, 2) for c in range(21)]
    got = resolve_author_identities(
        spark.createDataFrame(creators, "shard_id int, creator_id long, first_name string, last_name string"),
        spark.createDataFrame(links, "shard_id int, item_id long, creator_id long, creator_type_id int, order_index int"),
    ).collect()
    assert sorted(map(tuple, got)) == [(s, c, 1, c, 2, 2) for s in (1, 2) for c in range(21)]
    assert links_used == [42]
