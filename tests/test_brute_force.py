"""Queries without reference SQL, checked against plain-Python versions on the odd tables."""

import itertools
import unicodedata

import pytest
from folioflow.plans import jobs
from tests.helpers import bag


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return [(r.shard_id, r.item_id, r.title) for r in jobs.assemble_records(spark, odd_dir).select("shard_id", "item_id", "title").collect()]


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return comp, sizes


def test_coauthor_components(spark, odd_dir):
    from folioflow.sources import load_library

    lib = load_library(spark, odd_dir)
    creators = {(r.shard_id, r.creator_id) for r in lib.creators.collect()}
    by_item = {}
    for r in lib.links.collect():
        if (r.shard_id, r.creator_id) in creators:
            by_item.setdefault((r.shard_id, r.item_id), []).append((r.shard_id, r.creator_id))
    edges = [(m[0], x) for m in by_item.values() for x in m[1:]]
    comp, sizes = _components(creators, edges)
    want = bag((s, c, comp[(s, c)][1], sizes[comp[(s, c)]]) for s, c in creators)
    assert bag(jobs.coauthor_components(spark, odd_dir).collect()) == want
