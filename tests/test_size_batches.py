"""Batches limited in bytes against going through the documents one by one."""

import json
import random

import pytest

from folioflow.operators.size_batches import batches_within_size


def one_by_one(docs, max_bytes, max_docs):
    batches, held = [], []
    for item, size in docs:
        if held and (len(held) == max_docs or 1 + sum(s + 1 for _, s in held) + size + 1 > max_bytes):
            batches.append(held)
            held = []
        held.append((item, size))
    return [*batches, held] if held else batches


@pytest.mark.parametrize("max_bytes,max_docs,block", [(200, 5, 5), (1000, 7, 16), (60, 5, 1000), (10**6, 10, 10)])
def test_cuts_equal_a_sequential_loop(spark, max_bytes, max_docs, block):
    rng = random.Random(max_bytes)
    rows = [
        (shard, item, f"t{item}", "é\"\\\n" * rng.choice([0, 1, 3, 40]), None, "1999", None, None, False)
        for shard, n in ((1, 300), (2, 5), (3, 1)) for item in rng.sample(range(1000), n)
    ]
    schema = "shard_id int, item_id long, title string, authors string, abstract string, year string, identifiers string, hash string, authors_at_cap boolean"
    got = batches_within_size(spark.createDataFrame(rows, schema), max_bytes, max_docs, block).collect()
    for shard in (1, 2, 3):
        docs = sorted((r[1], json.dumps({"title": r[2], "authors": r[3], "year": r[5]}, ensure_ascii=False, separators=(",", ":"))) for r in rows if r[0] == shard)
        expected = one_by_one([(item, len(text.encode())) for item, text in docs], max_bytes, max_docs)
        found = sorted((r for r in got if r.shard_id == shard), key=lambda r: r.batch_no)
        assert [r.batch_no for r in found] == list(range(len(expected)))
        assert [(r.n_docs, r.first_item_id, r.last_item_id) for r in found] == [(len(b), b[0][0], b[-1][0]) for b in expected]
        assert "".join(r.body[1:-1] + "," for r in found) == "".join(text + "," for _, text in docs)
        assert all(r.n_bytes == len(r.body.encode()) and (r.n_bytes <= max_bytes or r.n_docs == 1) for r in found)


def test_no_documents(spark):
    schema = "shard_id int, item_id long, title string, authors string, abstract string, year string, identifiers string, hash string"
    assert batches_within_size(spark.createDataFrame([], schema)).collect() == []
