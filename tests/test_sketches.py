"""Sketches, the document sample, delivery and reconciliation, checked against exact answers."""

import collections
import json
import math
from pathlib import Path
from folioflow.operators.delivery import FolderTransport, deliver_batches
from folioflow.plans import jobs
from folioflow.sources.tables import load_library


def test_approx_distinct_titles_within_bound(spark, sf001):
    rows = jobs.title_fingerprints(spark, sf001).filter("fingerprint IS NOT NULL").collect()
    exact = collections.defaultdict(set)
    n = collections.Counter()
    for r in rows:
        for key in (r.shard_id, None):
            exact[key].add(r.fingerprint)
            n[key] += 1
    got = {r.shard_id: r for r in jobs.approx_distinct_titles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, r in got.items():
        assert r.n_records == n[key]
        assert r.approx_distinct <= r.n_records
        assert abs(r.approx_distinct - len(exact[key])) <= 0.05 * len(exact[key])


def test_approx_author_bytes_quantiles_rank_error(spark, sf001):
    lists = jobs.author_lists(spark, sf001).select("authors_full", "authors_at_cap").collect()
    values = sorted(len(r.authors_full.encode("utf-8")) for r in lists)
    n = len(values)
    got = jobs.approx_author_bytes_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert r.n == n
        assert math.isclose(r.share_at_cap, sum(x.authors_at_cap for x in lists) / n)
        below = sum(v < r.approx_bytes for v in values)
        at_or_below = sum(v <= r.approx_bytes for v in values)
        # Some rank of the returned value lies within 0.5% of q * n.
        assert below - 0.005 * n <= r.q * n <= at_or_below + 0.005 * n


def test_approx_heavy_creators_bounds(spark, odd_dir):
    links = {tuple(r) for r in load_library(spark, odd_dir).links.collect()}
    n = len(links)
    per = collections.Counter((r[0], r[2]) for r in links)
    got = {(r.shard_id, r.creator_id): r.approx_links for r in jobs.approx_heavy_creators(spark, odd_dir).collect()}
    for key, c in per.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - per[key]) <= 0.001 * n


def test_sample_documents_is_a_reproducible_stratified_subset(spark, sf001):
    docs = {tuple(r) for r in jobs.full_feed(spark, sf001).collect()}
    first = jobs.sample_documents(spark, sf001, fraction=0.3, seed=7).collect()
    again = jobs.sample_documents(spark, sf001, fraction=0.3, seed=7).collect()
    assert collections.Counter(map(tuple, first)) == collections.Counter(map(tuple, again))
    assert {tuple(r) for r in first} <= docs and len(first) == len({tuple(r) for r in first})
    per_shard = collections.Counter(d[0] for d in docs)
    kept = collections.Counter(r.shard_id for r in first)
    for shard, size in per_shard.items():
        assert abs(kept[shard] - 0.3 * size) <= 4 * math.sqrt(0.3 * size) + 1
    other = {tuple(r) for r in jobs.sample_documents(spark, sf001, fraction=0.3, seed=8).collect()}
    assert other != {tuple(r) for r in first}


def test_deliver_batches_writes_every_body_once(spark, sf001, tmp_path):
    from folioflow.operators import delivery, feed

    batches = delivery.json_batches(feed.full_feed(load_library(spark, sf001))).collect()
    index = tmp_path / "index"
    receipts = deliver_batches(spark.createDataFrame(batches), FolderTransport(str(index)), run_id=3).collect()
    assert sorted((r.shard_id, r.batch_no, r.n_docs) for r in receipts) == sorted(
        (b.shard_id, b.batch_no, b.n_docs) for b in batches
    )
    assert all(r.run_id == 3 and r.status_code == 200 and r.error is None for r in receipts)
    for b in batches:
        written = Path(index, f"shard_id={b.shard_id}", f"batch_{b.batch_no:08d}.json").read_text("utf-8")
        assert json.loads(written) == json.loads(b.body)


def test_deliver_batches_turns_transport_errors_into_receipts(spark):
    def failing(shard_id, batch_no, body):
        raise ConnectionError("index unreachable")

    batches = spark.createDataFrame([(1, 0, 2, "[]")], "shard_id INT, batch_no INT, n_docs INT, body STRING")
    (r,) = deliver_batches(batches, failing, run_id=1).collect()
    assert r.status_code is None and "index unreachable" in r.error
