"""A stored index after several merges: changed, vanished and restored documents."""

import os
from folioflow.plans import jobs

DOC = "shard_id int, item_id long, title string, authors string, abstract string, year string, identifiers string, hash string"


def docs(spark, titles):
    rows = [(1, i, t, None, None, None, None, None) for i, t in titles.items()]
    return spark.createDataFrame(rows, DOC)


def test_deletions_not_yet_applied_are_orphaned(spark, sf001):
    found = {(r.shard_id, r.item_id): r.status for r in jobs.reconcile_index_with_source(spark, sf001).collect()}
    gone = jobs.full_feed(spark, sf001).join(jobs.current_index_state(spark, sf001), ["shard_id", "item_id"], "left_anti")
    assert found == {(r.shard_id, r.item_id): "orphaned" for r in gone.collect()} and found
