"""Requests to the index: how many are open at once, their order, and what a failure stops."""

import time
from collections import Counter

from pyspark import TaskContext

from folioflow.operators.delivery import send_in_order


def slow(shard_id, batch_no, body):
    time.sleep(0.02)
    return (500 if (shard_id, batch_no) == (2, 1) else 200), None


def test_workers_order_and_failures(spark):
    batches = [(s, b, 1, "[]") for b in range(4) for s in range(8)]
    df = spark.createDataFrame(batches, "shard_id int, batch_no int, n_docs int, body string").repartition(16)
    sent = send_in_order(df, slow, workers=3).collect()
    assert {(r.shard_id, r.batch_no) for r in sent} == {b[:2] for b in batches} - {(2, 2), (2, 3)}
    for r in sent:
        assert sum(o.started_at <= r.started_at < o.finished_at for o in sent) <= 3
        assert all(o.finished_at <= r.started_at for o in sent if o.shard_id == r.shard_id and o.batch_no < r.batch_no)


def by_task(shard_id, batch_no, body):
    """Accepts all but one request and names the task that sent it."""
    return (500 if (shard_id, batch_no) == (2, 5) else 200), str(TaskContext.get().taskAttemptId())


def test_no_task_reads_more_than_a_turn(spark):
    """A large shard's bodies are read by many tasks, yet sent in order, and a failure stops later turns too."""
    batches = [(s, b, 1, "x" * 1000) for s, n in ((1, 40), (2, 12), (3, 3)) for b in range(n)]
    df = spark.createDataFrame(batches, "shard_id int, batch_no int, n_docs int, body string").repartition(5)
    result = send_in_order(df, by_task, workers=2, turn_bytes=6000)
    sent = result.collect()
    assert sorted((r.shard_id, r.batch_no) for r in sent) == [b[:2] for b in batches if b[0] != 2 or b[1] <= 5]
    assert max(Counter(r.error for r in sent).values()) <= 6000 / 1000 + 2
    for r in sent:
        assert all(o.finished_at <= r.started_at for o in sent if o.shard_id == r.shard_id and o.batch_no < r.batch_no)
    assert sorted(result.collect()) == sorted(sent)  # reading the result again sends nothing


def test_nothing_to_send(spark):
    none = spark.createDataFrame([], "shard_id int, batch_no int, n_docs int, body string")
    assert send_in_order(none, by_task).collect() == []


def test_large_bodies_reach_python_a_few_at_a_time(spark):
    from folioflow.session import few_rows_at_once

    def sizes(frames):
        for frame in frames:
            yield frame.head(1).assign(id=len(frame))

    rows = spark.range(0, 1000, 1, 1).mapInPandas(sizes, "id long")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with few_rows_at_once(spark, 50):
        assert [r.id for r in rows.collect()] == [50] * 20
    assert spark.conf.get(key) == before
