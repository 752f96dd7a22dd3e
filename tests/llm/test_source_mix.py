"""Source mixing: targets, words taken near them, repeatable, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from folioflow.llm.source_mix import mix_sources, take_mix, weighted_targets


def test_targets_share_what_full_sources_leave():
    got = weighted_targets({"b": 100, "a": 10, None: 100, "c": 0}, [5, 2, 1], 1.0)
    assert got["a"] == 20 and got["c"] == 0 and sum(got.values()) == pytest.approx(210)
    assert got["b"] / got[None] == pytest.approx(2 / 5)
    assert weighted_targets({}, [1], 1.5) == {}


def test_taken_words_come_near_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", None]), "w " * rng.choice([1, 3, 20, 20, 400]), 1) for i in range(3000)]
    rows += [(5000, "a", None, 1), (5001, "a", " ", 1), (None, "b", "w", 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    assert {(r.doc_id, r.taken) for r in mixed} == {(r.doc_id, r.taken) for r in mix_sources(docs).collect()}
    assert all(r.taken <= 2 * r["size"] for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=20)  # one document of usual size
    clashing = docs.withColumn("_size", F.lit(7)).withColumn("times", F.lit("x"))
    taken = take_mix(clashing)
    assert taken.columns == clashing.columns and taken.count() == sum(r.times for r in mixed)
    assert taken.filter("size = 1 and _size = 7 and times = 'x'").count() == taken.count()
    assert mix_sources(docs.limit(0)).count() == 0


def test_times_equal_sorting_by_hash(spark):
    """Taking documents of one size in the order of their hashes until the target is reached gives the mix."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b c").alias("text"))
    rows = mix_sources(docs.withColumn("h", F.xxhash64("doc_id", "text")), weights=[1], share=0.3).collect()
    rows.sort(key=lambda r: r.h % (1 << 64))
    taken = [r.times for r in rows]
    assert taken == [1] * sum(taken) + [0] * (4000 - sum(taken)) and abs(3 * sum(taken) - 0.3 * 12000) <= 3
