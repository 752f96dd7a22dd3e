"""The item type model beats always guessing the most common type on held-out records."""

import datetime as dt
import random

from pyspark.sql import functions as F

from folioflow.operators import item_types
from folioflow.plans import jobs
from tests.helpers import make_library


def test_holdout_accuracy_beats_majority(spark, sf001):
    got = jobs.item_type_classifier(spark, sf001).cache()
    assert got.columns == ["shard_id", "item_id", "actual_type", "predicted_type", "confidence"]
    n = got.count()
    assert n > 0
    assert got.filter(F.col("item_id") % 5 != 0).count() == 0
    assert got.select("shard_id", "item_id").distinct().count() == n
    assert got.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    correct = got.filter(F.col("actual_type") == F.col("predicted_type")).count()
    majority = got.groupBy("actual_type").count().agg(F.max("count")).first()[0]
    assert correct / n >= majority / n + 0.05


def test_one_row_per_holdout_record(spark, sf001):
    from folioflow.operators.assemble import assemble_records
    from folioflow.sources.tables import load_library

    lib = load_library(spark, sf001)
    records = assemble_records(lib, with_authors=False).filter(F.col("item_type_id").isNotNull())
    want = records.filter(F.col("item_id") % 5 == 0).select("shard_id", "item_id")
    got = item_types.item_type_classifier(lib).select("shard_id", "item_id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_learns_a_type_marked_by_a_field(spark):
    """Books carry field 11 and a publisher word; articles carry field 26. Types follow the fields."""
    t = dt.datetime(2024, 1, 1)
    items, fields = [], []
    for i in range(1, 201):
        kind = 2 if i % 2 else 4
        items.append((1, i, kind, t))
        fields.append((1, i, 110, f"Title number {i}"))
        if kind == 2:
            fields.append((1, i, 11, f"978{i:010d}"))
        else:
            fields.append((1, i, 26, f"10.1000/x{i}"))
    lib = make_library(spark, catalog=[(1, 1, "a", "up")], items=items, fields=fields)
    got = item_types.item_type_classifier(lib).collect()
    assert len(got) == 40
    assert all(r.predicted_type == r.actual_type for r in got)
    assert {r.predicted_type for r in got} <= {2, 4}


def mixed_library(spark, n):
    """Records of three types whose made-up titles share most words, so that no word settles the type."""
    draw = random.Random(7)
    t = dt.datetime(2024, 1, 1)
    items, fields = [], []
    for i in range(1, n + 1):
        kind = draw.choice([2, 4, 7])
        words = [f"w{int(1500 * draw.random() ** 4) + 5 * kind}" for _ in range(60)]
        items.append((1, i, kind, t))
        fields.append((1, i, 110, " ".join(words)))
    return make_library(spark, catalog=[(1, 1, "a", "up")], items=items, fields=fields)


def test_training_takes_few_passes_over_the_records(spark):
    lib = mixed_library(spark, 1500)
    sc = spark.sparkContext
    sc.setJobGroup("type-model-passes", "count the jobs of training")
    try:
        got = item_types.item_type_classifier(lib).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(got) == 300
    assert sum(r.predicted_type == r.actual_type for r in got) > 0.5 * len(got)
    assert len(sc.statusTracker().getJobIdsForGroup("type-model-passes")) < 70


def test_tasks_learn_together(spark, monkeypatch):
    """Weights learned by many tasks on small shares are about as good as those of a single task."""
    lib = mixed_library(spark, 1500)

    def right():
        return sum(r.predicted_type == r.actual_type for r in item_types.item_type_classifier(lib).collect())

    alone = right()
    monkeypatch.setattr(item_types, "TASK_RECORDS", 200)
    assert right() >= alone - 15
