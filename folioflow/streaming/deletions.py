"""Streaming jobs over the delete log: hourly deletion counts and the latest deletion per item.

Each micro-batch is aggregated by itself and added to a stored table. Counts, least and greatest
times combine in any order, so what readers get is the same whatever the arrival order or batch
sizes, and neither stream keeps its keys in a state store.

Lateness is decided per row: a row logged more than ``late_after_s`` seconds after its deletion
is set aside in a late-row table. Because the rule looks at the row alone, no event-time
watermark is involved; a watermark would make the result depend on how rows fall into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.sources.versioned import VersionedTable
from folioflow.streaming.common import add_batch, run_until_caught_up

# A deletion logged more than two days after it happened is late.
LATE_AFTER_S = 172_800

HOURLY_KEY = ["shard_id", "window_start", "item_id"]
HOURLY_SCHEMA = "shard_id INT, window_start TIMESTAMP_NTZ, item_id BIGINT, n_rows BIGINT"
LATEST_SCHEMA = "shard_id INT, item_id BIGINT, deleted_at TIMESTAMP_NTZ, first_logged_at TIMESTAMP_NTZ, n_rows BIGINT"


def is_late(late_after_s: int = LATE_AFTER_S):
    return F.col("logged_at") > F.col("deleted_at") + F.make_dt_interval(secs=F.lit(late_after_s))


def start_hourly_deletions(
    stream: DataFrame, work_dir: str, late_after_s: int = LATE_AFTER_S, trigger: dict | None = None
) -> None:
    """Run the hourly deletion count over ``stream`` until it has caught up.

    Writes ``late/`` (late rows, an exactly-once file sink) and ``counts/`` (each batch's on-time row
    counts per shard, hour and item); progress is in ``checkpoints/``.
    """
    trigger = trigger or {"availableNow": True}
    late = is_late(late_after_s)
    store = VersionedTable(stream.sparkSession, f"{work_dir}/counts")
    on_time = stream.filter(~late).withColumn("window_start", F.date_trunc("hour", "deleted_at"))

    def count(batch: DataFrame, batch_id: int) -> None:
        add_batch(store, batch.groupBy(*HOURLY_KEY).agg(F.count(F.lit(1)).alias("n_rows")), batch_id, combine=_sum_counts)

    run_until_caught_up(
        lambda: stream.filter(late)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoints/late")
        .trigger(**trigger)
        .start(f"{work_dir}/late"),
        lambda: on_time.writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{work_dir}/checkpoints/hourly")
        .trigger(**trigger)
        .start(),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOURLY_KEY).agg(F.sum("n_rows").alias("n_rows"))


def hourly_deletions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Deletions and distinct deleted items per shard and hour, over all micro-batches."""
    counts = VersionedTable(spark, f"{work_dir}/counts").read_all(HOURLY_SCHEMA)
    return _sum_counts(counts).groupBy("shard_id", "window_start").agg(
        F.sum("n_rows").alias("n_deletions"), F.count(F.lit(1)).alias("n_items")
    )


def start_latest_deletions(stream: DataFrame, work_dir: str, trigger: dict | None = None) -> None:
    """Keep per item the latest deletion, the first log time and the log row count.

    Writes ``latest/`` (what each batch says about its items); progress is in ``checkpoints/``.
    """
    trigger = trigger or {"availableNow": True}
    store = VersionedTable(stream.sparkSession, f"{work_dir}/latest")

    def add(batch: DataFrame, batch_id: int) -> None:
        per_item = batch.groupBy(*KEY).agg(
            F.max("deleted_at").alias("deleted_at"),
            F.min("logged_at").alias("first_logged_at"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        add_batch(store, per_item, batch_id, combine=_per_item)

    run_until_caught_up(
        lambda: stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{work_dir}/checkpoints/latest")
        .trigger(**trigger)
        .start()
    )


def _per_item(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*KEY).agg(
        F.max("deleted_at").alias("deleted_at"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.sum("n_rows").alias("n_rows"),
    )


def latest_deletions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per item the latest deletion, first log time and log row count, over all micro-batches."""
    return _per_item(VersionedTable(spark, f"{work_dir}/latest").read_all(LATEST_SCHEMA))
