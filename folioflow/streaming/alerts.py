"""Streaming alerts for failed shard runs, read from the delivery receipt log.

One alert per (run_id, shard_id) with a failed batch. Each micro-batch appends the earliest failure
that it saw of every such pair to a stored table, and a replayed batch adds nothing. Receipts may arrive in any order, so readers take the earliest of a
pair's rows (``read_alerts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.operators.delivery import is_ok
from folioflow.sources.tables import SCHEMAS
from folioflow.sources.versioned import VersionedTable
from folioflow.streaming.common import add_batch, run_until_caught_up

ALERT_KEY = ["run_id", "shard_id"]
ALERT_COLUMNS = ["run_id", "shard_id", "first_failed_at", "first_batch_no", "reason"]


def first_failures(receipts: DataFrame) -> DataFrame:
    """Per run and shard with a failed batch: the earliest failed receipt (lowest batch_no on ties)."""
    failed = receipts.filter(~is_ok())
    reason = F.coalesce(F.col("status_code").cast("string"), F.col("error"))
    first = failed.groupBy(*ALERT_KEY).agg(
        F.min(F.struct("sent_at", "batch_no", reason.alias("reason"))).alias("first")
    )
    return first.select(
        *ALERT_KEY,
        F.col("first.sent_at").alias("first_failed_at"),
        F.col("first.batch_no").alias("first_batch_no"),
        F.col("first.reason").alias("reason"),
    )


def start_failure_alerts(stream: DataFrame, work_dir: str, trigger: dict | None = None) -> None:
    """Raise alerts from a receipt stream into ``alerts/``; progress is in ``checkpoints/``."""
    trigger = trigger or {"availableNow": True}
    store = VersionedTable(stream.sparkSession, f"{work_dir}/alerts")

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        add_batch(store, first_failures(batch).select(*ALERT_COLUMNS), batch_id)

    run_until_caught_up(
        lambda: stream.select(*SCHEMAS["index_receipts"].fieldNames())
        .writeStream.foreachBatch(raise_new)
        .option("checkpointLocation", f"{work_dir}/checkpoints/alerts")
        .trigger(**trigger)
        .start()
    )


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per run and shard with a failed batch: its earliest failure over all micro-batches."""
    schema = "run_id BIGINT, shard_id INT, first_failed_at TIMESTAMP_NTZ, first_batch_no INT, reason STRING"
    rows = VersionedTable(spark, f"{work_dir}/alerts").read_all(schema)
    first = F.min(F.struct("first_failed_at", "first_batch_no", "reason")).alias("first")
    return rows.groupBy(*ALERT_KEY).agg(first).select(*ALERT_KEY, "first.*")
