"""Streaming validation of attribute rows: good rows to a clean table, bad rows to quarantine.

A row is bad when its value is NULL, or when it is a field the feed reads (titles, abstract,
date, DOI, ISBN, extra) and its value is empty or only white space. Each micro-batch is read
once and added to both tables; a replayed batch adds nothing, so a restart neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.functions.text import is_blank
from folioflow.operators.assemble import FEED_FIELDS
from folioflow.sources.versioned import VersionedTable
from folioflow.streaming.common import add_batch, run_until_caught_up

FIELD_COLUMNS = ["shard_id", "item_id", "field_id", "value"]
_CHECKED_SCHEMA = "shard_id INT, item_id BIGINT, field_id INT, value STRING, reason STRING"


def field_problem(fields=FEED_FIELDS):
    """'null_value', 'blank_value' or NULL (a good row)."""
    return F.when(F.col("value").isNull(), F.lit("null_value")).when(
        F.col("field_id").isin(*fields) & is_blank("value"), F.lit("blank_value")
    )


def start_field_quarantine(stream: DataFrame, work_dir: str, trigger: dict | None = None) -> None:
    """Split a stream of attribute rows into ``clean/`` and ``quarantine/``."""
    trigger = trigger or {"availableNow": True}
    clean, quarantine = (VersionedTable(stream.sparkSession, f"{work_dir}/{name}") for name in ("clean", "quarantine"))

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select(*FIELD_COLUMNS, field_problem().alias("reason")).persist()
        try:
            add_batch(clean, checked.filter(F.col("reason").isNull()), batch_id)
            add_batch(quarantine, checked.filter(F.col("reason").isNotNull()), batch_id)
        finally:
            checked.unpersist()

    run_until_caught_up(
        lambda: stream.writeStream.foreachBatch(split)
        .option("checkpointLocation", f"{work_dir}/checkpoints/fields")
        .trigger(**trigger)
        .start()
    )


def read_fields(spark: SparkSession, work_dir: str, table: str = "quarantine") -> DataFrame:
    """The rows of ``clean`` or ``quarantine`` over all micro-batches, with the reason of bad ones."""
    return VersionedTable(spark, f"{work_dir}/{table}").read_all(_CHECKED_SCHEMA)
