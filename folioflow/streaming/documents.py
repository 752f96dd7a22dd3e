"""Keep a stored index table current from a stream of item changes.

Each micro-batch of item rows names the records that changed. Their documents are rebuilt from
the attribute, author and attachment tables as they stand (the same assembly as the full feed,
restricted to the changed keys before any aggregation) and added to the index table, whose readers
take each record's newest document. A record that no longer yields a document is absent.
``last_seen_at`` is the newest item time seen for the record across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.feed import DOCUMENT_COLUMNS, document_rows
from folioflow.sources.versioned import VersionedTable
from folioflow.streaming.common import add_batch, around_items, run_until_caught_up

INDEX_COLUMNS = [*DOCUMENT_COLUMNS, "last_seen_at"]
_CHANGES_SCHEMA = (
    "shard_id INT, item_id BIGINT, title STRING, authors STRING, abstract STRING, year STRING, identifiers STRING, "
    "hash STRING, authors_at_cap BOOLEAN, present BOOLEAN, last_seen_at TIMESTAMP_NTZ, batch_id BIGINT"
)


def add_item_changes(lib, store: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Add the rebuilt documents of one micro-batch's items, and a row without a document for each
    item that yields none."""
    seen = batch.groupBy(*KEY).agg(F.max("modified_at").alias("last_seen_at"))
    docs = document_rows(around_items(lib, seen), keys=seen.select(*KEY), parents=batch).select(*DOCUMENT_COLUMNS, F.lit(True).alias("present"))
    changes = seen.join(docs, KEY, "left").select(
        *DOCUMENT_COLUMNS, "present", "last_seen_at", F.lit(batch_id).cast("long").alias("batch_id")
    )
    add_batch(store, changes, batch_id, combine=_newest)


def _newest(changes: DataFrame) -> DataFrame:
    """Each record as its newest micro-batch left it, with the newest item time of all."""
    payload = [c for c in DOCUMENT_COLUMNS if c not in KEY]
    newest = changes.groupBy(*KEY).agg(
        F.max_by(F.struct(*payload, "present", "batch_id"), "batch_id").alias("doc"), F.max("last_seen_at").alias("last_seen_at")
    )
    return newest.select(*KEY, *[f"doc.{c}" for c in payload], "doc.present", "last_seen_at", "doc.batch_id")


def current_documents(spark: SparkSession, work_dir: str) -> DataFrame:
    """The index table: each record's document as its newest micro-batch left it."""
    changes = VersionedTable(spark, f"{work_dir}/index").read_all(_CHANGES_SCHEMA)
    return _newest(changes).filter("present").select(*INDEX_COLUMNS)


def start_document_updates(lib, stream: DataFrame, work_dir: str, trigger: dict | None = None) -> None:
    """Run the index upkeep over a stream of item rows; the index is ``index/``."""
    trigger = trigger or {"availableNow": True}
    store = VersionedTable(stream.sparkSession, f"{work_dir}/index")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            add_item_changes(lib, store, rows, batch_id)
        finally:
            rows.unpersist()

    run_until_caught_up(
        lambda: stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{work_dir}/checkpoints/items")
        .trigger(**trigger)
        .start()
    )
