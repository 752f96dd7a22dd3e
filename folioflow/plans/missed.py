"""Find and send what scheduled runs miss: documents that changed without a new modification time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow import KEY
from folioflow.operators.feed import DOCUMENT_COLUMNS, PAYLOAD_COLUMNS, document_rows, full_feed
from folioflow.operators.incremental import incremental_feed
from folioflow.operators.missed_changes import DigestTree
from folioflow.session import materialise
from folioflow.sources.tables import Library

_CHANGED = ", ".join(["shard_id int", "item_id long", "change string", *(f"{c} string" for c in PAYLOAD_COLUMNS)])


def missed_changes(spark: SparkSession, lib: Library, state_dir: str) -> DataFrame:
    """Documents that changed since the last call over ``state_dir``, except those the next run sends.

    Returns shard_id, item_id, change ('changed', 'added' or 'removed') and the document as it is now;
    a removed one has none. Stores the digests that the next call compares with. The first call has
    nothing to compare with and returns no rows.
    """
    tree = DigestTree(spark, f"{state_dir.rstrip('/')}/digests")
    old = tree.buckets.latest_version()
    new = tree.store(full_feed(lib))
    if old is None:
        return spark.createDataFrame([], _CHANGED)
    changes = materialise(tree.changes(old, new), "changed-documents")
    # Only the changed documents are put together again, and once: what the next run sends is picked from them.
    docs = materialise(document_rows(lib, keys=changes.select(*KEY)).select(*DOCUMENT_COLUMNS), "documents-now")
    sent = incremental_feed(lib, docs=docs).select(*KEY)
    missed = changes.join(sent, KEY, "left_anti").join(docs, KEY, "left")
    return materialise(missed.select(*KEY, "change", *PAYLOAD_COLUMNS), "missed-changes")
