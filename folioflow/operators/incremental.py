"""Incremental runs: per-shard marks, changed-item detection, new marks.

A shard's mark is the newest change time already sent to the index. It is a per-shard batch
checkpoint, not an event-time watermark. A run sends every record changed at or after the mark
(at-least-once: rows exactly on the mark are sent again), or every record on a shard without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.assemble import stored_pdfs
from folioflow.operators.common import (
    distinct_items,
    epoch,
    guarded_broadcast,
    live_shards,
    restrict_to,
)
from folioflow.operators.feed import DOCUMENT_COLUMNS, PAYLOAD_COLUMNS, document_rows

FULL = "full"
INCREMENTAL = "incremental"


def resolve_checkpoints(catalog: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each live shard's starting mark and mode.

    A missing or NULL mark is the epoch; a mark after the epoch selects incremental mode, a mark
    on or before it full mode. Marks in the future are kept as they are.
    """
    marks = checkpoints.select("shard_id", "high_water")
    hw = F.coalesce(F.col("high_water"), epoch())
    return (
        live_shards(catalog)
        .join(marks, "shard_id", "left")
        .select(
            "shard_id",
            hw.alias("high_water"),
            F.when(hw > epoch(), F.lit(INCREMENTAL)).otherwise(F.lit(FULL)).alias("mode"),
        )
    )


def _incremental_marks(marks: DataFrame) -> DataFrame:
    return guarded_broadcast(marks.filter(F.col("mode") == INCREMENTAL).select("shard_id", "high_water"))


def changed_items(items: DataFrame, marks: DataFrame) -> DataFrame:
    """Items of incremental shards modified at or after the mark (any item type)."""
    return (
        items.select(*KEY, "modified_at")
        .join(_incremental_marks(marks), "shard_id")
        .filter(F.col("modified_at") >= F.col("high_water"))
        .select(*KEY)
        .distinct()
    )


def changed_via_attachment(items: DataFrame, attachments: DataFrame, marks: DataFrame) -> DataFrame:
    """Parents with any stored PDF whose own item row changed at or after the mark."""
    pdfs = stored_pdfs(attachments).filter(F.col("source_item_id").isNotNull())
    times = items.select("shard_id", "item_id", "modified_at").join(
        _incremental_marks(marks), "shard_id"
    ).filter(F.col("modified_at") >= F.col("high_water"))
    return (
        pdfs.select("shard_id", "item_id", "source_item_id")
        .join(times.select(*KEY), KEY, "left_semi")
        .select("shard_id", F.col("source_item_id").alias("item_id"))
        .distinct()
    )


def changed_union(items: DataFrame, attachments: DataFrame, marks: DataFrame) -> DataFrame:
    """Items changed directly or through a PDF, each key once."""
    return (
        changed_items(items, marks)
        .unionByName(changed_via_attachment(items, attachments, marks))
        .distinct()
    )


def run_scope(lib, marks: DataFrame) -> DataFrame:
    """Keys a run must rebuild: every item of a full-mode shard plus the changed items elsewhere."""
    full_shards = guarded_broadcast(marks.filter(F.col("mode") == FULL).select("shard_id"))
    everything = distinct_items(lib.items).select(*KEY).join(full_shards, "shard_id", "left_semi")
    return everything.unionByName(changed_union(lib.items, lib.attachments, marks))


def incremental_rows(lib, marks: DataFrame | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Documents of this run with mode, mark and change times (used by runs and reports).

    ``docs`` may give documents that are put together already. The run's are then picked from them, with
    the columns they have, and the source tables are only read for change times.
    """
    if marks is None:
        marks = resolve_checkpoints(lib.catalog, lib.checkpoints)
    scope = run_scope(lib, marks)
    rows = document_rows(lib, keys=scope) if docs is None else restrict_to(docs, scope)
    return rows.join(guarded_broadcast(marks), "shard_id")


def incremental_feed(lib, marks: DataFrame | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Documents a scheduled run sends, with the shard's mode; picked from ``docs``, if given."""
    return incremental_rows(lib, marks, docs).select(*DOCUMENT_COLUMNS, "mode")


def high_water_marks(rows: DataFrame) -> DataFrame:
    """Newest item or chosen-PDF time per shard among the documents of a run."""
    t = F.greatest("modified_at", "pdf_modified_at")
    return (
        rows.filter(t.isNotNull())
        .groupBy("shard_id")
        .agg(F.max(t).alias("high_water"))
        .select(
            "shard_id",
            "high_water",
            F.date_format("high_water", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("high_water_iso"),
        )
    )


def advance_checkpoints(
    checkpoints: DataFrame,
    catalog: DataFrame,
    new_marks: DataFrame,
    failed_shards: DataFrame | None = None,
) -> DataFrame:
    """Upsert marks after a run: delivered live shards move forward, all others keep theirs.

    ``new_marks`` holds (shard_id, new_mark); ``failed_shards`` holds shard_id. A mark never moves
    back, and rows of shards missing from the catalog are kept unchanged.
    """
    movable = new_marks.select("shard_id", "new_mark").join(live_shards(catalog), "shard_id", "left_semi")
    if failed_shards is not None:
        movable = movable.join(failed_shards.select("shard_id"), "shard_id", "left_anti")
    old = checkpoints.select("shard_id", F.col("high_water").alias("old_mark"), F.lit(True).alias("had_row"))
    merged = old.join(movable.withColumn("movable", F.lit(True)), "shard_id", "full_outer")
    hw = F.when(F.col("movable"), F.greatest("old_mark", "new_mark")).otherwise(F.col("old_mark"))
    return merged.filter(F.col("had_row") | F.col("new_mark").isNotNull()).select(
        "shard_id", hw.alias("high_water")
    )


def boundary_resends(rows: DataFrame) -> DataFrame:
    """Documents of incremental shards sent only because a time equals the mark exactly."""
    hw = F.col("high_water")
    on_mark = (F.col("modified_at") == hw) | (F.col("pdf_modified_at") == hw)
    later = F.coalesce(F.col("modified_at") > hw, F.lit(False)) | F.coalesce(
        F.col("pdf_modified_at") > hw, F.lit(False)
    )
    return rows.filter((F.col("mode") == INCREMENTAL) & on_mark & ~later).select(*KEY, "high_water")


def pending_changes_per_shard(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Per live shard: documents the next run sends, and how they were found."""
    inc = F.col("mode") == INCREMENTAL
    by_item = inc & F.coalesce(F.col("modified_at") >= F.col("high_water"), F.lit(False))
    counts = rows.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(by_item).alias("n_by_item"),
        F.count_if(inc & ~by_item).alias("n_by_pdf_only"),
        F.count_if(inc & (F.col("modified_at") == F.col("high_water"))).alias("n_on_mark"),
    )
    return marks.select("shard_id", "mode").join(counts, "shard_id", "left").select(
        "shard_id",
        "mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("n_docs", "n_by_item", "n_by_pdf_only", "n_on_mark")],
    )


def shard_run_plan(docs: DataFrame, marks: DataFrame, batch_size: int = 100) -> DataFrame:
    """Each live shard's load in the next run: documents, batches, bytes, share and rank by bytes."""
    n_bytes = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in PAYLOAD_COLUMNS)
    load = docs.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(n_bytes).alias("n_bytes"))
    n_docs, n_bytes = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_docs", "n_bytes"))
    plan = marks.select("shard_id", "mode").join(load, "shard_id", "left").select(
        "shard_id", "mode", n_docs.alias("n_docs"), F.ceil(n_docs / batch_size).cast("long").alias("n_batches"), n_bytes.alias("n_bytes")
    )
    # One row per shard is left, so a single window over all of them is small.
    total = F.sum("n_bytes").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n_bytes"), "shard_id"))
    return plan.select(
        "*", F.when(total > 0, F.col("n_bytes") / total).otherwise(0.0).alias("share"), rank.alias("load_rank")
    )


def checkpoint_lag(catalog: DataFrame, checkpoints: DataFrame, items: DataFrame) -> DataFrame:
    """How far each catalog shard's mark trails its newest change."""
    marks = guarded_broadcast(catalog.select("shard_id", "state").join(
        checkpoints.select("shard_id", "high_water"), "shard_id", "left"
    ))
    per_item = items.select(*KEY, "modified_at").filter(F.col("modified_at").isNotNull())
    newest = per_item.groupBy("shard_id").agg(F.max("modified_at").alias("newest_change"))
    after = (
        per_item.join(marks.filter(F.col("high_water").isNotNull()), "shard_id")
        .filter(F.col("modified_at") >= F.col("high_water"))
        .groupBy("shard_id")
        .agg(F.count_distinct("item_id").alias("n_after_mark"))
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("high_water"), F.col("newest_change"))
    return (
        marks.join(newest, "shard_id", "left")
        .join(after, "shard_id", "left")
        .select(
            "shard_id",
            "state",
            "high_water",
            "newest_change",
            F.floor(micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
            (F.col("high_water") > F.col("newest_change")).alias("future_mark"),
            F.coalesce(F.col("n_after_mark"), F.lit(0)).cast("long").alias("n_after_mark"),
        )
    )
