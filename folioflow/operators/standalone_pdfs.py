"""Name stored PDFs that belong to no record by the work other records hold the same file for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.assemble import stored_pdfs
from folioflow.operators.common import on_live_shards

_WORK = ["work_shard_id", "work_item_id"]


def _standalone(attachments: DataFrame, catalog: DataFrame) -> DataFrame:
    pdfs = on_live_shards(stored_pdfs(attachments).filter(F.col("storage_hash") != ""), catalog)
    return pdfs.filter(F.col("source_item_id").isNull()).select(*KEY, "storage_hash").distinct()


def works_of_files(attachments: DataFrame, catalog: DataFrame, docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each file of a standalone PDF that documents hold too: how many (n_docs), of how many works (n_works),
    and the work with the most of them, on ties the smallest."""
    alone = _standalone(attachments, catalog)
    pdfs = on_live_shards(stored_pdfs(attachments).filter(F.col("storage_hash") != ""), catalog)
    held = (
        pdfs.filter(F.col("source_item_id").isNotNull())
        .select("shard_id", F.col("source_item_id").alias("item_id"), "storage_hash")
        .join(alone.select("storage_hash").distinct(), "storage_hash", "left_semi").distinct()
        .join(docs.select(*KEY), KEY, "left_semi")
        .join(clusters.select(*KEY, F.col("cluster_shard_id").alias(_WORK[0]), F.col("cluster_item_id").alias(_WORK[1])), KEY)
    )
    per_work = held.groupBy("storage_hash", *_WORK).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), *_WORK)).alias("best")
    per_file = per_work.groupBy("storage_hash").agg(F.sum("n").alias("n_docs"), F.count(F.lit(1)).alias("n_works"), best)
    return per_file.select("storage_hash", "n_docs", "n_works", *(f"best.{c}" for c in _WORK))


def recognize_standalone_pdfs(
    attachments: DataFrame, catalog: DataFrame, docs: DataFrame, clusters: DataFrame, works: DataFrame, named: DataFrame | None = None
) -> DataFrame:
    """For each standalone PDF on a live shard, how many documents (n_docs) and works (n_works) hold the
    same file, and the work with the most of them, on ties the smallest, with its merged document.

    ``clusters`` gives each document's work and ``works`` the works' merged documents. Every file is
    looked up once, however many standalone copies it has. ``named`` may give the result of ``works_of_files``.
    """
    alone = _standalone(attachments, catalog)
    if named is None:
        named = works_of_files(attachments, catalog, docs, clusters)
    named = named.join(works.select(*_WORK, "title", "authors", "abstract", "year", "identifiers"), _WORK)
    return alone.join(named, "storage_hash", "left").select(
        *KEY, "storage_hash", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_docs", "n_works")),
        *_WORK, "title", "authors", "abstract", "year", "identifiers",
    )
