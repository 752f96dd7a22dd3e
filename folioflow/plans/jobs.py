"""Jobs over a folder of source tables: each takes (spark, source_dir) and returns a DataFrame.

These are the library's entry points for scheduled and ad-hoc runs. Jobs with side effects
(delivery, checkpoints, stored tables) write under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.functions import dates, text
from folioflow.operators import (
    assemble, change_points, dedup, deletions, delivery, dependencies, feed, incremental, item_types, matcher, merging, periods, quality,
    reports, size_batches, sketches, standalone_pdfs,
)
from folioflow.plans.run import checkpoint_store, current_checkpoints
from folioflow.plans.run import run_feed as _run_feed
from folioflow.session import checkpoint_root, materialise, new_work_dir, write_by_shard
from folioflow.sources import dumps, staging
from folioflow.sources.tables import SCHEMAS, load_library, table_path
from folioflow.sources.versioned import VersionedTable
from folioflow.streaming import alerts as stream_alerts
from folioflow.streaming import coverage as stream_coverage
from folioflow.streaming import deletions as stream_deletions
from folioflow.streaming import documents as stream_documents
from folioflow.streaming import quarantine as stream_quarantine
from folioflow.streaming.common import stream_table


def _lib(spark: SparkSession, source_dir: str):
    return load_library(spark, source_dir)


# --- record assembly -------------------------------------------------------------------------

def live_records(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return assemble.live_records(lib.items, lib.catalog)


def stored_pdfs(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.stored_pdfs(_lib(spark, source_dir).attachments)


def pivot_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.pivot_fields(_lib(spark, source_dir).fields)


def author_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return assemble.author_lists(lib.links, lib.creators)


def item_pdf_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return assemble.item_pdf_hash(lib.attachments, lib.items)


def assemble_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.assemble_records(_lib(spark, source_dir))


# --- extraction ------------------------------------------------------------------------------

def _pivot_with(spark, source_dir, column: str, out: str, fn) -> DataFrame:
    piv = assemble.pivot_fields(_lib(spark, source_dir).fields)
    return piv.filter(F.col(column).isNotNull()).select(*KEY, column, fn(column).alias(out))


def extract_doi(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pivot_with(spark, source_dir, "doi", "doi_id", text.extract_doi)


def extract_isbn(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pivot_with(spark, source_dir, "isbn", "isbn_id", text.extract_isbn)


def extract_pmid(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pivot_with(spark, source_dir, "extra", "pmid", text.extract_pmid)


def extract_pmcid(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pivot_with(spark, source_dir, "extra", "pmcid", text.extract_pmcid)


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pivot_with(spark, source_dir, "date", "year", text.extract_year)


def identifier_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    piv = assemble.pivot_fields(_lib(spark, source_dir).fields)
    ids = piv.select(
        *KEY,
        text.extract_doi("doi").alias("doi_id"),
        text.extract_isbn("isbn").alias("isbn_id"),
        text.extract_pmid("extra").alias("pmid"),
        text.extract_pmcid("extra").alias("pmcid"),
    )
    return ids.withColumn("identifiers", text.identifier_list(*[F.col(c) for c in ("doi_id", "isbn_id", "pmid", "pmcid")]))


def isbn_checksum_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.isbn_checksum_audit(extract_isbn(spark, source_dir).filter(F.col("isbn_id").isNotNull()))


# --- feeds and runs --------------------------------------------------------------------------

def full_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of a first run, written as a table partitioned by shard."""
    return write_by_shard(feed.full_feed(_lib(spark, source_dir)), new_work_dir(spark, "full-feed"))


def resolve_checkpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.resolve_checkpoints(lib.catalog, lib.checkpoints)


def _with_stored_marks(spark: SparkSession, source_dir: str, state_dir: str | None):
    """The library with the newest marks that scheduled runs stored in ``state_dir``, if any."""
    lib = _lib(spark, source_dir)
    return lib.with_checkpoints(current_checkpoints(spark, lib, state_dir)) if state_dir else lib


def _marks(lib):
    return incremental.resolve_checkpoints(lib.catalog, lib.checkpoints)


def changed_items(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.changed_items(lib.items, _marks(lib))


def changed_via_attachment(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.changed_via_attachment(lib.items, lib.attachments, _marks(lib))


def changed_union(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.changed_union(lib.items, lib.attachments, _marks(lib))


def incremental_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a scheduled run, written as a table partitioned by shard."""
    docs = incremental.incremental_feed(_lib(spark, source_dir))
    return write_by_shard(docs, new_work_dir(spark, "incremental-feed"))


def incremental_deletions_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The items a scheduled run drops from the index, written beside the run's other documents."""
    lib = _lib(spark, source_dir)
    path = new_work_dir(spark, "run-with-deletions")
    gone = write_by_shard(deletions.incremental_deletions(lib.deletions, lib.items, _marks(lib)), f"{path}/deletions")
    write_by_shard(incremental.incremental_feed(lib).join(gone, KEY, "left_anti"), f"{path}/documents")
    return gone


def shard_run_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.shard_run_plan(incremental.incremental_feed(lib), _marks(lib))


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.high_water_marks(incremental.incremental_rows(_lib(spark, source_dir)))


def advance_checkpoints(
    spark: SparkSession, source_dir: str, failed_shards: Sequence[int] = (), state_dir: str | None = None
) -> DataFrame:
    """Marks after a run in which all live shards but ``failed_shards`` were delivered, stored as a new
    version of the marks in ``state_dir``, the folder that scheduled runs keep their state in."""
    lib = _with_stored_marks(spark, source_dir, state_dir)
    marks = _marks(lib)
    hw = incremental.high_water_marks(incremental.incremental_rows(lib, marks))
    new_marks = (
        marks.select("shard_id")
        .join(lib.checkpoints.select("shard_id", "high_water"), "shard_id", "left")
        .join(hw.select("shard_id", F.col("high_water").alias("doc_mark")), "shard_id", "left")
        .select("shard_id", F.greatest("high_water", "doc_mark").alias("new_mark"))
    )
    failed = spark.createDataFrame([(s,) for s in failed_shards], "shard_id int")
    out = incremental.advance_checkpoints(lib.checkpoints, lib.catalog, new_marks, failed)
    store = checkpoint_store(spark, state_dir or new_work_dir(spark, "checkpoints"))
    store.write(out.coalesce(1))
    return store.read(SCHEMAS["checkpoints"])


def boundary_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.boundary_resends(incremental.incremental_rows(_lib(spark, source_dir)))


def pending_changes_per_shard(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    marks = _marks(lib)
    return incremental.pending_changes_per_shard(incremental.incremental_rows(lib, marks), marks)


def checkpoint_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return incremental.checkpoint_lag(lib.catalog, lib.checkpoints, lib.items)


def run_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled run delivering to a folder-backed index, from the library's checkpoints."""
    work = new_work_dir(spark, "run")
    return _run_feed(spark, _lib(spark, source_dir), work, delivery.FolderTransport(f"{work}/index"))


def feed_changing_shards(
    spark: SparkSession, source_dir: str, limit: dt.datetime = dt.datetime(2026, 11, 1), state_dir: str | None = None
) -> DataFrame:
    """Two runs in a row on tables that are being edited: the first reads changes up to ``limit`` (UTC), the
    second sends what came later. One row per run and live shard."""
    lib, work = _lib(spark, source_dir), state_dir or new_work_dir(spark, "two-runs")
    first = _run_feed(spark, lib, work, delivery.accept_all, run_id=1, limit=limit)
    second = _run_feed(spark, lib, work, delivery.accept_all, run_id=2)
    runs = [run.select(F.lit(n).alias("run_no"), "*") for n, run in ((1, first), (2, second))]
    return runs[0].unionByName(runs[1])


def deliver_within_size_limit(
    spark: SparkSession, source_dir: str, max_bytes: int = size_batches.MAX_BYTES, transport: delivery.Transport = delivery.accept_all
) -> DataFrame:
    """A scheduled run's documents, delivered in requests of at most ``max_bytes`` bytes; returns the requests.
    The receipts are written beside them."""
    work = new_work_dir(spark, "sized-run")
    docs = write_by_shard(incremental.incremental_feed(_lib(spark, source_dir)), f"{work}/documents")
    batches = write_by_shard(size_batches.batches_within_size(docs, max_bytes), f"{work}/batches")
    delivery.deliver_batches(batches, transport, run_id=0).write.parquet(f"{work}/receipts")
    return batches


def read_live_shard_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of all six source tables, from the dumps of the live shard databases that can be read.

    Each row names its shard and table and fills that table's struct column.
    """
    catalog = _lib(spark, source_dir).catalog
    rows = dumps.stage_dumps(spark.read.parquet(table_path(source_dir, "shard_dumps")), catalog)
    readable = rows.join(dumps.unreadable_shards(rows, catalog), "shard_id", "left_anti")
    return readable.select("shard_id", "table_name", *dumps.DUMPED_TABLES)


def feed_shard_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """A scheduled run straight from the dumps of the shard databases; unreadable ones fail alone."""
    lib = _lib(spark, source_dir)
    rows = dumps.stage_dumps(spark.read.parquet(table_path(source_dir, "shard_dumps")), lib.catalog)
    work = new_work_dir(spark, "database-run")
    return _run_feed(
        spark, dumps.dumped_library(rows, lib), work, delivery.FolderTransport(f"{work}/index"),
        unreadable=dumps.unreadable_shards(rows, lib.catalog),
    )


def deliver_with_worker_limit(
    spark: SparkSession, source_dir: str, workers: int = delivery.WORKERS, transport: delivery.Transport = delivery.accept_all
) -> DataFrame:
    """The requests of a scheduled run, of which at most ``workers`` were open at once."""
    batches = delivery.json_batches(incremental.incremental_feed(_lib(spark, source_dir)))
    return delivery.send_in_order(batches, transport, workers).select(
        "shard_id", "batch_no", "n_docs", F.coalesce(delivery.is_ok(), F.lit(False)).alias("ok"),
        "started_at", "finished_at", F.lit(workers).alias("workers"),
    )


def json_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request bodies of a first run, also written as files per shard."""
    batches = delivery.json_batches(feed.full_feed(_lib(spark, source_dir)))
    path = new_work_dir(spark, "batches")
    return write_by_shard(batches, path).select("shard_id", "batch_no", "n_docs", "first_item_id", "last_item_id", "body")


def deliver_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts of delivering a first run's batches to a folder-backed index."""
    work = new_work_dir(spark, "deliver")
    batches = delivery.json_batches(feed.full_feed(_lib(spark, source_dir)))
    receipts = delivery.deliver_batches(batches, delivery.FolderTransport(f"{work}/index"), run_id=0)
    receipts.write.mode("errorifexists").parquet(f"{work}/receipts")
    return spark.read.schema(SCHEMAS["index_receipts"]).parquet(f"{work}/receipts")


def reset_shard_mark(spark: SparkSession, source_dir: str, shard_id: int = 7, state_dir: str | None = None) -> DataFrame:
    """Remove one shard's mark, so that the next run over ``state_dir`` sends it in full; returns the
    documents which that run will send for it."""
    lib = _with_stored_marks(spark, source_dir, state_dir)
    store = checkpoint_store(spark, state_dir or new_work_dir(spark, "checkpoints"))
    store.write(lib.checkpoints.filter(F.col("shard_id") != F.lit(shard_id)).coalesce(1))
    shard = lib.catalog.filter(F.col("shard_id") == F.lit(shard_id))
    return feed.full_feed(replace(lib, catalog=shard))


def replay_failed_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    failed = delivery.last_failed_runs(lib.receipts, lib.catalog)
    marks = _marks(lib).join(failed.select("shard_id"), "shard_id", "left_semi")
    lib = replace(lib, catalog=lib.catalog.join(failed.select("shard_id"), "shard_id", "left_semi"))
    return incremental.incremental_feed(lib, marks).join(failed, "shard_id")


# --- receipts --------------------------------------------------------------------------------

def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return delivery.run_summary(lib.receipts, lib.catalog)


def clean_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.clean_receipts(_lib(spark, source_dir).receipts)


def delivery_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delivery_failure_rates(_lib(spark, source_dir).receipts)


def delivery_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delivery_throughput(_lib(spark, source_dir).receipts)


def delivery_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_points.delivery_change_points(_lib(spark, source_dir).receipts)


def shard_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.shard_failure_streaks(_lib(spark, source_dir).receipts)


# --- data quality ----------------------------------------------------------------------------

def orphan_field_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined attribute rows, written apart from the clean ones."""
    lib = _lib(spark, source_dir)
    clean, bad = quality.split_orphan_fields(lib.fields, lib.items, lib.deletions)
    path = new_work_dir(spark, "field-quarantine")
    return quality.write_split(clean, bad, path).select("shard_id", "item_id", "field_id", "value", "logged_deleted")


def dangling_creator_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined authorship links, written apart from the clean ones."""
    lib = _lib(spark, source_dir)
    clean, bad = quality.split_dangling_links(lib.links, lib.creators)
    path = new_work_dir(spark, "link-quarantine")
    return quality.write_split(clean, bad, path).select(
        "shard_id", "item_id", "creator_id", "creator_type_id", "order_index"
    )


def orphan_attachments(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return quality.orphan_attachments(lib.attachments, lib.items)


def field_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each field, and each pair of fields, implies every other one."""
    lib = _lib(spark, source_dir)
    return dependencies.field_dependencies(dependencies.field_values(lib.fields, assemble.live_records(lib.items, lib.catalog)))


def field_dependency_exceptions(
    spark: SparkSession, source_dir: str, field_a: int = assemble.ISBN_FIELD, field_b: int = assemble.ISBN_FIELD, implied_field: int = 110
) -> DataFrame:
    """Records that break one rule between fields; by default that an ISBN has one title."""
    lib = _lib(spark, source_dir)
    values = dependencies.field_values(lib.fields, assemble.live_records(lib.items, lib.catalog))
    return dependencies.rule_exceptions(values, field_a, field_b, implied_field)


def conflicting_field_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_field_values(_lib(spark, source_dir).fields)


def author_order_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.author_order_conflicts(_lib(spark, source_dir).links)


def field_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.field_value_profile(_lib(spark, source_dir).fields)


def attachment_mime_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.attachment_mime_mix(_lib(spark, source_dir).attachments)


def creator_role_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return quality.creator_role_breakdown(lib.links, lib.creators)


def deletion_log_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.deletion_log_delay(_lib(spark, source_dir).deletions)


def shard_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.shard_size_report(_lib(spark, source_dir))


def item_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.item_type_mix(_lib(spark, source_dir).items)


def daily_change_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.daily_change_activity(_lib(spark, source_dir).items)


# --- reports ---------------------------------------------------------------------------------

def identifier_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return reports.identifier_coverage(feed.full_feed(lib), lib.catalog)


def publication_year_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.publication_year_histogram(feed.document_rows(_lib(spark, source_dir)))


def publication_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Works per year, each counted in every year of the period that its free-text date means."""
    lib = _lib(spark, source_dir)
    records = assemble.pivot_fields(lib.fields).select(*KEY, dates.publication_period()("date").alias("period"))
    docs = records.join(feed.full_feed(lib).select(*KEY), KEY, "left_semi")
    return periods.works_per_year(docs, work_clusters(spark, source_dir))


def abstract_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.abstract_length_stats(feed.full_feed(_lib(spark, source_dir)))


def authors_at_cap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return reports.authors_at_cap_report(feed.full_feed(lib), lib)


def type_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.type_year_rollup(feed.document_rows(_lib(spark, source_dir)))


def creator_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return reports.creator_item_counts(lib.links, lib.creators, lib.items)


def top_creators_per_shard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_creators_per_shard(creator_item_counts(spark, source_dir))


def coauthor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return reports.coauthor_pairs(lib.links, lib.creators)


def coauthor_components(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return dedup.coauthor_components(lib.links, lib.creators)


# --- duplicates ------------------------------------------------------------------------------

def title_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.title_fingerprints(dedup.records_without_authors(_lib(spark, source_dir)))


def duplicate_title_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.duplicate_title_groups(title_fingerprints(spark, source_dir))


def doi_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.doi_collisions(dedup.records_without_authors(_lib(spark, source_dir)))


def pdf_hash_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.pdf_hash_reuse(_lib(spark, source_dir).attachments)


def creator_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.creator_name_variants(_lib(spark, source_dir).creators)


def near_duplicate_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.near_duplicate_titles(dedup.records_without_authors(_lib(spark, source_dir)))


def work_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    # Put together once: nodes, identifiers and fingerprints are all read from these records.
    records = dedup.records_without_authors(_lib(spark, source_dir)).select(*KEY, "title", "doi", "isbn", "extra")
    records = materialise(records, "records")
    return dedup.work_clusters(records, dedup.title_fingerprints(records))


def merge_works(spark: SparkSession, source_dir: str) -> DataFrame:
    """One index document for each work, merged from its copies in all libraries."""
    return merging.merge_works(feed.full_feed(_lib(spark, source_dir)), work_clusters(spark, source_dir))


def resolve_author_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return merging.resolve_author_identities(lib.creators, lib.links)


def recognize_standalone_pdfs(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    docs, clusters = materialise(feed.full_feed(lib), "documents"), materialise(work_clusters(spark, source_dir), "clusters")
    named = materialise(standalone_pdfs.works_of_files(lib.attachments, lib.catalog, docs, clusters), "works-of-files")
    # Only works that name a file are merged. Stored, their few members can be sent to the documents.
    needed = named.select(F.col("work_shard_id").alias("cluster_shard_id"), F.col("work_item_id").alias("cluster_item_id")).distinct()
    members = materialise(clusters.join(needed, needed.columns, "left_semi"), "members-of-works")
    works = merging.merge_works(docs, members)
    return standalone_pdfs.recognize_standalone_pdfs(lib.attachments, lib.catalog, docs, clusters, works, named)


# --- sketches and samples --------------------------------------------------------------------

def approx_distinct_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_titles(title_fingerprints(spark, source_dir))


def approx_author_bytes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_author_bytes_quantiles(author_lists(spark, source_dir))


def approx_heavy_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_heavy_creators(_lib(spark, source_dir).links)


def sample_documents(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A share of all documents; only the sampled items' other rows are read into documents."""
    lib = _lib(spark, source_dir)
    keys = sketches.sample_documents(assemble.live_records(lib.items, lib.catalog).select(*KEY), fraction, seed)
    return feed.document_rows(lib, keys=keys).select(*feed.DOCUMENT_COLUMNS)


# --- deletions -------------------------------------------------------------------------------

def deleted_since_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    lib = _lib(spark, source_dir)
    return deletions.deleted_since_mark(lib.deletions, lib.items, _marks(lib))


def purge_deleted_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows left behind by deleted items, taken out of all four item tables."""
    lib = _lib(spark, source_dir)
    tables = {"library_items": lib.items, "item_fields": lib.fields, "item_creators": lib.links, "item_attachments": lib.attachments}
    return deletions.purge_deleted_items(tables, lib.deletions, lib.items, new_work_dir(spark, "purged"))


def current_index_state(spark: SparkSession, source_dir: str, index_dir: str | None = None) -> DataFrame:
    """The documents the index should hold now, merged into the stored index table in ``index_dir``."""
    lib = _lib(spark, source_dir)
    state = deletions.current_index_state(feed.document_rows(lib), lib.deletions)
    store = VersionedTable(spark, index_dir or new_work_dir(spark, "index"))
    deletions.merge_index_table(store, state)
    return store.read().select(*feed.DOCUMENT_COLUMNS, "last_change")


def reconcile_index_with_source(spark: SparkSession, source_dir: str, index_dir: str | None = None) -> DataFrame:
    """What the stored index table in ``index_dir`` holds, compared with what it should hold now.

    Without ``index_dir`` the index is taken as a first run leaves it: it holds every document sent, and
    no deletion has been applied to it yet.
    """
    lib = _lib(spark, source_dir)
    store = VersionedTable(spark, index_dir or new_work_dir(spark, "first-index"))
    rows = feed.document_rows(lib)
    if not index_dir:
        rows = materialise(rows, "documents")
        store.write(rows.select(*feed.DOCUMENT_COLUMNS))
    expected = deletions.current_index_state(rows, lib.deletions)
    held = store.read()
    if held is None:
        held = spark.createDataFrame([], expected.schema)
    return deletions.reconcile_index_with_source(held, expected)


# --- streams ---------------------------------------------------------------------------------
# Each job streams its source table until it has caught up (a scheduled incremental run), keeping
# progress and state in a fresh folder under the shared checkpoint folder, and returns the stored
# result read back.

def streaming_deletions_per_hour(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-hourly-deletions")
    stream_deletions.start_hourly_deletions(stream_table(spark, source_dir, "delete_log", max_files_per_trigger), work)
    return stream_deletions.hourly_deletions(spark, work)


def streaming_latest_deletions(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-latest-deletions")
    stream_deletions.start_latest_deletions(stream_table(spark, source_dir, "delete_log", max_files_per_trigger), work)
    return stream_deletions.latest_deletions(spark, work)


def streaming_failure_alerts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-failure-alerts")
    stream_alerts.start_failure_alerts(stream_table(spark, source_dir, "index_receipts", max_files_per_trigger), work)
    return stream_alerts.read_alerts(spark, work)


def streaming_field_quarantine(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-field-quarantine")
    stream_quarantine.start_field_quarantine(stream_table(spark, source_dir, "item_fields", max_files_per_trigger), work)
    return stream_quarantine.read_fields(spark, work)


def streaming_document_updates(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-documents")
    lib = _lib(spark, source_dir)
    stream_documents.start_document_updates(lib, stream_table(spark, source_dir, "library_items", max_files_per_trigger), work)
    return stream_documents.current_documents(spark, work)


def streaming_index_coverage(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The coverage of the index per live shard, kept current while items and deletions stream in."""
    work, lib = new_work_dir(spark, "stream-coverage"), _lib(spark, source_dir)
    items, gone = (stream_table(spark, source_dir, t, max_files_per_trigger) for t in ("library_items", "delete_log"))
    stream_coverage.start_index_coverage(lib, items, gone, work)
    return stream_coverage.index_coverage(lib, work)


# --- staging ---------------------------------------------------------------------------------

def stage_shard_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and stage the shard tables partitioned by shard; the per-table, per-shard report."""
    target = new_work_dir(spark, "staged")
    return staging.stage_shard_tables(spark, source_dir, target, _lib(spark, source_dir).catalog)


# --- learned checks --------------------------------------------------------------------------

def item_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out records with their stored type, the type the attribute rows suggest, and its probability."""
    return item_types.item_type_classifier(_lib(spark, source_dir))


def duplicate_record_matcher(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-shard record pairs with the learned probability that they describe the same work."""
    checkpoint_root(spark)
    return matcher.duplicate_record_matcher(_lib(spark, source_dir))
