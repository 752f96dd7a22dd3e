"""Standalone PDFs against looking for each file among all documents."""

from collections import Counter

import pytest

from folioflow.operators import dedup
from folioflow.operators.feed import full_feed
from folioflow.plans import jobs
from folioflow.sources.tables import load_library
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_pdf_is_named_by_the_work_with_most_copies(spark, folder):
    path = f"{data_root()}/{folder}"
    lib = load_library(spark, path)
    # Give standalone files the content of files that records hold, so that there is something to find.
    held = lib.attachments.filter("source_item_id is not null and storage_hash <> ''").selectExpr("storage_hash as h").distinct().orderBy("h").limit(40)
    live = lib.catalog.filter("state = 'up'").selectExpr("min(shard_id) as shard_id")
    more = held.crossJoin(live).selectExpr("shard_id", "900000 + row_number() over (order by h) as item_id", "null as source_item_id", "'application/pdf' as mime_type", "h as storage_hash")
    attachments = lib.attachments.unionByName(more.selectExpr("shard_id", "cast(item_id as long) item_id", "cast(source_item_id as long) source_item_id", "mime_type", "storage_hash"))
    docs, clusters = full_feed(lib).persist(), jobs.work_clusters(spark, path).persist()
    works = jobs.merging.merge_works(docs, clusters)
    got = jobs.standalone_pdfs.recognize_standalone_pdfs(attachments, lib.catalog, docs, clusters, works).collect()

    up = {r.shard_id for r in lib.catalog.filter("state = 'up'").collect()}
    pdfs = [r for r in attachments.collect() if r.shard_id in up and r.mime_type == "application/pdf" and r.storage_hash]
    work = {(r.shard_id, r.item_id): (r.cluster_shard_id, r.cluster_item_id) for r in clusters.collect()}
    documents = {(r.shard_id, r.item_id) for r in docs.collect()}
    merged = {(r.work_shard_id, r.work_item_id): (r.title, r.authors, r.abstract, r.year, r.identifiers) for r in works.collect()}
    expected = set()
    for alone in (r for r in pdfs if r.source_item_id is None):
        holders = {(r.shard_id, r.source_item_id) for r in pdfs if r.storage_hash == alone.storage_hash} & documents
        n = Counter(work[h] for h in holders)
        best = min(n, key=lambda w: (-n[w], w)) if n else None
        expected.add((alone.shard_id, alone.item_id, alone.storage_hash, len(holders), len(n), *(best or (None, None)), *(merged[best] if best else [None] * 5)))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert sum(r.n_docs > 0 for r in got) > 5


def test_only_works_that_name_a_file_are_merged(spark, sf001, monkeypatch):
    from folioflow.operators import merging
    from folioflow.plans import jobs

    merged = []
    merge_works = merging.merge_works
    monkeypatch.setattr(merging, "merge_works", lambda docs, clusters: merged.append(merge_works(docs, clusters)) or merged[0])
    got = jobs.recognize_standalone_pdfs(spark, sf001)
    naming = {(r.work_shard_id, r.work_item_id) for r in got.collect() if r.n_docs}
    assert naming == {(r.work_shard_id, r.work_item_id) for r in merged[0].collect()}


def test_works_are_found_in_records_that_are_put_together_once(spark, sf001, monkeypatch):
    read, find = [], dedup.work_clusters

    def clusters(records, fingerprints):
        read.extend(records.inputFiles() + fingerprints.inputFiles())
        return find(records, fingerprints)

    monkeypatch.setattr(dedup, "work_clusters", clusters)
    jobs.work_clusters(spark, sf001)
    assert read and not any("item_fields" in path for path in read)


def test_missing_identifiers_link_no_records(spark):
    rows = [(1, 1, "10.1/A", None, None), (2, 1, "10.1/a", None, None), (1, 2, None, None, None), (2, 2, None, "", ""), (3, 1, None, None, "PMID: 7654321"),
            (3, 2, None, None, "PMID: 7654321")]
    records = spark.createDataFrame(rows, "shard_id int, item_id long, doi string, isbn string, extra string")
    fingerprints = records.selectExpr("shard_id", "item_id", "if(item_id = 2 and shard_id = 3, 'x', null) as fingerprint")
    works = {tuple(r)[:2]: tuple(r)[2:] for r in dedup.work_clusters(records, fingerprints).collect()}
    assert works == {(1, 1): (1, 1, 2), (2, 1): (1, 1, 2), (1, 2): (1, 2, 1), (2, 2): (2, 2, 1), (3, 1): (3, 1, 2), (3, 2): (3, 1, 2)}
