"""Runs that are stopped, run on tables being edited, or miss edits without a new time."""

from dataclasses import replace

import pytest

from folioflow.operators import feed
from folioflow.operators.delivery import FolderTransport, accept_all
from folioflow.operators.feed import full_feed
from folioflow.operators.incremental import incremental_feed
from folioflow.plans.missed import missed_changes
from folioflow.session import new_work_dir
from folioflow.sources.tables import SCHEMAS, load_library
from tests.conftest import data_root
from tests.helpers import bag, day, make_library

SHARDS = {1: 250, 2: 120, 3: 30}


def library(spark, **tables):
    """Three shards with made-up records, each changed on day 5."""
    keys = [(s, i) for s, n in SHARDS.items() for i in range(n)]
    rows = {
        "catalog": [(s, 1, f"db{s}", "up") for s in SHARDS],
        "checkpoints": [(1, day(4))],
        "items": [(s, i, 2, day(5)) for s, i in keys],
        "fields": [(s, i, 110, f"Title {i}") for s, i in keys] + [(1, 7, 14, "2001"), (2, 7, 26, "10.1/x")],
        "creators": [(s, 1, "Ada", "Byron") for s in SHARDS] + [(2, 2, "Al", "Khwarizmi")],
        "links": [(s, i, 1, 1, 0) for s, i in keys] + [(2, 9, 2, 1, 1)],
    }
    return make_library(spark, **(rows | tables))


class Stopped(BaseException):
    """Ends a worker as if the run had been stopped."""


class StopAt(FolderTransport):
    def __call__(self, shard_id, batch_no, body):
        if (shard_id, batch_no) == (1, 1):
            raise Stopped
        return super().__call__(shard_id, batch_no, body)


def sent(spark, folder):
    rows = spark.read.option("recursiveFileLookup", "true").text(folder).selectExpr("_metadata.file_path as p").collect()
    return sorted((int(r.p.split("shard_id=")[1].split("/")[0]), int(r.p.split("batch_")[1].split(".")[0])) for r in rows)


def test_exactly_the_edited_documents_are_missed(spark):
    lib, work = library(spark), new_work_dir(spark, "missed")
    assert missed_changes(spark, lib, work).collect() == []
    assert missed_changes(spark, lib, work).collect() == []

    def edit(**tables):
        return replace(lib, checkpoints=lib.checkpoints.limit(0).unionByName(marks), **tables)

    # All shards have marks after every item's time, so the next run sends nothing.
    marks = spark.createDataFrame([(s, day(6)) for s in SHARDS], SCHEMAS["checkpoints"])
    one_field = edit(fields=lib.fields.replace("Title 8", "Title eight", "value").filter("shard_id != 3 or item_id != 5"))
    found = missed_changes(spark, one_field, work).collect()
    assert sorted((r.shard_id, r.item_id, r.change, r.title) for r in found) == [
        (1, 8, "changed", "Title eight"), (2, 8, "changed", "Title eight"), (3, 5, "removed", None), (3, 8, "changed", "Title eight")
    ]
    renamed = edit(creators=lib.creators.replace("Khwarizmi", "Chwarizmi", "last_name"))
    found = missed_changes(spark, renamed, work).collect()
    assert {(r.shard_id, r.item_id, r.change) for r in found} == {
        (1, 8, "changed"), (2, 8, "changed"), (3, 8, "changed"), (3, 5, "added"), (2, 9, "changed")
    }
    # What the next run sends anyway is not missed.
    assert incremental_feed(lib).filter("shard_id = 1").count() == 250
    found = missed_changes(spark, replace(lib, fields=lib.fields.replace("Title 8", "New", "value")), work).collect()
    assert found == []


def test_only_changed_documents_are_put_together_again(spark, monkeypatch):
    assembled, assemble = [], feed.assemble_records
    monkeypatch.setattr(feed, "assemble_records", lambda *a, **kw: assembled.append(kw["keys"]) or assemble(*a, **kw))
    lib, work = library(spark), new_work_dir(spark, "missed")
    missed_changes(spark, lib, work)
    assert assembled == [None]
    missed_changes(spark, replace(lib, fields=lib.fields.replace("Title 8", "New", "value")), work)
    assert assembled[1] is None and {tuple(r) for r in assembled[2].collect()} == {(1, 8), (2, 8), (3, 8)}
    assert len(assembled) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_run_picked_from_all_documents_equals_one_put_together(spark, folder):
    lib = load_library(spark, f"{data_root()}/{folder}")
    lib = replace(lib, items=lib.items.unionByName(lib.items.limit(50)), fields=lib.fields.unionByName(lib.fields.limit(50)))
    whole, picked = incremental_feed(lib).collect(), incremental_feed(lib, docs=full_feed(lib)).collect()
    assert bag(picked) == bag(whole) and whole
