"""A small hand-built library: exact documents, run selection, marks and delivery failures."""

import json

import pytest
from pyspark.sql import functions as F

from folioflow.operators.delivery import FolderTransport, json_batches
from folioflow.operators.feed import full_feed
from folioflow.operators.incremental import incremental_feed
from tests.helpers import day, make_library

ITEMS = [
    (1, 1, 4, day(1)), (1, 2, 2, day(3)), (1, 3, 4, day(20)), (1, 4, 4, day(21)), (1, 5, 1, day(2)),
    (1, 6, 4, day(4)), (1, 7, 4, day(22)), (1, 8, 4, day(1)),
    (1, 101, 14, day(5)), (1, 102, 14, day(9)), (1, 103, 14, day(9)), (1, 104, 14, day(2)), (1, 105, 14, day(6)),
    (2, 1, 4, day(7)), (3, 1, 4, day(8)),
    (1, 1, 4, day(1)),  # an identical repeated row
]
FIELDS = [
    (1, 1, 110, "Tides"), (1, 1, 90, "On tides."), (1, 1, 14, "2017-03-00 March 2017"),
    (1, 1, 26, "https://doi.org/10.1000/abc"), (1, 1, 11, "978-0-306-40615-7"),
    (1, 1, 22, "PMCID: PMC77\nPMID: 42"),
    (1, 2, 111, "Minimal"), (1, 2, 90, ""), (1, 2, 999, "ignored"),
    (1, 3, 110, "No authors"), (1, 4, 90, "No title"), (1, 5, 110, "Excluded type"),
    (1, 6, 112, "Alternate"), (1, 6, 110, "Primary"), (1, 7, 110, "Null name"), (1, 8, 113, ""),
    (2, 1, 110, "Other shard"), (3, 1, 110, "Down shard"),
    (1, 6, 90, None),
]
CREATORS = [
    (1, 1, "Ann", "Lee"), (1, 2, "Bo", "Ng"), (1, 3, "", "Tide Society"), (1, 4, None, "Ghost"),
    (2, 1, "Cy", "Oh"), (3, 1, "Di", "Wu"),
]
LINKS = [
    (1, 1, 1, 1, 1), (1, 1, 2, 1, 0), (1, 2, 3, 1, 0), (1, 4, 1, 1, 0), (1, 5, 1, 1, 0), (1, 6, 4, 1, 0),
    (1, 6, 1, 1, 1), (1, 7, 4, 1, 0), (1, 8, 2, 1, 0), (2, 1, 1, 1, 0), (3, 1, 1, 1, 0),
    (1, 1, 2, 1, 0),  # an identical repeated link
]
ATTACHMENTS = [
    (1, 101, 1, "application/pdf", "h1"), (1, 102, 2, "text/html", "hx"), (1, 103, 2, "application/pdf", None),
    (1, 104, 6, "application/pdf", "h3"), (1, 105, 6, "application/pdf", "h2"),
    (1, 106, 8, "application/pdf", "h4"), (1, 107, None, "application/pdf", "h5"),
]
CATALOG = [(1, 1, "db1", "up"), (2, 1, "db2", "up"), (3, 2, "db3", "down")]

EXPECTED_FULL = {
    (1, 1): {"title": "Tides", "authors": "Bo\tNg\nAnn\tLee", "abstract": "On tides.", "year": "2017",
             "identifiers": "doi:10.1000/abc\nisbn:9780306406157\npmid:42\npmcid:PMC77", "hash": "h1"},
    (1, 2): {"title": "Minimal", "authors": "\tTide Society"},
    (1, 6): {"title": "Primary", "authors": "Ann\tLee", "hash": "h2"},
    (1, 8): {"title": "", "authors": "Bo\tNg", "hash": "h4"},
    (2, 1): {"title": "Other shard", "authors": "Cy\tOh"},
}


def library(spark, checkpoints=()):
    return make_library(
        spark, catalog=CATALOG, items=ITEMS, fields=FIELDS, creators=CREATORS, links=LINKS,
        attachments=ATTACHMENTS, checkpoints=list(checkpoints),
    )


def payloads(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[(d.pop("shard_id"), d.pop("item_id"))] = {
            k: v for k, v in d.items() if k in ("title", "authors", "abstract", "year", "identifiers", "hash") and v is not None
        }
    return out


def test_full_feed_documents(spark):
    assert payloads(full_feed(library(spark))) == EXPECTED_FULL


def test_json_bodies_parse_to_documents(spark):
    batches = json_batches(full_feed(library(spark))).orderBy("shard_id", "batch_no").collect()
    assert [(b.shard_id, b.batch_no, b.n_docs, b.first_item_id, b.last_item_id) for b in batches] == [
        (1, 0, 4, 1, 8), (2, 0, 1, 1, 1)
    ]
    assert json.loads(batches[0].body) == [EXPECTED_FULL[(1, i)] for i in (1, 2, 6, 8)]


@pytest.mark.parametrize(
    "mark,items",
    [(None, [1, 2, 6, 8]), (3, [1, 2, 6]), (6, [6]), (10, [])],
)
def test_incremental_selection(spark, mark, items):
    cps = [] if mark is None else [(1, day(mark))]
    got = incremental_feed(library(spark, cps)).filter("shard_id = 1")
    assert sorted(r.item_id for r in got.collect()) == items
    modes = {r.mode for r in got.collect()}
    assert modes <= ({"full"} if mark is None else {"incremental"})


@pytest.mark.parametrize("n,sizes", [(0, []), (1, [1]), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])])
def test_batch_sizes(spark, n, sizes):
    docs = spark.range(n).select(
        F.lit(1).alias("shard_id"), (F.col("id") * 7).alias("item_id"), F.lit("t").alias("title"),
        F.lit("a\tb").alias("authors"), *[F.lit(None).cast("string").alias(c) for c in ("abstract", "year", "identifiers", "hash")],
    )
    got = json_batches(docs).orderBy("batch_no").collect()
    assert [b.n_docs for b in got] == sizes
    assert [b.batch_no for b in got] == list(range(len(sizes)))
    seen = [i for b in got for i in range(b.first_item_id, b.last_item_id + 1, 7)]
    assert seen == [i * 7 for i in range(n)]
