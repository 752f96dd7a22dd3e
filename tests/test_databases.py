"""Planning of JDBC reads from shard databases.

No shard database is reachable from the tests, so the planned sub-queries and slice predicates are
run by DuckDB over small in-memory tables shaped like a shard database: every row must come back
exactly once, under the library's column names.
"""

import duckdb

from folioflow.sources.databases import (
    SOURCE_TABLES,
    live_shard_rows,
    plan_shard_reads,
    slice_predicates,
    source_subquery,
)
from folioflow.sources.tables import SCHEMAS


def _url(host_id: int, db: str) -> str:
    return f"jdbc:mysql://shard-host-{host_id}:3306/{db}"


def test_every_per_shard_table_has_a_source_for_each_column():
    for name, source in SOURCE_TABLES.items():
        declared = [f.name for f in SCHEMAS[name].fields if f.name != "shard_id"]
        assert list(source.columns) == declared
        assert source.split_column in source.columns.values()


def test_live_shard_rows_keeps_one_row_per_live_shard(spark):
    catalog = spark.createDataFrame(
        [(1, 10, "shard1", "up"), (2, 10, "shard2", "down"), (3, 11, "shard3", "up"), (3, 11, "shard3", "up"),
         (4, 12, "shard4", "UP"), (5, 12, None, None)],
        SCHEMAS["shard_catalog"],
    )
    assert live_shard_rows(catalog) == [(1, 10, "shard1"), (3, 11, "shard3")]


def test_plans_one_relation_per_shard_with_its_url():
    reads = plan_shard_reads([(1, 10, "shard1"), (3, 11, "shard3")], "item_fields", _url, bounds=[10, 20, 30])
    assert [(r.shard_id, r.url) for r in reads] == [
        (1, "jdbc:mysql://shard-host-10:3306/shard1"),
        (3, "jdbc:mysql://shard-host-11:3306/shard3"),
    ]
    assert all(len(r.predicates) == 4 for r in reads)


def test_slices_return_every_row_exactly_once():
    con = duckdb.connect()
    con.sql("CREATE TABLE itemData (itemID BIGINT, fieldID INT, value VARCHAR)")
    rows = [(i, i % 7, f"v{i}") for i in range(1, 200)] + [(None, 1, "no id"), (5, 1, "v5")]
    con.executemany("INSERT INTO itemData VALUES (?, ?, ?)", rows)
    (read,) = plan_shard_reads([(1, 10, "shard1")], "item_fields", _url, bounds=[150, 5, 60, 61])
    got = []
    for pred in read.predicates:
        got += con.sql(f"SELECT item_id, field_id, value FROM {read.subquery} WHERE {pred}").fetchall()
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_single_slice_reads_everything():
    assert slice_predicates("item_id") == ("1 = 1",)
    assert source_subquery(SOURCE_TABLES["creators"]).startswith(
        "(SELECT creatorID AS creator_id, firstName AS first_name, lastName AS last_name FROM creators)"
    )
