"""Read the per-shard source tables straight from the live shard databases over JDBC.

Each shard is its own database on a shard host, and the shard catalog names both. This reader
turns every live shard into one JDBC relation per source table: a sub-query that selects the
database's columns under the library's names, split into ranges of the table's
id column so several tasks read one shard at once and no task holds a whole
large shard. Each relation gets its ``shard_id`` and is cast to the declared schema, then the
relations of a table are unioned, so the result has exactly the shape of the Parquet readers in
``folioflow.sources.tables`` and every operator runs on it unchanged.

Only the catalog rows of live shards are brought to the driver (one small row per shard) to name
the connections; table rows never pass through the driver. Reading from replicas rather than the
primary is the caller's choice of ``jdbc_url``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.operators.common import LIVE_STATE
from folioflow.sources.tables import SCHEMAS


@dataclass(frozen=True)
class SourceTable:
    """Where a library table lives in a shard database and how its columns are named there."""

    table: str
    columns: dict[str, str]  # library column -> database column
    split_column: str


# The six per-shard tables: the shard database's table, its column for each library column, and
# the integer column that splits a read into slices.
SOURCE_TABLES: dict[str, SourceTable] = {
    "library_items": SourceTable(
        "items", {"item_id": "itemID", "item_type_id": "itemTypeID", "modified_at": "serverDateModified"}, "itemID"
    ),
    "item_fields": SourceTable("itemData", {"item_id": "itemID", "field_id": "fieldID", "value": "value"}, "itemID"),
    "creators": SourceTable(
        "creators", {"creator_id": "creatorID", "first_name": "firstName", "last_name": "lastName"}, "creatorID"
    ),
    "item_creators": SourceTable(
        "itemCreators",
        {"item_id": "itemID", "creator_id": "creatorID", "creator_type_id": "creatorTypeID", "order_index": "orderIndex"},
        "itemID",
    ),
    "item_attachments": SourceTable(
        "itemAttachments",
        {"item_id": "itemID", "source_item_id": "sourceItemID", "mime_type": "mimeType", "storage_hash": "storageHash"},
        "itemID",
    ),
    "delete_log": SourceTable(
        "deleteLog", {"item_id": "itemID", "deleted_at": "deletedAt", "logged_at": "loggedAt"}, "itemID"
    ),
}


@dataclass(frozen=True)
class ShardRead:
    """One JDBC relation: a shard's table as a sub-query, read in ``len(predicates)`` slices."""

    shard_id: int
    url: str
    subquery: str
    predicates: tuple[str, ...]


def source_subquery(source: SourceTable, alias: str = "t") -> str:
    """SELECT of the database columns under the library's names, usable as a JDBC table."""
    cols = ", ".join(f"{db} AS {name}" for name, db in source.columns.items())
    return f"(SELECT {cols} FROM {source.table}) {alias}"


def slice_predicates(column: str, bounds: Sequence[int] = ()) -> tuple[str, ...]:
    """Disjoint WHERE clauses that together cover every row, NULL ids included.

    Rows are split at the ids in ``bounds``, so a database answers each slice with a range scan of its
    index instead of a scan of the whole table.
    """
    if not bounds:
        return ("1 = 1",)
    cuts = sorted(set(bounds))
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return (f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}")


def plan_shard_reads(
    shards: list[tuple[int, int, str]],
    name: str,
    jdbc_url: Callable[[int, str], str],
    bounds: Sequence[int] = (),
    sources: dict[str, SourceTable] = SOURCE_TABLES,
) -> list[ShardRead]:
    """The JDBC relations that read table ``name`` from each (shard_id, shard_host_id, db_name)."""
    source = sources[name]
    split = _split_name(source)
    return [
        ShardRead(shard_id, jdbc_url(host_id, db), source_subquery(source), slice_predicates(split, bounds))
        for shard_id, host_id, db in shards
    ]


def _split_name(source: SourceTable) -> str:
    """Library name of the split column, so slices filter on the sub-query's output column."""
    for name, db in source.columns.items():
        if db == source.split_column:
            return name
    return source.split_column


def live_shard_rows(catalog: DataFrame, state: str = LIVE_STATE) -> list[tuple[int, int, str]]:
    """(shard_id, shard_host_id, db_name) of every live shard, one row per shard."""
    rows = (
        catalog.filter(F.col("state") == F.lit(state))
        .select("shard_id", "shard_host_id", "db_name")
        .dropDuplicates(["shard_id"])
        .collect()
    )
    return sorted((r.shard_id, r.shard_host_id, r.db_name) for r in rows)


def read_shard_table(
    spark: SparkSession, reads: list[ShardRead], name: str, properties: dict[str, str]
) -> DataFrame:
    """Union of the planned relations of one table, cast to its declared schema."""
    declared = SCHEMAS[name]
    frames = [
        spark.read.jdbc(r.url, r.subquery, predicates=list(r.predicates), properties=properties).select(
            *[
                (F.lit(r.shard_id) if f.name == "shard_id" else F.col(f.name)).cast(f.dataType).alias(f.name)
                for f in declared.fields
            ]
        )
        for r in reads
    ]
    if not frames:
        return spark.createDataFrame([], declared)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_live_shard_databases(
    spark: SparkSession,
    catalog: DataFrame,
    jdbc_url: Callable[[int, str], str],
    properties: dict[str, str],
    bounds: Sequence[int] = (),
    sources: dict[str, SourceTable] = SOURCE_TABLES,
) -> dict[str, DataFrame]:
    """Every per-shard source table read from the live shard databases, tagged with shard_id.

    ``jdbc_url(shard_host_id, db_name)`` gives the connection URL of a shard; ``properties`` holds
    the JDBC driver class and credentials. Tables are read in slices, split at the ids in ``bounds``.
    ``sources`` names the tables and columns where a database has others. Nothing is read until an
    action runs.
    """
    shards = live_shard_rows(catalog)
    return {
        name: read_shard_table(spark, plan_shard_reads(shards, name, jdbc_url, bounds, sources), name, properties)
        for name in sources
    }
