"""Explicit schemas and readers for the sharded library tables.

Every source table carries ``shard_id``: each shard is a separate source database and item and
creator IDs repeat across shards, so every join, group and window in the library keys on
``shard_id`` plus the ID. Tables are read with declared schemas, never inferred ones. Spark fills a
column that a file lacks with NULL, so dumps from elsewhere should be staged first
(``folioflow.sources.staging``), which rejects files with other columns or types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shard_catalog": _schema(
        ("shard_id", _INT), ("shard_host_id", _INT), ("db_name", _STR), ("state", _STR)
    ),
    "checkpoints": _schema(("shard_id", _INT), ("high_water", _TS)),
    "library_items": _schema(
        ("shard_id", _INT), ("item_id", _LONG), ("item_type_id", _INT), ("modified_at", _TS)
    ),
    "item_fields": _schema(
        ("shard_id", _INT), ("item_id", _LONG), ("field_id", _INT), ("value", _STR)
    ),
    "creators": _schema(
        ("shard_id", _INT), ("creator_id", _LONG), ("first_name", _STR), ("last_name", _STR)
    ),
    "item_creators": _schema(
        ("shard_id", _INT),
        ("item_id", _LONG),
        ("creator_id", _LONG),
        ("creator_type_id", _INT),
        ("order_index", _INT),
    ),
    "item_attachments": _schema(
        ("shard_id", _INT),
        ("item_id", _LONG),
        ("source_item_id", _LONG),
        ("mime_type", _STR),
        ("storage_hash", _STR),
    ),
    "delete_log": _schema(
        ("shard_id", _INT), ("item_id", _LONG), ("deleted_at", _TS), ("logged_at", _TS)
    ),
    "index_receipts": _schema(
        ("run_id", _LONG),
        ("shard_id", _INT),
        ("batch_no", _INT),
        ("n_docs", _INT),
        ("status_code", _INT),
        ("error", _STR),
        ("sent_at", _TS),
        ("elapsed_ms", _INT),
    ),
}

# Key columns of each source table; a NULL in one of them makes a row unusable.
KEY_COLUMNS: dict[str, list[str]] = {
    "shard_catalog": ["shard_id"],
    "checkpoints": ["shard_id"],
    "library_items": ["shard_id", "item_id"],
    "item_fields": ["shard_id", "item_id", "field_id"],
    "creators": ["shard_id", "creator_id"],
    "item_creators": ["shard_id", "item_id", "creator_id"],
    "item_attachments": ["shard_id", "item_id"],
    "delete_log": ["shard_id", "item_id"],
    "index_receipts": ["run_id", "shard_id", "batch_no"],
}


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path or table_path(root, name))


@dataclass(frozen=True)
class Library:
    """The source tables of all shards, as DataFrames."""

    catalog: DataFrame
    checkpoints: DataFrame
    items: DataFrame
    fields: DataFrame
    creators: DataFrame
    links: DataFrame
    attachments: DataFrame
    deletions: DataFrame
    receipts: DataFrame

    def with_checkpoints(self, checkpoints: DataFrame) -> "Library":
        return Library(**{**self.__dict__, "checkpoints": checkpoints})

    def on_live_shards(self) -> "Library":
        """The same library with item, attribute, author and attachment rows of live shards only, so
        that later joins and aggregations never move the others."""
        from folioflow.operators.common import guarded_broadcast, live_shards

        live = guarded_broadcast(live_shards(self.catalog))
        tables = ("items", "fields", "creators", "links", "attachments")
        return Library(**self.__dict__ | {t: getattr(self, t).join(live, "shard_id", "left_semi") for t in tables})


def load_library(spark: SparkSession, root: str) -> Library:
    """Bind every source table under ``root``; nothing is read until an action runs."""

    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return Library(
        catalog=t("shard_catalog"),
        checkpoints=t("checkpoints"),
        items=t("library_items"),
        fields=t("item_fields"),
        creators=t("creators"),
        links=t("item_creators"),
        attachments=t("item_attachments"),
        deletions=t("delete_log"),
        receipts=t("index_receipts"),
    )
