"""Shared helpers: compare rows as multisets, build small tables."""

import collections
import datetime as dt
import decimal
import math

from pyspark.sql import SparkSession

from folioflow.sources.tables import SCHEMAS, Library


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def day(n: int, seconds: int = 0) -> dt.datetime:
    """Day number n as 2020-01-n (n >= 1), plus seconds."""
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n - 1, seconds=seconds)


def make_library(spark: SparkSession, **tables) -> Library:
    """A Library from small row lists; missing tables are empty."""
    names = {
        "catalog": "shard_catalog", "checkpoints": "checkpoints", "items": "library_items",
        "fields": "item_fields", "creators": "creators", "links": "item_creators",
        "attachments": "item_attachments", "deletions": "delete_log", "receipts": "index_receipts",
    }
    frames = {attr: spark.createDataFrame(tables.get(attr, []), SCHEMAS[name]) for attr, name in names.items()}
    return Library(**frames)
