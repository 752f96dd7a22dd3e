"""Small shared building blocks: live-shard filtering, guarded broadcasts, distinct items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow import KEY

LIVE_STATE = "up"
# Item types that never become documents: notes (1) and attachments (14).
EXCLUDED_TYPES = (1, 14)


def epoch():
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal: the mark of a shard never delivered."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

# Largest row count a side may have to be broadcast on purpose. Dimension tables of this library
# (the shard catalog, checkpoint marks) stay far below it; anything bigger takes a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def guarded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unchanged and Spark plans a shuffle join (or broadcasts at run time if AQE finds it small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def live_shards(catalog: DataFrame, state: str = LIVE_STATE) -> DataFrame:
    """Shard IDs whose catalog state is exactly ``state`` (binary comparison)."""
    return catalog.filter(F.col("state") == F.lit(state)).select("shard_id").distinct()


def on_live_shards(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows of live shards only."""
    return df.join(guarded_broadcast(live_shards(catalog)), "shard_id", "left_semi")


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per (shard_id, item_id): repeated item rows are identical copies."""
    return items.dropDuplicates(KEY)


def is_record_type(type_col: str = "item_type_id", excluded=EXCLUDED_TYPES):
    """True for a non-NULL item type outside the excluded types."""
    c = F.col(type_col)
    return c.isNotNull() & ~c.isin(*excluded)


def restrict_to(df: DataFrame, keys: DataFrame | None, on=KEY) -> DataFrame:
    """Semi-join ``df`` to a key set when one is given."""
    if keys is None:
        return df
    if isinstance(on, dict):
        keys = keys.select(*[F.col(k).alias(v) for k, v in on.items()])
        on = list(on.values())
    return df.join(keys, on, "left_semi")
