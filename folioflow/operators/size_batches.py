"""Request bodies limited in bytes as well as in documents.

A batch takes documents, in order, for as long as it stays within both limits, so where one batch
ends decides where the next begins. Going through a shard one document after another would put a hot
shard into one task. Instead each shard is cut into blocks. For every place at which a batch can enter
a block, the block works out where the first batch beyond it begins (by pointer doubling: who follows
two, four, eight batches later). Chaining these few numbers from block to block gives each block's
true entry, and all blocks then cut their batches at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.delivery import BATCH_SIZE, json_bodies
from folioflow.operators.feed import PAYLOAD_COLUMNS
from folioflow.operators.ranking import positions_within
from folioflow.session import materialise

MAX_BYTES = 102_400
_BLOCK = 20_000  # documents


def next_starts(sizes: np.ndarray, max_bytes: int, max_docs: int) -> np.ndarray:
    """For a batch starting at each document, where the next one starts. ``sizes`` are bytes."""
    ends = np.r_[0, np.cumsum(sizes + 1)]  # each document comes with a bracket or comma before it
    at = np.arange(len(sizes))
    fits = np.searchsorted(ends, ends[:-1] + max_bytes - 1, side="right") - 1
    return np.maximum(np.minimum(np.minimum(fits, at + max_docs), len(sizes)), at + 1)


def follow(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """From each document before ``end``, the first start at or beyond it, and how many batches lie between."""
    to, steps = np.arange(len(starts) + 1), np.zeros(len(starts) + 1, np.int64)
    to[:end], steps[:end] = starts[:end], 1
    while (to[:end] < end).any():
        steps = steps + steps[to]
        to = to[to]
    return to[:end], steps[:end]


def _entries(max_bytes: int, max_docs: int):
    """For each place where a batch can enter a block: its place in the next block and the batches begun."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        own = len(table) - int(np.sum(table["ahead"].to_numpy()))
        to, steps = follow(next_starts(table["n_bytes"].to_numpy(), max_bytes, max_docs), own)
        n = min(own, max_docs)
        return pa.table({
            "shard_id": table["shard_id"][:1], "block": table["block"][:1],
            "leaves": pa.array([(to[:n] - own).tolist()], pa.list_(pa.int32())), "begun": pa.array([steps[:n].tolist()], pa.list_(pa.int32())),
        })

    return work


def _chain(table: pa.Table) -> pa.Table:
    """Where a shard's batches enter each of its blocks, and the number of the first one to start there."""
    table = table.sort_by("block")
    entry, first, entries, firsts = 0, 0, [], []
    for leaves, begun in zip(table["leaves"], table["begun"]):
        entries.append(entry)
        firsts.append(first)
        if entry < len(leaves):
            entry, first = leaves[entry].as_py(), first + begun[entry].as_py()
    return pa.table({
        "shard_id": table["shard_id"], "block": table["block"], "entry": pa.array(entries, pa.int32()), "first": pa.array(firsts, pa.int32())
    })


def _cut(max_bytes: int, max_docs: int):
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        starts = next_starts(table["n_bytes"].to_numpy(), max_bytes, max_docs)
        own = len(table) - int(np.sum(table["ahead"].to_numpy()))
        begins = np.zeros(len(table), np.int32)
        at = table["entry"][0].as_py()
        while at < own:
            begins[at] = 1
            at = starts[at]
        batch = table["first"][0].as_py() - 1 + np.cumsum(begins)
        return table.select(KEY).append_column("batch_no", pa.array(batch, pa.int32())).slice(0, own)

    return work


def batches_within_size(docs: DataFrame, max_bytes: int = MAX_BYTES, max_docs: int = BATCH_SIZE, block: int = _BLOCK) -> DataFrame:
    """Pack each shard's documents, ordered by item_id, into JSON arrays of at most ``max_docs`` documents
    and ``max_bytes`` bytes. A document too large even alone gets a batch of its own.

    Returns shard_id, batch_no (from 0 per shard), n_docs, n_bytes, first_item_id, last_item_id and body.
    """
    if block < max_docs:
        raise ValueError("a block must hold at least one full batch")
    sized = docs.select(*KEY, F.octet_length(F.to_json(F.struct(*PAYLOAD_COLUMNS))).cast("long").alias("n_bytes"))
    placed = positions_within(sized, "shard_id", "item_id")
    own = F.floor(F.col("position") / block).cast("int")
    # The first documents of a block also go to the one before it, whose last batch may reach them.
    both = F.when((F.col("position") % block < max_docs) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    blocks = placed.select(*KEY, "position", "n_bytes", own.alias("own"), F.explode(both).alias("block")).select(
        *KEY, "position", "n_bytes", "block", (F.col("own") != F.col("block")).cast("int").alias("ahead")
    )
    blocks = materialise(blocks, "sized-documents")
    entries = blocks.groupBy("shard_id", "block").applyInArrow(
        _entries(max_bytes, max_docs), "shard_id int, block int, leaves array<int>, begun array<int>"
    )
    chained = entries.groupBy("shard_id").applyInArrow(_chain, "shard_id int, block int, entry int, first int")
    numbers = blocks.join(chained, ["shard_id", "block"]).groupBy("shard_id", "block").applyInArrow(
        _cut(max_bytes, max_docs), "shard_id int, item_id long, batch_no int"
    )
    return json_bodies(docs, numbers).select(
        "shard_id", "batch_no", "n_docs", F.octet_length("body").cast("long").alias("n_bytes"), "first_item_id", "last_item_id", "body"
    )
