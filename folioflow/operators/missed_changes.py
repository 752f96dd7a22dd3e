"""Documents that changed although no modification time did.

Runs find changed records by their times. An edit to a field, a creator's name or a link that leaves
the item's time alone is never noticed. So a run keeps a tree of digests of all documents: one digest
per document, one per bucket of a shard's documents, one per shard. The next run compares from the top
down. Shards with equal digests are done, buckets with equal digests too; only the documents of the
others are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.feed import PAYLOAD_COLUMNS
from folioflow.sources.versioned import VersionedTable

BUCKETS = 1024  # per shard
_LEAVES = "item_id long, digest binary, bucket int, shard_id int"


def document_digests(docs: DataFrame) -> DataFrame:
    """Digest and bucket of each document (shard_id, item_id). Absent fields are left out of the text that
    is digested, so an empty field and a missing one differ."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*PAYLOAD_COLUMNS))))
    return docs.select("item_id", digest.alias("digest"), F.pmod(F.xxhash64("item_id"), F.lit(BUCKETS)).cast("int").alias("bucket"), "shard_id")


def _together(leaves: DataFrame, *level: str) -> DataFrame:
    """One digest for all documents of each group; their order does not matter."""
    return leaves.groupBy(*level).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("item_id", "digest")).alias("x"), F.bit_xor(F.xxhash64("digest", "item_id")).alias("y")
    )


def _differing(a: DataFrame, b: DataFrame, *level: str) -> DataFrame:
    """Groups whose digests differ, or that only one side has."""
    value = F.struct("n", "x", "y")
    both = a.select(*level, value.alias("a")).join(b.select(*level, value.alias("b")), list(level), "full_outer")
    return both.filter(~F.col("a").eqNullSafe(F.col("b"))).select(*level)


class DigestTree:
    """A stored tree of digests: ``documents`` (partitioned by shard) and ``buckets``, one version a run."""

    def __init__(self, spark: SparkSession, path: str):
        self.documents = VersionedTable(spark, f"{path}/documents")
        self.buckets = VersionedTable(spark, f"{path}/buckets")

    def store(self, docs: DataFrame) -> int:
        """Store the digests of all documents as a new version and return its number."""
        version = self.documents.write(document_digests(docs), by_shard=True)
        leaves = self.documents.read(_LEAVES)
        return self.buckets.write(_together(leaves, "shard_id", "bucket").coalesce(8), version=version)

    def _version(self, version: int) -> tuple[DataFrame, DataFrame]:
        spark = self.documents.spark
        return (
            spark.read.schema(_LEAVES).parquet(self.documents.complete_versions()[version]),
            spark.read.parquet(self.buckets.complete_versions()[version]),
        )

    def changes(self, old: int, new: int) -> DataFrame:
        """Documents that differ between two versions: shard_id, item_id and change, which is 'changed',
        'added' (not there in the old one) or 'removed'."""
        (old_leaves, old_buckets), (new_leaves, new_buckets) = self._version(old), self._version(new)
        top = [
            b.groupBy("shard_id").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")) for b in (old_buckets, new_buckets)
        ]
        shards = _differing(*top, "shard_id")
        within = [b.join(F.broadcast(shards), "shard_id", "left_semi") for b in (old_buckets, new_buckets)]  # one row per shard
        buckets = _differing(*within, "shard_id", "bucket")
        # Joining on the shard skips the files of all others.
        before, now = (
            leaves.join(buckets, ["shard_id", "bucket"], "left_semi").select(*KEY, F.col("digest").alias(name))
            for leaves, name in ((old_leaves, "before"), (new_leaves, "now"))
        )
        change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
        both = before.join(now, KEY, "full_outer")
        return both.filter(~F.col("before").eqNullSafe(F.col("now"))).select(*KEY, change.alias("change"))
