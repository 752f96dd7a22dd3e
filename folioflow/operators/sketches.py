"""Approximate answers from mergeable sketches, and a reproducible document sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


# HyperLogLog sketch size: 2^16 registers, a relative standard error of about 0.4%.
HLL_LG_K = 16


def approx_distinct_titles(fingerprints: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct fingerprints per live shard and overall (shard_id NULL).

    Each shard's fingerprints go into one HyperLogLog sketch; the overall estimate merges the
    shard sketches, so the records are aggregated once and never re-read for the total.
    """
    fp = fingerprints.filter(F.col("fingerprint").isNotNull())
    per_shard = fp.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_agg("fingerprint", lg_k).alias("sketch"),
    )
    total = per_shard.agg(
        F.lit(None).cast("int").alias("shard_id"),
        F.sum("n_records").alias("n_records"),
        F.hll_union_agg("sketch").alias("sketch"),
    ).filter(F.col("n_records").isNotNull())
    both = per_shard.unionByName(total)
    est = F.hll_sketch_estimate("sketch")
    return both.select("shard_id", F.col("n_records").cast("long"), F.least(est, "n_records").cast("long").alias("approx_distinct"))


def approx_author_bytes_quantiles(authors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of author-string bytes (rank error about 1/accuracy)."""
    v = F.octet_length("authors_full").cast("long")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = authors.agg(
        F.percentile_approx(v, list(QUANTILES), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("authors_at_cap").cast("double")).alias("share_at_cap"),
    )
    return agg.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("approx_bytes"))).alias("z"), "n", "share_at_cap"
    ).select(
        F.col("z.q").cast("double").alias("q"),
        F.col("z.approx_bytes").cast("long").alias("approx_bytes"),
        "n",
        "share_at_cap",
    )


def approx_heavy_creators(
    links: DataFrame, report_share: float = 0.0075, max_tracked: int = 100_000
) -> DataFrame:
    """Creators holding a large share of all distinct links, from a frequent-items sketch.

    The sketch's count error is a small fraction of N (about 3.5 / max_tracked), so reporting
    estimates at or above ``report_share`` * N keeps every creator with at least 1% of the links
    and none below 0.5%. At most 1 / report_share creators can qualify, which bounds k.
    """
    k = int(1 / report_share) + 1
    ids = links.distinct().select(F.concat_ws(":", "shard_id", "creator_id").alias("creator"))
    agg = ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(creator, {k}, {max_tracked})").alias("top"),
    )
    top = agg.select("n", F.explode("top").alias("t"))
    return top.filter(F.col("t.count") >= F.col("n") * F.lit(report_share)).select(
        F.split("t.item", ":")[0].cast("int").alias("shard_id"),
        F.split("t.item", ":")[1].cast("long").alias("creator_id"),
        F.col("t.count").cast("long").alias("approx_links"),
    )


def sample_documents(docs: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each document independently with probability ``fraction``.

    The draw is a hash of (seed, shard_id, item_id), so the sample does not depend on partitioning
    or task retries, and each shard is sampled at the same rate.
    """
    bits = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), "shard_id", "item_id"), F.lit(bits)) / F.lit(float(bits))
    return docs.filter(u < F.lit(fraction))
