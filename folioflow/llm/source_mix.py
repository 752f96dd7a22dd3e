"""Mixing sources to target weights with histograms over hash buckets.

A source whose target is r times its size gives floor(r) copies of every document, and the rest of
its budget goes to documents with the smallest hashes. The threshold is found without sorting:

1. words are summed by source, size class (powers of two) and hash bucket; running totals show in
   which bucket each class uses up its share of the budget;
2. only the documents in those boundary buckets are summed again, by finer buckets.

Both steps go from the largest documents to the smallest, and what one class leaves over or overdraws
passes to the next, so the total ends within about one document of usual size of the target.

Hashes depend on doc_id and text alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.words import count_words
from folioflow.session import materialise

_BUCKET_BITS = 10


def weighted_targets(sizes: dict, weights: Sequence[float], share: float, most: float = 2.0) -> dict:
    """Words to take from each source: ``share`` times all words, divided by weight.

    Sources take ``weights`` in turn, in code point order with null last. A target stops at ``most``
    times its source's size, and what is over is divided again until no target is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_ = share * sum(sizes.values()), [s for s in names if sizes[s]]
    targets = dict.fromkeys(names, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def _with_keys(docs: DataFrame) -> DataFrame:
    """Each document as one struct, ``_doc``, so that no column of its own can clash, with its source,
    words, size class and two independent bucket numbers."""
    h = F.xxhash64("doc_id", "text")
    sized = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_doc"), "source", count_words("text").alias("_size"), h.alias("_hash"))
    return sized.select(
        "_doc", "source", "_size",
        F.when(F.col("_size") > 0, F.floor(F.log2("_size"))).otherwise(0).cast("int").alias("_class"),
        F.shiftrightunsigned("_hash", 64 - _BUCKET_BITS).cast("int").alias("_bucket"),
        F.shiftrightunsigned("_hash", 64 - 3 * _BUCKET_BITS).bitwiseAND((1 << 2 * _BUCKET_BITS) - 1).cast("int").alias("_fine"),
    )


def mix_thresholds(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source and size class: copies of every document (_base), and the bucket (_b1) and fine
    bucket (_b2) below which a document is taken once more."""
    histogram = (
        keyed.filter("_size > 0").groupBy("source", "_class", "_bucket")
        .agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("docs"))
    )
    coarse = histogram.join(targets, histogram["source"].eqNullSafe(targets["_source"])).select(*histogram.columns, "_rest")

    def boundary_buckets(rows: pd.DataFrame) -> pd.DataFrame:
        """One source's histogram: at most a thousand buckets for each power of two."""
        out, carry = [], 0.0
        for size_class, part in sorted(rows.groupby("_class"), reverse=True, key=lambda g: g[0]):
            part = part.sort_values("_bucket")
            upto = np.r_[0, part["words"].cumsum()]
            wanted = part["_rest"].iloc[0] * upto[-1] + carry
            budget = min(max(wanted, 0.0), float(upto[-1]))
            at = min(int(np.searchsorted(upto, budget, side="right")) - 1, len(part) - 1)
            room, words = budget - upto[at], float(part["words"].iloc[at])
            if part["docs"].iloc[at] == 1:  # taken whole or not at all
                room = words if 2 * room > words else 0.0
            carry = wanted - upto[at] - room
            out.append((rows["source"].iloc[0], size_class, part["_bucket"].iloc[at], room))
        return pd.DataFrame(out, columns=["source", "_class", "_b1", "room"])

    boundary = coarse.groupBy("source").applyInPandas(boundary_buckets, "source string, _class int, _b1 int, room double")
    b = boundary.select(F.col("source").alias("_s"), F.col("_class").alias("_c"), "_b1", "room")
    inside = keyed.filter("_size > 0").join(
        b, keyed["source"].eqNullSafe(b["_s"]) & (keyed["_class"] == b["_c"]) & (keyed["_bucket"] == b["_b1"])
    )
    fine = inside.groupBy("source", "_class", "_b1", "room", "_fine").agg(F.sum("_size").alias("words"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        out, carry = [], 0.0
        for size_class, part in sorted(rows.groupby("_class"), reverse=True, key=lambda g: g[0]):
            part = part.sort_values("_fine")
            upto = np.r_[0, part["words"].cumsum()]
            room = part["room"].iloc[0] + carry
            taken = int(np.abs(upto - room).argmin())
            carry = room - upto[taken]
            fine_cut = part["_fine"].iloc[taken] if taken < len(part) else 1 << 2 * _BUCKET_BITS
            out.append((rows["source"].iloc[0], size_class, part["_b1"].iloc[0], fine_cut))
        return pd.DataFrame(out, columns=["source", "_class", "_b1", "_b2"])

    return fine.groupBy("source").applyInPandas(cut, "source string, _class int, _b1 int, _b2 int")


_ADDED = ["size", "source_size", "target", "times", "taken"]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` (doc_id, source, text and any other columns) with how often to take each document.

    Adds size (words), source_size, target (words wanted from the source), times (copies to take)
    and taken (words taken, copies counted); columns of these names in ``docs`` are replaced. No
    document is taken more than ``most`` times. Documents without words are taken with their source's
    whole copies. Rows equal in doc_id and text are taken or left together.

    One row per source passes through the driver, as the weights do.
    """
    own = [F.col("_doc").getField(c).alias(c) for c in docs.columns if c not in _ADDED]
    return _mixed(docs, weights, share, most).select(*own, *_ADDED)


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    keyed = _with_keys(docs)
    # The histograms need no texts; they are written once and read for each of the sums.
    slim = materialise(keyed.select(F.col("source").cast("string").alias("source"), "_size", "_class", "_bucket", "_fine"), "mix-sizes")
    sizes = {r.source: r.words for r in slim.groupBy("source").agg(F.sum("_size").alias("words")).collect()}
    wanted = weighted_targets(sizes, weights, share, most)
    spark = docs.sparkSession
    rows = []
    for source, words in sizes.items():
        ratio = min(wanted[source] / words, most) if words else 0.0
        rows.append((source, words, float(wanted[source]), int(ratio), ratio - int(ratio)))
    targets = spark.createDataFrame(rows, "_source string, source_size long, target double, _base int, _rest double")
    cuts = mix_thresholds(slim, targets)
    cuts = materialise(cuts, "mix-thresholds").select(F.col("source").alias("_cs"), F.col("_class").alias("_cc"), "_b1", "_b2")
    joined = keyed.join(targets, keyed["source"].eqNullSafe(targets["_source"]))
    joined = joined.join(cuts, joined["source"].eqNullSafe(cuts["_cs"]) & (joined["_class"] == cuts["_cc"]), "left")
    more = (F.col("_bucket") < F.col("_b1")) | ((F.col("_bucket") == F.col("_b1")) & (F.col("_fine") < F.col("_b2")))
    times = F.col("_base") + F.when((F.col("_size") > 0) & more, 1).otherwise(0)
    return joined.select(
        "_doc", F.col("_size").alias("size"), "source_size", "target", times.alias("times"), (times * F.col("_size")).alias("taken")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: each of ``docs`` as many times as ``mix_sources`` says, with all its own columns."""
    rows = _mixed(docs, weights, share, most).filter("times > 0")
    return rows.select("_doc", F.explode(F.sequence(F.lit(1), "times"))).select("_doc.*")
