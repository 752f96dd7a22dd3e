"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of short MinHash bands are
computed per set; the table keys are all pairs of a band from the left collection with one from the
right. So t + t bands give t * t tables, and the hashing work grows with the square root of the
number of tables. Sets that share a key are candidates, and only the full sets decide on a link.

Large groups of copies stay affordable:

* documents with equal sets are one node from the start;
* in each table a node first meets only one centre, so a group costs as many checks as it has
  members, not pairs;
* sets that share a key and are still in different components after that meet each other only if
  they share one of their rarest shingles early enough to reach the similarity at all.

No possible link is dropped: pairs are left out only where they are connected already or provably
too different.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow.llm.words import in_slices
from folioflow.operators.graph import connected_components
from folioflow.session import materialise

BANDS = 10  # in each collection; with two hashes a band, a pair at 0.8 escapes once in 10,000 times
_HASHES = 2
_CROWD = 50  # holders of a shingle from which on sizes decide who meets
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
_XOR = _RANDOM.integers(0, 1 << 63, 2 * BANDS * _HASHES, dtype=np.uint64)
_TIMES = _RANDOM.integers(0, 1 << 63, 2 * BANDS * _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _B
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as 64-bit hashes in a row, and how many each text has.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer than
    ``width`` words has its whole sequence as its only shingle, one without words has none.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    flat = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    edges = np.flatnonzero(np.diff(np.r_[True, _WHITE[flat]].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash is a polynomial in its bytes' random codes.
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _A, np.uint64))
    place = np.arange(len(flat)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(flat)]))
    codes = np.where(_WHITE[flat], np.uint64(0), _BYTE[flat] * powers[np.where(_WHITE[flat], 0, place)])
    words = _mix(np.add.reduceat(codes, starts))
    last = np.searchsorted(starts, text_ends)  # words up to the end of each text
    first = np.r_[0, last[:-1]]
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = _mix(rolled * _A + words[k : k + len(rolled)] + np.uint64(k + 1))
    sets = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for k in range(b - a):
                whole = _mix(whole * _A + words[a + k] + np.uint64(k + 1))
            sets.append(whole)
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def _signature(texts: Iterable[str | None], width: int) -> dict[str, np.ndarray]:
    """Set size, a 128-bit fingerprint of the set and both collections of bands, for each text."""
    out: dict[str, list[np.ndarray]] = {"n": [], "a": [], "b": [], "left": [], "right": []}
    for some in in_slices(texts):
        flat, sizes = shingle_sets(some, width)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        sums, bands = np.zeros((2, len(sizes)), np.uint64), np.zeros((2 * BANDS, len(sizes)), np.uint64)
        if len(full):
            sums[0, full] = np.add.reduceat(_mix(flat ^ _A), starts)
            sums[1, full] = np.add.reduceat(_mix(flat ^ _B), starts)
            for i, (x, m) in enumerate(zip(_XOR, _TIMES)):
                least = np.minimum.reduceat((flat ^ x) * m, starts)
                bands[i // _HASHES, full] = _mix(bands[i // _HASHES, full] * _A + least)
        values = (sizes, *sums.view(np.int64), bands[:BANDS].T.ravel().view(np.int64), bands[BANDS:].T.ravel().view(np.int64))
        for name, value in zip(out, values):
            out[name].append(value)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}


def _functions(width: int):
    """Column functions: a text's signature, and its distinct shingles."""

    @F.arrow_udf("n long, a long, b long, left array<long>, right array<long>")
    def signature(text: pa.Array) -> pa.Array:
        s = _signature((t.as_py() for t in text), width)
        ends = pa.array(np.arange(len(text) + 1, dtype=np.int32) * BANDS)
        return pa.StructArray.from_arrays(
            [*(pa.array(s[k]) for k in "nab"), *(pa.ListArray.from_arrays(ends, pa.array(s[k])) for k in ("left", "right"))],
            names=list(s),
        )

    @F.arrow_udf("array<long>")
    def shingles(text: pa.Array) -> pa.Array:
        parts = [shingle_sets(some, width) for some in in_slices(t.as_py() for t in text)]
        sizes = np.concatenate([np.zeros(1, np.int64), *(n for _, n in parts)])
        flat = np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(flat.view(np.int64)))

    return signature, shingles


def _reaches(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether ``common`` shared shingles of sets of n and m are at least ``percent`` of their union."""
    return 100 * common >= percent * (n + m - common)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (x, y) whose full sets are similar enough."""
    x = sets.select(F.col("node").alias("x"), F.col("shingles").alias("xs"))
    y = sets.select(F.col("node").alias("y"), F.col("shingles").alias("ys"))
    common = F.size(F.array_intersect("xs", "ys"))
    return pairs.join(x, "x").join(y, "y").filter(_reaches(common, F.size("xs"), F.size("ys"), percent)).select("x", "y")


def _pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of different components whose sets may reach the similarity.

    ``sets`` has node, component and shingles. With shingles ordered from rare to common, two sets
    that are similar enough share one among the first of each, and what lies behind the first shared
    one must suffice for the rest.
    """
    sets = sets.select("node", "component", F.size("shingles").alias("n"), "shingles")
    each = sets.select("node", "component", "n", F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    early = (100 - percent) * F.col("n") / 100 + 1
    ranked = (
        each.join(holders, "shingle").groupBy("node", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
        # Shingles that no other set holds come first in order and match nothing.
        .withColumn("alone", F.col("n") - F.size("common"))
        .filter(F.col("alone") < early)
        .select("node", "component", "n", "alone", F.posexplode(F.slice("common", F.lit(1), F.ceil(early - F.col("alone")).cast("int"))).alias("at", "s"))
        .select("node", "component", "n", F.col("s.shingle").alias("shingle"), (F.col("n") - F.col("alone") - F.col("at")).alias("left"))
    )
    ranked = materialise(ranked, "rare-shingles")
    # All but the holders in a shingle's largest component meet every other holder.
    main = (
        ranked.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members"))
        .groupBy("shingle").agg(
            F.max_by("component", F.struct("members", "component")).alias("main"), F.count(F.lit(1)).alias("components"), F.sum("members").alias("holders")
        )
        .filter("components > 1").drop("components")
    )
    # Many texts from one template share its shingles. Each of them meets only sets of sizes that what
    # is left of it can match.
    n, left = F.col("n"), F.col("left")
    least, most = F.ceil(percent * n / 100), F.floor(F.least((100 + percent) * left / percent - n, 100 * n / percent))
    sizes = F.when(most >= least, F.sequence(_size_class(least), _size_class(most))).otherwise(F.array().cast("array<int>"))
    crowded = F.col("holders") > _CROWD
    mixed = materialise(ranked.join(main, "shingle").select(
        *ranked.columns, "main", F.when(crowded, _size_class(n)).otherwise(-1).alias("own"), F.when(crowded, sizes).otherwise(F.array(F.lit(-1))).alias("sizes")
    ), "shared-shingles")
    o = mixed.filter("component != main").withColumn("other", F.explode("sizes")).alias("o")
    p = mixed.withColumn("other", F.explode("sizes")).alias("p")
    meets = (F.col("o.shingle") == F.col("p.shingle")) & (F.col("o.own") == F.col("p.other")) & (F.col("o.other") == F.col("p.own"))
    met_once = (F.col("p.component") == F.col("p.main")) | (F.col("o.component") > F.col("p.component"))
    return (
        o.join(p, meets)
        .filter((F.col("o.component") != F.col("p.component")) & met_once)
        .filter(_reaches(F.least("o.left", "p.left"), F.col("o.n"), F.col("p.n"), percent))
        .select(F.least("o.node", "p.node").alias("x"), F.greatest("o.node", "p.node").alias("y")).distinct()
    )


def _size_class(n: Column) -> Column:
    """Set sizes up to 50 as they are, larger ones in steps of two percent."""
    return F.when(n <= 50, n).otherwise(50 + F.ceil(F.log(n / 50.0) / F.log(F.lit(1.02)))).cast("int")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    group = links.select(F.col("x").alias("node"), F.col("y").alias("group"))
    return connected_components(nodes, group.union(links.select("y", "y")))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets, directly or through others.

    ``docs`` has doc_id and text. Two documents are linked when their sets of ``width``-word shingles
    share at least ``percent`` of their union. Returns doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether the document is that one). Texts without words, null ones
    included, are linked with nothing. Rows of one doc_id count as one document; rows without doc_id
    have no component_id and are kept.
    """
    signature, shingles = _functions(width)
    signed = materialise(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), signature("text").alias("s")).select("doc_id", "s.*"), "signatures"
    )
    same = ["n", "a", "b"]
    sets = materialise(
        signed.filter("n > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.any_value("left").alias("left"), F.any_value("right").alias("right")),
        "shingle-sets",
    )
    keys = (
        sets.select("node", "n", F.posexplode("left").alias("i", "l"), "right")
        .select("node", "n", "i", "l", F.posexplode("right").alias("j", "r"))
        .select(F.xxhash64("i", "l", "j", "r").alias("key"), "node", "n")
    )
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    met = materialise(keys.join(shared, "key"), "shared-keys")

    candidates = met.select(F.col("node").alias("doc_id")).distinct()
    full = materialise(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(candidates, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), shingles("text").alias("shingles")),
        "candidate-sets",
    )
    # The centre of a table's group is the member that meets the most others over all tables.
    company = met.groupBy("node").agg(F.sum("members").alias("company"))
    centre = met.join(company, "node").groupBy("key").agg(F.max_by(F.struct("node", "n"), F.struct("company", "node")).alias("c"))
    first = materialise(
        met.join(centre, "key").filter((F.col("node") != F.col("c.node")) & _reaches(F.least("n", "c.n"), F.col("n"), F.col("c.n"), percent))
        .select(F.col("node").alias("x"), F.col("c.node").alias("y")).distinct(),
        "centre-pairs",
    )
    links = materialise(_confirm(first, full, percent), "centre-links")
    nodes = met.select("node").distinct()
    labelled = materialise(met.select("key", "node").join(_components(nodes, links), "node"), "labelled-keys")
    split = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    apart = labelled.join(split.filter("least < greatest"), "key", "left_semi").select("node", "component").distinct()
    rest = _pairs_by_rare_shingles(full.join(apart, "node"), percent)
    more = materialise(_confirm(rest, full, percent), "other-links")
    found = _components(nodes, links.union(more)).filter("node != component")
    return (
        signed.join(sets.select(*same, "node"), same, "left").join(found, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    dropped = near_duplicate_groups(docs, width, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
