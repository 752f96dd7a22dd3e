"""Duplicate detection: title fingerprints, shared identifiers, near-duplicate titles, clusters."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.functions.fingerprint import folded, title_fingerprint, title_words
from folioflow.functions.text import doi_key, extract_doi, extract_isbn, extract_pmid, trim_whitespace
from folioflow.operators.assemble import assemble_records, stored_pdfs
from folioflow.operators.graph import connected_components
from folioflow.session import materialise

MIN_WORDS = 3  # titles of fewer words say too little to be nearly equal
_PART_WORDS = 24  # larger word sets are compared in parts
_ODD = 0x5851F42D4C957F2D


def records_without_authors(lib) -> DataFrame:
    return assemble_records(lib, with_authors=False)


def title_fingerprints(records: DataFrame) -> DataFrame:
    """Each record's title fingerprint and its length in code points."""
    fp = records.select(*KEY, "title").withColumn("fingerprint", title_fingerprint("title"))
    return fp.withColumn("n_chars", F.char_length("fingerprint"))


def duplicate_title_groups(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints shared by two or more records, with their members in key order.

    ``fingerprints`` has one row per record, so records are counted with ``count`` and shards are
    read off the member list. Only the raw titles need a distinct count, and with a single
    distinct aggregate Spark does not expand every row once per distinct column before the shuffle.
    """
    fp = fingerprints.filter(F.col("fingerprint").isNotNull())
    agg = fp.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("title").alias("n_titles"),
        F.array_sort(F.collect_list(F.struct("shard_id", "item_id"))).alias("m"),
    )
    return agg.filter(F.col("n_items") >= 2).select(
        "fingerprint",
        "n_items",
        F.size(F.array_distinct(F.transform("m", lambda x: x["shard_id"]))).cast("long").alias("n_shards"),
        "n_titles",
        F.transform("m", lambda x: F.concat_ws(":", x["shard_id"].cast("string"), x["item_id"].cast("string"))).alias("members"),
    )


def doi_collisions(records: DataFrame) -> DataFrame:
    """Case-insensitive DOIs carried by two or more records across live shards.

    ``records`` has one row per record, so records are counted with ``count``; the shard count is
    the only distinct aggregate.
    """
    keyed = records.select(*KEY, doi_key(extract_doi("doi")).alias("doi_key")).filter(F.col("doi_key").isNotNull())
    agg = keyed.groupBy("doi_key").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("shard_id").alias("n_shards"),
        F.min(F.struct("shard_id", "item_id")).alias("first"),
    )
    return agg.filter(F.col("n_items") >= 2).select(
        "doi_key", "n_items", "n_shards",
        F.col("first.shard_id").alias("first_shard_id"), F.col("first.item_id").alias("first_item_id"),
    )


def _digit(c, i):
    return F.substring(c, i, 1)


def isbn_checksum_audit(isbns: DataFrame) -> DataFrame:
    """Check digits of extracted ISBNs, and the 13-digit form of every valid one."""
    c = F.col("isbn_id")
    n = F.length(c)

    def val10(i):
        ch = _digit(c, i)
        return F.when(ch == "X", F.lit(10)).otherwise(ch.cast("int"))

    sum10 = sum(val10(i) * (11 - i) for i in range(1, 11))
    shape10 = c.rlike("^[0-9]{9}[0-9X]$")
    sum13 = sum(_digit(c, i).cast("int") * (1 if i % 2 else 3) for i in range(1, 14))
    valid10 = (n == 10) & shape10 & (F.pmod(sum10, F.lit(11)) == 0)
    valid13 = (n == 13) & c.rlike("^[0-9]{13}$") & (F.pmod(sum13, F.lit(10)) == 0)
    stem = F.concat(F.lit("978"), F.substring(c, 1, 9))
    stem_sum = sum(_digit(stem, i).cast("int") * (1 if i % 2 else 3) for i in range(1, 13))
    check13 = F.pmod(F.lit(10) - F.pmod(stem_sum, F.lit(10)), F.lit(10)).cast("string")
    valid = F.coalesce(valid10 | valid13, F.lit(False))
    return isbns.select(
        *KEY,
        "isbn_id",
        n.cast("int").alias("isbn_length"),
        valid.alias("valid"),
        F.when(valid10, F.concat(stem, check13)).when(valid13, c).alias("isbn13"),
    )


def pdf_hash_reuse(attachments: DataFrame) -> DataFrame:
    """Stored-PDF hashes found on two or more attachments, within or across shards."""
    pdfs = stored_pdfs(attachments).filter(F.col("storage_hash") != F.lit(""))
    parent = F.when(F.col("source_item_id").isNotNull(), F.struct("shard_id", "source_item_id"))
    agg = pdfs.groupBy("storage_hash").agg(
        F.count_distinct("shard_id", "item_id").alias("n_attachments"),
        F.count_distinct(parent).alias("n_parents"),
        F.count_distinct("shard_id").alias("n_shards"),
    )
    return agg.filter(F.col("n_attachments") >= 2)


def named_creators(creators: DataFrame) -> DataFrame:
    """Creator rows that have a name, with a key that ignores case, outer white space and Unicode form."""

    def part(c):
        return F.coalesce(folded(trim_whitespace(F.col(c))), F.lit(""))

    return creators.select(
        "shard_id", "creator_id", "first_name", "last_name",
        F.concat(part("first_name"), F.lit("\t"), part("last_name")).alias("name_key"),
    ).filter(F.col("name_key") != F.lit("\t"))


def creator_name_variants(creators: DataFrame) -> DataFrame:
    """Names stored under several creator IDs of one shard, compared after trim, NFKC and folding."""
    agg = named_creators(creators).groupBy("shard_id", "name_key").agg(
        F.count_distinct("creator_id").alias("n_ids"),
        F.min("creator_id").alias("min_creator_id"),
        F.count_distinct(F.struct("first_name", "last_name")).alias("n_spellings"),
    )
    return agg.filter(F.col("n_ids") >= 2)


@lru_cache(maxsize=1000)
def _choices(n: int, k: int) -> np.ndarray:
    """All choices of ``k`` of ``n`` places, in order, one a row."""
    return np.array([*combinations(range(n), k)], np.int64).reshape(-1, k)


def common_word_keys(words: np.ndarray, t_num: int, t_den: int, min_words: int) -> np.ndarray:
    """Keys of a word set such that any two sets with Jaccard >= t (``t_num`` / ``t_den``) have one in common.

    ``words`` are hashes, ordered alike in all sets (rarest first gives the fewest chance meetings); every set has
    at least ``min_words``. If two sets of n and m words have at least o in common, the first k of these are
    among the first n - o + k words of the one and the first m - o + k of the other. So each choice of k words from
    there becomes a key, k being up to three: single words are shared by ever more sets as the sets grow in number.

    A long set would have too many choices. Its words are dealt by hash into parts, and as t holds for all
    parts of two sets together, it holds in one of them.
    """

    def in_common(smaller: int) -> int:
        """Words of a key, if the smaller of two sets has that many: at least 2t / (1 + t) of them are shared."""
        return min(3, -(-2 * t_num * smaller // (t_num + t_den)))

    def doublings(n: int) -> int:
        return max(0, -(-n // _PART_WORDS) - 1).bit_length()

    n, keys = len(words), []
    # The number of parts follows from the larger set, which has at most n / t words.
    for split in range(doublings(n), doublings(n * t_den // t_num) + 1):
        dealt = words & ((1 << split) - 1)
        for part in np.unique(dealt).tolist():
            held = words[dealt == part]
            shared = -(-len(held) * t_num // t_den)
            for k in range(in_common(max(shared, 1 if split else min_words)), in_common(len(held)) + 1):
                key = np.full(1, hash((split, part, k)), np.int64)
                for word in held[_choices(min(len(held), len(held) - shared + k), k)].T:
                    key = key * _ODD + word
                keys.append(key)
    return np.concatenate(keys)


def near_duplicate_titles(fingerprints: DataFrame, threshold_num: int = 9, threshold_den: int = 10) -> DataFrame:
    """Record pairs whose title word sets have Jaccard similarity >= threshold (default 0.9).

    Records with the same word set are first collapsed to one distinct set, so a title repeated on
    many records costs one set in the similarity join, however hot it is. Between distinct sets the
    join is exact: only sets that share a key of up to three rare words (see ``common_word_keys``) and pass
    the length filter are compared, on all their words. Set pairs then expand to the record pairs of their
    members, and records sharing one set pair up with similarity 1.
    """
    t_num, t_den = threshold_num, threshold_den
    words = (
        fingerprints.select(*KEY, F.array_sort(F.array_distinct(title_words("title"))).alias("words"))
        .filter(F.size("words") >= MIN_WORDS)
    )
    # Words are runs of letters and digits, so a control character cannot occur inside one.
    set_id = F.unhex(F.substring(F.sha2(F.array_join("words", "\u0001"), 256), 1, 32))
    keyed = materialise(words.withColumn("set_id", set_id), "title-words")
    members = keyed.select("set_id", *KEY)
    # Different sets with Jaccard >= t have at least 1 / (1 - t) words together, and t of these in common.
    together = -(-t_den // (t_den - t_num))
    fewest = max(MIN_WORDS, -(-together * t_num // t_den))
    sets = keyed.filter(F.size("words") >= fewest).groupBy("set_id").agg(F.first("words").alias("words"))

    tokens = sets.select("set_id", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    ordered = materialise(
        tokens.join(freq, "word")
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_list(F.struct("freq", "word"))).alias("ranked"))
        .select("set_id", F.transform("ranked", lambda x: x["word"]).alias("words"))
        .withColumn("n", F.size("words")),
        "ranked-words",
    )

    @F.pandas_udf("array<bigint>")
    def keys_of(sets: pd.Series) -> pd.Series:
        return sets.map(lambda words: common_word_keys(words, t_num, t_den, fewest))

    hashed = F.transform("words", lambda w: F.xxhash64(w))
    keys = ordered.select("set_id", "n", F.explode(keys_of(hashed)).alias("key"))
    a = keys.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a"), "key")
    b = keys.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), "key")
    # Length filter: t * max(|a|, |b|) <= min(|a|, |b|).
    lengths_ok = (F.least("n_a", "n_b") * t_den) >= (F.greatest("n_a", "n_b") * t_num)
    candidates = (
        a.join(b.hint("merge"), "key").filter((F.col("set_a") < F.col("set_b")) & lengths_ok).select("set_a", "set_b").distinct()
    )
    wa = ordered.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa"))
    wb = ordered.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb"))
    scored = candidates.join(wa, "set_a").join(wb, "set_b").select(
        "set_a", "set_b", F.size(F.array_intersect("wa", "wb")).alias("inter"), (F.size("wa") + F.size("wb")).alias("sizes")
    ).withColumn("union", F.col("sizes") - F.col("inter"))
    similar_sets = scored.filter(F.col("inter") * t_den >= F.col("union") * t_num).select(
        "set_a", "set_b", (F.col("inter") / F.col("union")).cast("double").alias("similarity")
    )

    ma = members.select(F.col("set_id").alias("set_a"), F.col("shard_id").alias("s1"), F.col("item_id").alias("i1"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("shard_id").alias("s2"), F.col("item_id").alias("i2"))
    across = similar_sets.join(ma, "set_a").join(mb, "set_b").select("s1", "i1", "s2", "i2", "similarity")
    same = (
        ma.join(mb, F.col("set_a") == F.col("set_b"))
        .filter((F.col("s1") < F.col("s2")) | ((F.col("s1") == F.col("s2")) & (F.col("i1") < F.col("i2"))))
        .select("s1", "i1", "s2", "i2", F.lit(1.0).alias("similarity"))
    )
    first = (F.col("s1") < F.col("s2")) | ((F.col("s1") == F.col("s2")) & (F.col("i1") < F.col("i2")))
    return across.unionByName(same).select(
        F.when(first, F.col("s1")).otherwise(F.col("s2")).alias("shard_id_a"),
        F.when(first, F.col("i1")).otherwise(F.col("i2")).alias("item_id_a"),
        F.when(first, F.col("s2")).otherwise(F.col("s1")).alias("shard_id_b"),
        F.when(first, F.col("i2")).otherwise(F.col("i1")).alias("item_id_b"),
        "similarity",
    )


def work_clusters(records: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Records grouped into works: connected through a shared DOI, ISBN, PMID or fingerprint."""
    node = F.struct("shard_id", "item_id")

    def group(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    ids = F.array(
        group("doi", doi_key(extract_doi("doi"))), group("isbn", extract_isbn("isbn")), group("pmid", extract_pmid("extra"))
    )
    memberships = (
        records.select(node.alias("node"), F.explode(ids).alias("group"))
        .unionByName(fingerprints.select(node.alias("node"), group("title", F.col("fingerprint")).alias("group")))
        .filter(F.col("group.value").isNotNull())
    )
    comps = connected_components(records.select(node.alias("node")), memberships)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node.shard_id").alias("shard_id"),
        F.col("node.item_id").alias("item_id"),
        F.col("component.shard_id").alias("cluster_shard_id"),
        F.col("component.item_id").alias("cluster_item_id"),
        "cluster_size",
    )


def coauthor_components(links: DataFrame, creators: DataFrame) -> DataFrame:
    """Each shard's creators grouped into connected co-authorship communities."""
    from folioflow.operators.reports import existing_creator_links

    base = existing_creator_links(links, creators)
    memberships = base.select(
        F.struct("shard_id", "creator_id").alias("node"), F.struct("shard_id", "item_id").alias("group")
    )
    nodes = creators.select(F.struct("shard_id", "creator_id").alias("node"))
    comps = connected_components(nodes, memberships)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node.shard_id").alias("shard_id"),
        F.col("node.creator_id").alias("creator_id"),
        F.col("component.creator_id").alias("component_id"),
        "component_size",
    )
