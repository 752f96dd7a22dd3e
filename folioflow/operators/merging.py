"""Merging across libraries: one document for each work, one person for each set of author entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.dedup import named_creators
from folioflow.operators.graph import connected_components
from folioflow.session import materialise

IDENTIFIER_PREFIXES = ("doi:", "isbn:", "pmid:", "pmcid:")
_VALUES = ("title", "authors", "abstract", "year", "hash")


def merge_works(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """One document for each work, from the documents of its records.

    ``clusters`` gives each record's work (cluster_shard_id, cluster_item_id). Each column, and each
    kind of identifier, takes the value that most of the work's documents carry, ties going to the
    greatest one. Values are counted before they meet in their work, so a work with very many copies
    is never gathered in one place.
    """
    work = ["work_shard_id", "work_item_id"]

    def held(part: str, value: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), value.cast("string").alias("value"))

    lines = F.coalesce(F.split("identifiers", "\n"), F.array().cast("array<string>"))
    identifiers = F.transform(
        lines, lambda x: F.struct(F.concat(F.substring_index(x, ":", 1), F.lit(":")).alias("part"), x.alias("value"))
    )
    single = F.array(held("shard", F.col("shard_id")), *[held(c, F.col(c)) for c in _VALUES])
    placed = docs.join(clusters.select(*KEY, F.col("cluster_shard_id").alias(work[0]), F.col("cluster_item_id").alias(work[1])), KEY)
    counted = (
        placed.select(*work, F.explode(F.concat(single, identifiers)).alias("v")).select(*work, "v.part", "v.value")
        .filter(F.col("value").isNotNull())
        .groupBy(*work, "part", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    of_shard = F.col("part") == "shard"

    def most_frequent(part: str) -> Column:
        return F.max(F.when(F.col("part") == part, F.struct("n", "value"))).getField("value").alias(part)

    merged = counted.groupBy(*work).agg(
        F.sum(F.when(of_shard, F.col("n"))).alias("n_docs"),
        F.count_if(of_shard).alias("n_shards"),
        *[most_frequent(p) for p in (*_VALUES, *IDENTIFIER_PREFIXES)],
    )
    joined = F.concat_ws("\n", *[F.col(f"`{p}`") for p in IDENTIFIER_PREFIXES])
    return merged.select(
        *work, "n_docs", "n_shards", "title", "authors", "abstract", "year",
        F.when(joined != "", joined).alias("identifiers"), "hash",
    )


def resolve_author_identities(creators: DataFrame, links: DataFrame) -> DataFrame:
    """Which author entries of all shards are the same person.

    Two entries are, when their names are equal (trimmed, NFKC, case-folded) and a co-author's name is
    too; and so are entries connected through others. Returns each entry with the person's smallest
    entry, the number of entries and the distinct items linked to any of them. Entries without a
    name stand alone.

    Only names that several entries hold are paired with the co-authors on their items. Names are numbered, so
    these pairs are small, and entries are linked to the smallest one with the same name and co-author: however
    many co-authors two entries share, that is mostly one link.
    """
    entry, item = ["shard_id", "creator_id"], ["shard_id", "item_id"]
    named = materialise(named_creators(creators).select(*entry, "name_key").distinct(), "named-creators")
    names = materialise(
        named.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.monotonically_increasing_id()), "names"
    )
    links = links.select(*item, "creator_id").distinct()
    on_items = materialise(
        links.join(named.join(names, "name_key").select(*entry, "name", (F.col("n") > 1).alias("repeated")), entry), "named-links"
    )
    coauthors = on_items.select(*item, F.col("name").alias("coauthor")).distinct()
    met = on_items.filter("repeated").join(coauthors, item).filter("name != coauthor").select(*entry, "name", "coauthor")
    alike, node = Window.partitionBy("name", "coauthor"), F.struct(*entry)
    linked = met.select(node.alias("node"), F.min(node).over(alike).alias("group"), F.max(node).over(alike).alias("last"))
    memberships = materialise(linked.filter("group != last").select("node", "group").distinct(), "alike-creators")
    persons = materialise(
        connected_components(creators.select(node.alias("node")), memberships).select("node.*", F.col("component").alias("person")),
        "persons",
    )
    entries = persons.groupBy("person").agg(F.count(F.lit(1)).alias("n_entries"))
    items = (
        links.join(persons, entry).select("person", *item).distinct()
        .groupBy("person").agg(F.count(F.lit(1)).alias("n_items"))
    )
    return persons.join(entries, "person").join(items, "person", "left").select(
        *entry, F.col("person.shard_id").alias("person_shard_id"), F.col("person.creator_id").alias("person_creator_id"),
        "n_entries", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
    )
