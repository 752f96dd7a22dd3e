"""Record assembly: pivot attribute rows, build author lists, choose a PDF, join per item.

Every intermediate is keyed by (shard_id, item_id) and hash-partitioned on it, so the final joins
of ``assemble_records`` are co-partitioned and add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.functions.text import cap_utf8_bytes
from folioflow.operators.common import (
    distinct_items,
    is_record_type,
    on_live_shards,
    restrict_to,
)

# Attribute field codes the feed reads.
TITLE_FIELDS = (110, 111, 112, 113)
ABSTRACT_FIELD = 90
DATE_FIELD = 14
DOI_FIELD = 26
ISBN_FIELD = 11
EXTRA_FIELD = 22
OTHER_FIELDS = {
    "abstract": ABSTRACT_FIELD,
    "date": DATE_FIELD,
    "doi": DOI_FIELD,
    "isbn": ISBN_FIELD,
    "extra": EXTRA_FIELD,
}
FEED_FIELDS = TITLE_FIELDS + tuple(OTHER_FIELDS.values())

PDF_MIME = "application/pdf"
AUTHOR_BYTE_CAP = 2048


def live_records(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct item rows of live shards whose type can become a document."""
    return distinct_items(on_live_shards(items.filter(is_record_type()), catalog))


def stored_pdfs(attachments: DataFrame, mime: str = PDF_MIME) -> DataFrame:
    """Attachment rows that are stored PDFs: exact MIME type and a non-NULL hash ('' passes)."""
    return attachments.filter((F.col("mime_type") == F.lit(mime)) & F.col("storage_hash").isNotNull())


def pivot_fields(fields: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One wide row per item from its attribute rows.

    Several non-NULL values of one field resolve to the greatest in binary order. The title is the
    lowest-numbered title field present. One aggregate replaces a join per field.
    """
    f = fields.filter(F.col("field_id").isin(*FEED_FIELDS) & F.col("value").isNotNull())
    f = restrict_to(f, keys)
    picks = [
        F.max(F.when(F.col("field_id") == fid, F.col("value"))).alias(f"f{fid}") for fid in FEED_FIELDS
    ]
    wide = f.groupBy(*KEY).agg(*picks)
    title_field = None
    for fid in reversed(TITLE_FIELDS):
        title_field = F.when(F.col(f"f{fid}").isNotNull(), F.lit(fid)).otherwise(title_field)
    return wide.select(
        *KEY,
        F.coalesce(*[F.col(f"f{fid}") for fid in TITLE_FIELDS]).alias("title"),
        title_field.cast("int").alias("title_field_id"),
        *[F.col(f"f{fid}").alias(name) for name, fid in OTHER_FIELDS.items()],
    )


def author_lists(
    links: DataFrame,
    creators: DataFrame,
    max_bytes: int = AUTHOR_BYTE_CAP,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Each item's ordered author string: 'first<TAB>last' per usable link, joined by LF.

    A link is usable when its creator exists in the same shard with both name parts non-NULL.
    Identical link rows count once (the links are collected as a set per item). Order is
    order_index, then creator_id, then creator_type_id. ``authors`` is cut to ``max_bytes`` UTF-8
    bytes on a character boundary; ``authors_at_cap`` says the uncut string reached the cap.
    """
    names = creators.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    usable = restrict_to(links, keys).join(
        names.select("shard_id", "creator_id", "first_name", "last_name"),
        ["shard_id", "creator_id"],
    )
    per_item = usable.groupBy(*KEY).agg(
        F.array_sort(
            F.collect_set(
                F.struct("order_index", "creator_id", "creator_type_id", "first_name", "last_name")
            )
        ).alias("links")
    )
    full = F.array_join(
        F.transform("links", lambda x: F.concat(x["first_name"], F.lit("\t"), x["last_name"])), "\n"
    )
    return per_item.select(
        *KEY,
        full.alias("authors_full"),
        F.size("links").cast("long").alias("n_links"),
    ).select(
        *KEY,
        "authors_full",
        cap_utf8_bytes("authors_full", max_bytes).alias("authors"),
        (F.octet_length("authors_full") >= max_bytes).alias("authors_at_cap"),
        "n_links",
    )


def item_pdf_hash(
    attachments: DataFrame, items: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Choose one stored PDF per parent item: newest own time (NULL last), then highest ID.

    The PDF's time is the modified_at of its own item row; the parent need not exist.
    """
    pdfs = stored_pdfs(attachments).filter(F.col("source_item_id").isNotNull())
    pdfs = restrict_to(pdfs, keys, on={"shard_id": "shard_id", "item_id": "source_item_id"})
    times = distinct_items(items).select(
        "shard_id", F.col("item_id").alias("attachment_id"), F.col("modified_at").alias("t")
    )
    timed = pdfs.select(
        "shard_id",
        F.col("source_item_id").alias("item_id"),
        F.col("item_id").alias("attachment_id"),
        "storage_hash",
    ).join(times, ["shard_id", "attachment_id"], "left")
    chosen = timed.groupBy(*KEY).agg(
        F.max_by(
            F.struct("attachment_id", "storage_hash", "t"),
            F.struct(F.col("t").isNotNull(), "t", "attachment_id"),
        ).alias("pick"),
        F.count(F.lit(1)).alias("n_pdfs"),
    )
    return chosen.select(
        *KEY,
        F.col("pick.attachment_id").alias("attachment_id"),
        F.col("pick.storage_hash").alias("storage_hash"),
        F.col("pick.t").alias("attachment_modified_at"),
        "n_pdfs",
    )


def assemble_records(
    lib,
    with_authors: bool = True,
    keys: DataFrame | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """One flat record per item of a live shard that has a record type and a title value.

    ``keys`` restricts assembly to a set of (shard_id, item_id) before any aggregation, so an
    incremental run only pivots the rows of changed items. ``parents`` replaces the item rows the
    records come from (a stream's micro-batch); PDF times are still looked up in ``lib.items``.
    """
    lib = lib.on_live_shards()
    recs = restrict_to(live_records(lib.items if parents is None else parents, lib.catalog), keys)
    piv = pivot_fields(lib.fields, keys).filter(F.col("title").isNotNull())
    out = recs.join(piv, KEY)
    if with_authors:
        auth = author_lists(lib.links, lib.creators, keys=keys).drop("n_links")
        pdf = item_pdf_hash(lib.attachments, lib.items, keys).select(
            *KEY,
            F.col("storage_hash").alias("pdf_hash"),
            F.col("attachment_modified_at").alias("pdf_modified_at"),
        )
        out = out.join(auth, KEY, "left").join(pdf, KEY, "left")
    cols = [
        "shard_id", "item_id", "item_type_id", "modified_at", "title", "title_field_id",
        "abstract", "date", "doi", "isbn", "extra",
    ]
    if with_authors:
        cols += ["authors_full", "authors", "authors_at_cap", "pdf_hash", "pdf_modified_at"]
    return out.select(*cols)
