"""Index documents: the payload the feed sends for each record.

``document_rows`` keeps the item and PDF times next to the payload, because incremental runs
and checkpoints need them; ``full_feed`` projects the published columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.text import (
    extract_doi,
    extract_isbn,
    extract_pmcid,
    extract_pmid,
    extract_year,
    identifier_list,
    nullif_empty,
)
from folioflow.operators.assemble import assemble_records

DOCUMENT_COLUMNS = [
    "shard_id", "item_id", "title", "authors", "abstract", "year", "identifiers", "hash",
    "authors_at_cap",
]
# Keys of the JSON payload, in order; shard_id, item_id and authors_at_cap stay out of it.
PAYLOAD_COLUMNS = ["title", "authors", "abstract", "year", "identifiers", "hash"]


def documents_from_records(records: DataFrame) -> DataFrame:
    """Records with a non-empty author string, turned into documents (times kept)."""
    r = records.filter(F.col("authors_full").isNotNull() & (F.col("authors_full") != F.lit("")))
    return r.select(
        "shard_id",
        "item_id",
        "title",
        "authors",
        nullif_empty("abstract").alias("abstract"),
        extract_year("date").alias("year"),
        identifier_list(
            extract_doi("doi"), extract_isbn("isbn"), extract_pmid("extra"), extract_pmcid("extra")
        ).alias("identifiers"),
        nullif_empty("pdf_hash").alias("hash"),
        "authors_at_cap",
        "item_type_id",
        "modified_at",
        "pdf_modified_at",
    )


def document_rows(lib, keys: DataFrame | None = None, parents: DataFrame | None = None) -> DataFrame:
    """Documents of live records with their item type and change times."""
    return documents_from_records(assemble_records(lib, keys=keys, parents=parents))


def full_feed(lib) -> DataFrame:
    """Every document a first run would send, one per record of a live shard."""
    return document_rows(lib).select(*DOCUMENT_COLUMNS)
