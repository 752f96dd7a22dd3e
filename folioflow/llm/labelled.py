"""Bounded samples of labelled and unlabelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], max_rows: int) -> list:
    """At most ``max_rows`` rows of ``columns`` plus ``label``, drawn by a hash of doc_id.

    Rows with a null id or label take no part; an id labelled several times counts once, with its
    greatest label. The draw depends only on the ids, so runs over the same tables agree.
    """
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = docs.join(F.broadcast(known), "doc_id").select("doc_id", *columns, F.col("_label").alias("_label"))
    return rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(max_rows).collect()


def unlabelled_sample(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], max_rows: int) -> list:
    """At most ``max_rows`` rows of ``columns`` from documents without a ``label``, drawn by a hash of doc_id.

    Rows with a null id take no part. Ids are drawn first, so only the drawn documents' texts are sorted.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id")
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull()).join(known, "doc_id", "left_anti").distinct()
    drawn = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", *columns)
    return rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(max_rows).collect()
