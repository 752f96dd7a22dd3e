"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, folder of Parquet tables). ``docs`` is what the stage before
it kept; all but the last return documents with the same columns. A null or empty text counts as a text
without words: both classifiers score it like any other, it is no copy of anything, and it encodes to no
ids. Rows of one doc_id are one document and stay or go together; a row without doc_id is never
dropped as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow.llm.near_duplicates import drop_near_duplicates
from folioflow.llm.quality_classifier import METADATA, fit_quality, quality_chance
from folioflow.llm.queries import GOOD_FROM, TOXIC_FROM, tokenizer_file
from folioflow.llm.source_mix import take_mix
from folioflow.llm.toxicity import fit_toxicity, toxicity_grades
from folioflow.llm.word_bpe import word_bpe
from folioflow.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects."""
    chance = quality_chance(spark, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.filter(chance("text", *METADATA) >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to have a toxicity grade above zero."""
    grades = toxicity_grades(spark, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.filter(grades("text")["toxic_chance"] < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight to one and a half times the words that came in; favoured documents come twice."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, source and ids."""
    to_ids, _ = word_bpe(spark, tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "source", to_ids("text").alias("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("source_mix", mix),
    ("word_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
