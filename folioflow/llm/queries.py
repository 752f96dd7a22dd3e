"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.near_duplicates import near_duplicate_groups
from folioflow.llm.periodic_runs import periodic_runs
from folioflow.llm.quality_classifier import METADATA, fit_quality, quality_chance
from folioflow.llm.repeated_passages import remove_repeated_passages
from folioflow.llm.repetition import base_rules_fail, passes_rules, repetition_measures
from folioflow.llm.source_mix import mix_sources
from folioflow.llm.token_files import read_token_files, write_token_files
from folioflow.llm.toxicity import fit_toxicity, toxicity_grades
from folioflow.llm.url_filter import Rule, judge_urls
from folioflow.llm.vector_search import nearest_vectors
from folioflow.llm.word_bpe import ids_digest, word_bpe

# Clean documents score far below even odds; toxic ones with few telling words come just under them.
TOXIC_FROM = 0.35
GOOD_FROM = 0.5

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grade_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity and grade of every document, and whether it is kept as not toxic."""
    docs = _table(spark, source_dir, "documents")
    grades = toxicity_grades(spark, fit_toxicity(docs, _table(spark, source_dir, "labels")))
    return docs.select("doc_id", grades("text").alias("g")).select(
        "doc_id", "g.severity", "g.toxic_chance", "g.grade", (F.col("g.toxic_chance") < TOXIC_FROM).alias("kept")
    )


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is good, and whether it is kept."""
    docs = _table(spark, source_dir, "documents")
    chance = quality_chance(spark, fit_quality(docs, _table(spark, source_dir, "labels")))
    scored = docs.select("doc_id", chance("text", *METADATA).alias("good_chance"))
    return scored.withColumn("kept", F.col("good_chance") >= GOOD_FROM)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def encode_and_decode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encode, decode = word_bpe(spark, tokenizer_file("word_bpe_49k.json"))
    ids = _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose id is divisible by 100."""
    return nearest_vectors(_table(spark, source_dir, "embeddings"), F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"), width=2)


def write_and_read_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    manifest = write_token_files(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, repetition and verdict of the quality rules for every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", repetition_measures()("text").alias("m"))
    m = F.col("m")
    return docs.select("doc_id", "m.*", base_rules_fail(m).alias("base_failed"), passes_rules(m).alias("kept"))


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur more than once."""
    left = remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text of ``docs`` (doc_id, text): how many, the longest one, and
    digests of all of them and of the text in which each keeps only its first period."""
    found = docs.select("doc_id", periodic_runs()("text").alias("r")).select("doc_id", "r.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
