"""The pipeline's stages on small tables: what each keeps, on odd rows too."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_mix_keeps_most_documents(spark):
    """Of 20 equal sources, the mix gives half as many words again and leaves out about 6% of the documents."""
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 20).cast("string").alias("source"), F.lit("a b c d e").alias("text"))
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    assert abs(mixed.count() - 3000) <= 20
    assert mixed.select("doc_id").distinct().count() > 0.92 * 2000


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made up for the test: good documents, word salad, toxic ones, copies and odd rows."""
    rng, rows, labels = random.Random(4), [], []
    good = [f"The {a} {b} was {c} near the old {d} in spring ." for a in ("quiet", "small", "green") for b in ("river", "garden", "village")
            for c in ("built", "seen", "painted") for d in ("bridge", "church", "road")]
    for i in range(900):
        kind = i % 3
        text = " ".join(rng.choice(good) for _ in range(6))
        if kind == 1:
            text = " ".join(rng.choice(["click", "$$$", "buy", "free!!!", "xxx", "win"]) for _ in range(60))
        if kind == 2:
            text += " you stupid idiot, everyone hates you, shut up you worthless fool"
        rows.append((i, text, "en", f"s{i % 4}", len(text)))
        if i % 2:
            labels.append((i, int(kind != 1), int(kind == 2)))
    rows += [(1000, None, "en", "s1", None), (1001, "", None, None, 0), (1002, " ", "en", "s1", 1), (None, good[0], "en", "s1", 40), rows[0], rows[0]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_classifiers_drop_bad_and_toxic_documents_only(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for stage, dropped in ((corpus_pipeline.keep_good, 1), (corpus_pipeline.drop_toxic, 2)):
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        n = {r[0]: r[1] for r in kept.filter("doc_id < 900").dropDuplicates(["doc_id"]).groupBy(F.col("doc_id") % 3).count().collect()}
        assert n.get(dropped, 0) <= 6 and all(n[k] >= 290 for k in {0, 1, 2} - {1, dropped}), n


def test_one_of_each_group_of_copies_stays(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id is null or doc_id >= 1000 or doc_id = 0")
    more = docs.filter("doc_id = 0").limit(1).withColumn("doc_id", F.lit(5000).cast("long"))
    kept = corpus_pipeline.drop_copies(spark, docs.union(more), corpus)
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.select("doc_id").distinct().collect()) == [-1, 0, 1000, 1001, 1002]


def test_whole_pipeline_returns_ids_of_kept_documents(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert rows and all(list(r.ids) == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids for r in rows)
    assert sum(r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 != 0 for r in rows) <= 0.05 * len(rows)
