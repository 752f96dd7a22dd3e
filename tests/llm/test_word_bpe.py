"""Encoding and decoding agree with the tokenizers library on real and odd texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from folioflow.llm.word_bpe import MergeTable, WordBpe, word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: odd spacing, accents in both forms, repeated letters, spelled-out special tokens.
ODD = [
    None, "", " \t\n", "a", "Hello  World's end", "été été", "hahahahahahaha aaaaaaaaaaaaaaaaa",
    "x<|endoftext|>y <|startoftext|>", "ΑΣ ΣΑΣ İstanbul", "a\x1cb\x1f c", "你好\U0001f600!!", "we'll 'Twas 12345", "Z" * 5000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    return WordBpe(open(FILE, encoding="utf-8").read())


def test_odd_texts_match_library(spark, library):
    encode, decode = word_bpe(spark, FILE)
    df = spark.createDataFrame(list(enumerate(ODD)), "i int, text string").select("i", encode("text").alias("ids"))
    rows = {r.i: r for r in df.select("i", "ids", decode("ids").alias("decoded")).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_matches_library(own, library, text):
    ids, counts = own.encode([text, text])
    want = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == want * 2 and counts.tolist() == [len(want)] * 2


def test_merges_that_depend_on_order():
    vocab = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    import numpy as np

    table = MergeTable(vocab, [["b", "c"], ["a", "bc"], ["a", "b"]])
    out, n = table.merge(np.array([0, 1, 2, 0, 1, 0]), np.array([3, 2, 1]))
    assert out.tolist() == [5, 3, 0] and n.tolist() == [1, 1, 1]


def test_empty_table_and_extra_columns(spark):
    encode, _ = word_bpe(spark, FILE)
    df = spark.createDataFrame([], "ids string, text string")
    assert df.withColumn("n", encode("text")).count() == 0
