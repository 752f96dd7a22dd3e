"""Token files: ids as the tokenizers library gives them, order, offsets, nulls, repeated rows."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from folioflow.llm.token_files import ByteLevelEncoder, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: runs of blanks, line ends, a spelled-out special token, other scripts.
ODD = [
    "", "  a   b \n\n c ", "x\r\n\t y", "it's 12 o'clock!!", "<|endoftext|> end", "été 你好 ½²", "\x1c a\x85\xa0b", "a" * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    return ByteLevelEncoder(open(FILE, encoding="utf-8").read())


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=50), st.text(" \n\t'sa1.\xa0é", max_size=40)))
def test_any_text_matches_library(own, library, text):
    (ids,) = own.encode([text])
    assert np.frombuffer(ids, own.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_through_files(spark, library):
    rows = [(len(ODD) - i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, None, "y"), (3, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = read_token_files(write_token_files(docs, FILE, 2)).orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids == sorted((r[0] for r in rows), key=lambda d: (d is not None, d or 0))
    want = sorted((r[0] or -1, library.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids) // 4
        start += r.n_tokens
    assert zlib.crc32(b"".join(r.ids for r in got)) > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, FILE, 2)).count() == 0
