"""Identifier extraction, the author byte cap and ISBN checksums on hand-written values."""

import pytest
from pyspark.sql import functions as F

from folioflow.functions import text
from folioflow.operators.dedup import isbn_checksum_audit

DOI = [
    ("10.1000/xyz123", "10.1000/xyz123"),
    ("https://doi.org/10.1000/ABC", "10.1000/ABC"),
    ("(see 10.1/a).", "10.1/a)."),
    ("10.1/a 10.2/b", "10.1/a"),
    ("210.5/x", "10.5/x"),
    ("10.1/a tail", "10.1/a"),
    ("10.1/a﻿tail", "10.1/a"),
    ("10.1/a　tail", "10.1/a"),
    ("10.1000.5/x", None),
    ("10.1000/", None),
    ("", None),
    (None, None),
]
ISBN = [
    ("978-0-306-40615-7", "9780306406157"),
    ("0-8044-2957-X", "080442957X"),
    ("0-8044-2957-x", None),
    ("9780306406157 0306406152", "9780306406157"),
    ("0306406152, 9780306406157", "0306406152"),
    ("0306406152,9780306406157", None),
    ("0306406152\n9780306406157", None),
    ("ISBN-13: 978-0-306-40615-7", "9780306406157"),
    ("ISBN-13:978-0-306-40615-7", None),
    ("978 0 306 40615 7", None),
    ("XXXXXXXXXX", "XXXXXXXXXX"),
    ("978030640615X", None),
    ("", None),
]
PMID = [
    ("PMID: 12345", "12345"),
    ("PMID:\n7", "7"),
    ("PMID: 7", "7"),
    ("PMID: 1234567890", "123456789"),
    ("PMID: 1 PMID: 2", "1"),
    ("PMID:12345", None),
    ("PMID:  12345", None),
    ("pmid: 12345", None),
    ("PMCID: PMC9", None),
    ("PMID:12 then PMID: 34", "34"),
]
PMCID = [
    ("PMID: 1\nPMCID: PMC9", "PMC9"),
    ("PMCID: PMC9\nPMID: 1", "PMC9"),
    ("PMCID: PMC1234567890", "PMC123456789"),
    ("PMCID: 9", None),
]
YEAR = [
    ("2017-03-00 March 2017", "2017"),
    ("12/31/1999", "1999"),
    ("20170315", "2017"),
    ("0000-00-00 Spring 1999", "0000"),
    ("3/4/99", None),
    ("n.d.", None),
    ("", None),
]


def _apply(spark, cases, fn):
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@pytest.mark.parametrize(
    "cases,fn",
    [(DOI, text.extract_doi), (ISBN, text.extract_isbn), (PMID, text.extract_pmid),
     (PMCID, text.extract_pmcid), (YEAR, text.extract_year)],
    ids=["doi", "isbn", "pmid", "pmcid", "year"],
)
def test_extractors(spark, cases, fn):
    assert _apply(spark, cases, fn) == [e for _, e in cases]


def test_identifier_list_order_and_null(spark):
    df = spark.createDataFrame(
        [("10.1/a", None, "1", "PMC2"), (None, None, None, None), (None, "123456789X", None, None)],
        "d string, i string, p string, c string",
    )
    got = [r[0] for r in df.select(text.identifier_list(*[F.col(c) for c in "dipc"])).collect()]
    assert got == ["doi:10.1/a\npmid:1\npmcid:PMC2", None, "isbn:123456789X"]


@pytest.mark.parametrize(
    "value,bytes_out,at_cap",
    [
        ("a" * 2047, 2047, False),
        ("a" * 2048, 2048, True),
        ("a" * 2049, 2048, True),
        ("a" * 2047 + "é", 2047, True),
        ("a" * 2045 + "\U0001F600", 2045, True),
        ("a" * 2046 + "文", 2046, True),
        ("é" * 1500, 2048, True),
    ],
)
def test_author_byte_cap(spark, value, bytes_out, at_cap):
    df = spark.createDataFrame([(value,)], "v string")
    row = df.select(
        text.cap_utf8_bytes("v", 2048).alias("c"), (F.octet_length("v") >= 2048).alias("at")
    ).first()
    assert len(row.c.encode("utf-8")) == bytes_out
    assert value.startswith(row.c)
    assert row.at == at_cap


def test_blank_and_trim(spark):
    df = spark.createDataFrame([("  ﻿",), ("",), (" x ",), ("　y\t",)], "v string")
    rows = df.select(text.is_blank("v"), text.trim_whitespace("v")).collect()
    assert [r[0] for r in rows] == [True, True, False, False]
    assert [r[1] for r in rows] == ["", "", "x", "y"]


def _brute_isbn(s):
    if len(s) == 10:
        if not (s[:9].isdigit() and (s[9].isdigit() or s[9] == "X")):
            return False, None
        total = sum((10 if ch == "X" else int(ch)) * (10 - i) for i, ch in enumerate(s))
        if total % 11:
            return False, None
        stem = "978" + s[:9]
        check = (10 - sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(stem)) % 10) % 10
        return True, stem + str(check)
    ok = s.isdigit() and sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(s)) % 10 == 0
    return ok, (s if ok else None)


def test_isbn_checksum_against_brute_force(spark):
    values = ["0306406152", "9780306406157", "080442957X", "0804429570", "9780306406158",
              "X123456789", "XXXXXXXXXX", "1234567890123", "0000000000", "9791234567896"]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "shard_id int, item_id long, isbn_id string")
    got = {r.isbn_id: (r.valid, r.isbn13, r.isbn_length) for r in isbn_checksum_audit(df).collect()}
    for v in values:
        valid, isbn13 = _brute_isbn(v)
        assert got[v] == (valid, isbn13, len(v)), v
