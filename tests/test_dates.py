"""Date texts and the periods they mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folioflow.functions.dates import parse_period, publication_period
from folioflow.operators.periods import works_per_year

CASES = {
    "1967": ("1967-01-01", "1967-12-31"),
    "1967-00-00 1967": ("1967-01-01", "1967-12-31"),
    "1955-04-00 April 1955": ("1955-04-01", "1955-04-30"),
    "1958-01-15 1/15/1958": ("1958-01-15", "1958-01-15"),
    "0000-00-00 Spring 1987": ("1987-03-01", "1987-05-31"),
    "19730623": ("1973-06-23", "1973-06-23"),
    "13 August 1952": ("1952-08-13", "1952-08-13"),
    "Aug. 13th, 1952": ("1952-08-13", "1952-08-13"),
    "Winter 2000": ("1999-12-01", "2000-02-29"),
    "13/8/1952": ("1952-08-13", "1952-08-13"),
    "9/22/76": ("1976-09-22", "1976-09-22"),
    "2/8/25": ("2025-02-08", "2025-02-08"),
    "1998-2001": ("1998-01-01", "2001-12-31"),
    "1998–01": ("1998-01-01", "1998-12-31"),
    "1998/99": ("1998-01-01", "1999-12-31"),
    "May-June 1999": ("1999-05-01", "1999-06-30"),
    "March 1999 to May 2000": ("1999-03-01", "2000-05-31"),
    "in the 1960s": ("1960-01-01", "1969-12-31"),
    "1999-02-31": ("1999-01-01", "1999-12-31"),
}


@pytest.mark.parametrize("text", CASES)
def test_periods(text):
    found = parse_period(text)
    assert (found.start.isoformat(), found.end.isoformat(), found.approximate) == (*CASES[text], False)


def test_about_and_nothing():
    assert parse_period("circa 1960").approximate and parse_period("[1960?]").approximate
    assert all(parse_period(t) is None for t in ("", " ", "n.d.", "x", "vol. 12", "0000"))


def test_works_are_counted_in_every_year_of_their_period(spark):
    texts = ["1998-2001", "2000", "circa 2000", None, "n.d.", "May 2003", "2000-03-01"]
    records = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "shard_id int, item_id long, date string")
    # The last two records are one work, which has the period of most of its records, on ties the earliest.
    clusters = records.select("shard_id", "item_id", F.lit(1).alias("cluster_shard_id"), F.least("item_id", F.lit(5)).alias("cluster_item_id"))
    rows = works_per_year(records.withColumn("period", publication_period()("date")), clusters).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [(1998, 1, 0, 0), (1999, 1, 0, 0), (2000, 4, 3, 1), (2001, 1, 0, 0)]
    assert dt.date(2000, 3, 1) == parse_period("2000-03-01").start
