"""Publication dates in free text, read as the period they mean.

Understood, in any case and with text around them:

* ``1967``, ``1967-05-00`` (00 for an unknown part), ``19670523``;
* ``13 August 1952``, ``August 13, 1952``, ``Aug. 1952``, ``Spring 1999``, ``1960s``;
* ``8/13/1952``, ``13/8/1952`` (a number above 12 is the day; else the month comes first), ``8/13/52``;
* two of these joined by ``-``, a dash, ``to`` or ``/``: ``1998-2001``, ``May-June 1999``, ``1998-01``;
* ``circa``, ``ca.``, ``c.`` or a question mark, which make the period approximate.

A winter reaches from December of the year before to February. Two-digit years lie in the hundred years
up to ``LAST_SHORT_YEAR``.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F

LAST_SHORT_YEAR = 2029
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_SEASONS = {"winter": -1, "spring": 2, "summer": 5, "autumn": 8, "fall": 8}  # months before the season in its year
_MONTH = rf"(?P<month>(?:{'|'.join(_MONTHS)})[a-z]*)\.?"
_FORMS = [re.compile(form, re.IGNORECASE) for form in (
    r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)(?!\d)",
    r"(?<!\d)(?P<y>1\d{3}|20\d\d)(?P<m>0[1-9]|1[0-2])(?P<d>0[1-9]|[12]\d|3[01])(?!\d)",
    r"(?<![\d/])(?P<a>\d\d?)/(?P<b>\d\d?)/(?P<y>\d{4}|\d\d)(?![\d/])",
    rf"(?<!\d)(?P<d>\d\d?)(?:st|nd|rd|th)?\s+{_MONTH}\s+(?P<y>\d{{4}})(?!\d)",
    rf"\b{_MONTH}\s+(?P<d>\d\d?)(?:st|nd|rd|th)?,?\s+(?P<y>\d{{4}})(?!\d)",
    rf"\b{_MONTH},?\s+(?P<y>\d{{4}})(?!\d)",
    rf"\b(?P<season>{'|'.join(_SEASONS)}),?\s+(?P<y>\d{{4}})(?!\d)",
    r"(?<!\d)(?P<decade>\d{3})0'?s\b",
    r"(?<!\d)(?P<y>\d{4})(?!\d)",
)]
_JOIN = re.compile(r"\s*(?:[-–—/]|\bto\b)\s*", re.IGNORECASE)
_ONLY_MONTH = re.compile(rf"\b(?:{_MONTH}|(?P<season>{'|'.join(_SEASONS)}))\s*$", re.IGNORECASE)
_SHORT_END = re.compile(r"(?P<y>\d\d)(?!\d)")
_ABOUT = re.compile(r"\b(?:circa|ca?\.|ca\b)|\?", re.IGNORECASE)
_ISO_PREFIX = re.compile(r"^\s*(\d{4}-\d\d-\d\d)\s+(\S.*)$", re.DOTALL)


class Period(NamedTuple):
    start: dt.date
    end: dt.date  # the last day
    approximate: bool


def _months(year: int, first: int, n: int = 1) -> tuple[dt.date, dt.date]:
    """The days of ``n`` months from month ``first`` (0 is January, -1 the December before)."""
    a, b = year * 12 + first, year * 12 + first + n
    return dt.date(a // 12, a % 12 + 1, 1), dt.date.fromordinal(dt.date(b // 12, b % 12 + 1, 1).toordinal() - 1)


def _days(found: re.Match) -> tuple[dt.date, dt.date] | None:
    part = found.groupdict()
    if part.get("decade"):
        year = int(part["decade"]) * 10
        return dt.date(year, 1, 1), dt.date(year + 9, 12, 31)
    year = int(part["y"])
    if len(part["y"]) == 2:
        year += LAST_SHORT_YEAR // 100 * 100
        year -= 100 * (year > LAST_SHORT_YEAR)
    if part.get("season"):
        return _months(year, _SEASONS[part["season"].lower()], 3)
    day = int(part.get("d") or 0)
    if part.get("a"):
        month, day = int(part["a"]), int(part["b"])
        if month > 12:
            month, day = day, month
    elif part.get("month"):
        month = _MONTHS.index(part["month"][:3].lower()) + 1
    else:
        month = int(part.get("m") or 0)
    if month == 0:
        return dt.date(year, 1, 1), dt.date(year, 12, 31)
    if day == 0:
        return _months(year, month - 1)
    return dt.date(year, month, day), dt.date(year, month, day)


def _first(text: str, at: int = 0, whole: bool = False) -> tuple[tuple[dt.date, dt.date], int, int] | None:
    """The first date at or after ``at`` (exactly there if ``whole``): its days, and where it stands."""
    found = [m for form in _FORMS if (m := form.match(text, at) if whole else form.search(text, at))]
    for m in sorted(found, key=lambda m: m.start()):  # of forms that begin together the most precise is first
        try:
            return _days(m), m.start(), m.end()
        except ValueError:  # no such day
            continue
    return None


@lru_cache(maxsize=100_000)
def parse_period(text: str) -> Period | None:
    """The period a date text means, or None where it names no year."""
    prefixed = _ISO_PREFIX.match(text)
    if prefixed and (own := parse_period(prefixed[2])):
        return own  # a machine-readable date comes before the text it was made from
    found = _first(text)
    if found is None:
        return None
    (start, end), begin, at = found
    joint = _JOIN.match(text, at)
    if joint:
        second = _first(text, joint.end(), whole=True)
        short = _SHORT_END.match(text, joint.end())
        if second:
            end = max(end, second[0][1])
        elif short and text[begin:at].isdigit():
            last = start.year // 100 * 100 + int(short["y"])
            end = dt.date(last, 12, 31) if last > start.year else end
    before = list(_JOIN.finditer(text, 0, begin))
    if before and before[-1].end() == begin and (month := _ONLY_MONTH.search(text[: before[-1].start()])):
        # "May-June 1999": the first month takes the year of the second.
        first = _SEASONS[month["season"].lower()] if month["season"] else _MONTHS.index(month["month"][:3].lower())
        start = min(start, _months(end.year, first)[0])
    return Period(start, end, _ABOUT.search(text) is not None)


def publication_period():
    """A function of a text column: struct of start, end (dates, both included) and approximate; null
    where the text names no year."""

    @F.arrow_udf("start date, end date, approximate boolean")
    def period(text: pa.Array) -> pa.Array:
        found = [parse_period(t.as_py()) if t.is_valid else None for t in text]
        kind = pa.struct([("start", pa.date32()), ("end", pa.date32()), ("approximate", pa.bool_())])
        return pa.array([p and p._asdict() for p in found], kind)

    return period
