"""Words as runs of characters other than ASCII white space, in Spark SQL and in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str | Column) -> Column:
    """Number of words of a text column; 0 for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes. ``bytes.split`` splits on exactly the ASCII white space
    that ``WORD`` excludes."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def in_slices(texts: Iterable[str | None], max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters (null becomes empty), so the
    Python objects of only one slice are alive at a time."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(text or "") + 1
        if size >= max_chars:
            yield held
            held, size = [], 0
    if held:
        yield held
