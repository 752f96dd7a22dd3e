"""Native (JVM-side) column expressions for identifier and year extraction.

Each extractor returns the first match in the text, or NULL for no match, NULL input or ''.
They are plain ``regexp_extract`` expressions, so they stay inside whole-stage codegen.

The feed's notion of white space is the JavaScript ``\\s`` set. Java's ``\\s`` misses U+00A0 and
U+FEFF, so the set is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the index feed defines it: U+0009-U+000D, U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF (Java regex class body).
WHITESPACE = (
    "\\t-\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}"
)

# Identifier patterns; group 1 is the extracted value.
DOI_PATTERN = "(10\\.[0-9]+/[^" + WHITESPACE + "]+)"
ISBN_DELETE_PATTERN = "[^0-9X ]"
ISBN_PATTERN = "(?:^| )([0-9X]{10}|[0-9]{13})(?: |$)"
PMID_PATTERN = "PMID:[" + WHITESPACE + "]([0-9]{1,9})"
PMCID_PATTERN = "PMCID:[" + WHITESPACE + "](PMC[0-9]{1,9})"
YEAR_PATTERN = "([0-9]{4})"
BLANK_PATTERN = "^[" + WHITESPACE + "]*\\z"
TRIM_PATTERN = "^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+\\z"

# Prefixes of the index's identifier list, in list order.
IDENTIFIER_PREFIXES = ("doi:", "isbn:", "pmid:", "pmcid:")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: Column | str) -> Column:
    """NULL where the string is ''."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def _first_match(c: Column | str, pattern: str) -> Column:
    return nullif_empty(F.regexp_extract(_col(c), pattern, 1))


def extract_doi(c: Column | str) -> Column:
    """'10.', digits, '/', then a run of non-white-space; case and trailing punctuation kept."""
    return _first_match(c, DOI_PATTERN)


def extract_isbn(c: Column | str) -> Column:
    """Leftmost space-delimited token of 10 digits-or-'X' or 13 digits, after deleting other characters."""
    return _first_match(F.regexp_replace(_col(c), ISBN_DELETE_PATTERN, ""), ISBN_PATTERN)


def extract_pmid(c: Column | str) -> Column:
    """'PMID:', one white-space character, then up to nine digits."""
    return _first_match(c, PMID_PATTERN)


def extract_pmcid(c: Column | str) -> Column:
    """'PMCID:', one white-space character, then 'PMC' and up to nine digits."""
    return _first_match(c, PMCID_PATTERN)


def extract_year(c: Column | str) -> Column:
    """First four consecutive ASCII digits, no range check."""
    return _first_match(c, YEAR_PATTERN)


def identifier_list(doi_id: Column, isbn_id: Column, pmid: Column, pmcid: Column) -> Column:
    """The index's newline-separated identifier list, NULL when no identifier was found."""
    parts = [
        F.concat(F.lit(p), v) for p, v in zip(IDENTIFIER_PREFIXES, (doi_id, isbn_id, pmid, pmcid))
    ]
    return nullif_empty(F.concat_ws("\n", *parts))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value made only of white space (including '')."""
    return _col(c).rlike(BLANK_PATTERN)


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space of the feed's set."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def cap_utf8_bytes(c: Column | str, max_bytes: int) -> Column:
    """Cut a string to at most ``max_bytes`` UTF-8 bytes, ending on a whole character.

    The value is cut as binary at ``max_bytes`` down to ``max_bytes - 3`` bytes; the longest cut
    that is still valid UTF-8 wins (a character is at most four bytes long).
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string")) for k in range(4)
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*cuts))


def doi_key(doi_id: Column | str) -> Column:
    """A DOI compared without case: ASCII letters lower-cased, everything else unchanged."""
    return F.translate(_col(doi_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
