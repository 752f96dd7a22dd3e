"""Quality rules on word, symbol and line counts, and on repetition found with suffix arrays.

For each text the words are put in a suffix array (prefix doubling in numpy, many texts at a time).
The longest common prefixes of neighbouring suffixes give, for every word, the longest passage
starting there that occurs again in the same text. These are the maximal repeated passages; the
union of their spans and the longest of them decide whether a text repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from folioflow.llm.words import in_slices, words_of

_WHITE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


class RepetitionLimits(NamedTuple):
    """Limits of the rules: a text fails with fewer than ``min_words`` words, with more than
    ``max_repeat_percent`` of its words inside repeated passages of at least ``min_repeat`` words, or
    with a passage of more than ``max_longest`` words that occurs twice."""

    min_words: int = 10
    min_repeat: int = 5
    max_repeat_percent: int = 20
    max_longest: int = 50


def longest_repeats(codes: np.ndarray, at_least: int = 1) -> np.ndarray:
    """For each position of an integer sequence, the length of the longest stretch starting there
    that occurs elsewhere too; 0 where that is shorter than ``at_least``."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    # rank[i]: place of the first suffix in order that shares the leading h codes of suffix i.
    order = np.argsort(codes, kind="stable")
    new = np.r_[True, codes[order][1:] != codes[order][:-1]]
    small = np.int32 if n < 1 << 31 else np.int64  # the ranks of all levels are kept
    rank = np.empty(n, small)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n, dtype=small), 0))
    del order, new
    levels, h = [rank], 1
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1).astype(small)
    while len(open_):
        follow = np.where(open_ + h < n, rank[np.minimum(open_ + h, n - 1)] + 1, 0)
        key = rank[open_].astype(np.int64) * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        del order, follow
        group, places = rank[open_], np.arange(len(open_), dtype=small)
        first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], places, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        del key
        start = np.maximum.accumulate(np.where(new, places, 0))
        rank = rank.copy()
        rank[open_] = group + start - first
        levels.append(rank)
        h *= 2
        open_ = open_[~(new & np.r_[new[1:], True])]
    suffixes = np.empty(n, small)
    suffixes[rank] = np.arange(n, dtype=small)
    # Common prefix of neighbours, from the widest level down; only neighbours that agree on as
    # many codes as a level at or below at_least covers can be long enough.
    base = min(at_least.bit_length() - 1, len(levels) - 1)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[base][a] == levels[base][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), small)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        common += np.where(inside & (levels[k][x] == levels[k][y]), small(1 << k), small(0))
        levels.pop()
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    out[out < at_least] = 0
    return out


def _word_codes(text: str, first: int) -> np.ndarray:
    """A number for each word of a text, counted from ``first``; equal words have equal numbers."""
    words = words_of(text)
    code = dict(zip(dict.fromkeys(words), range(first, first + len(words))))
    return np.fromiter(map(code.__getitem__, words), np.int64, len(words))


def measure(texts: Iterable[str | None], min_repeat: int) -> dict[str, np.ndarray]:
    """The values of ``FIELDS`` for each text; null counts as empty."""
    rows: dict[str, list[np.ndarray]] = {f: [] for f in FIELDS}
    for some in in_slices(texts):
        codes, sizes, seen = [], [], 0
        for text in some:
            codes.append(_word_codes(text, seen))
            seen = int(codes[-1].max(initial=seen - 1)) + 1  # no code occurs in two texts, so no repeat spans texts
            sizes.append(len(codes[-1]))
        size = np.array(sizes, np.int64)
        flat = np.concatenate(codes)
        repeat = longest_repeats(flat, min_repeat)
        edges = np.zeros(len(flat) + 1, np.int64)
        starts = np.flatnonzero(repeat)
        edges += np.bincount(starts, minlength=len(edges)) - np.bincount(starts + repeat[starts], minlength=len(edges))
        covered = np.r_[0, np.cumsum(np.cumsum(edges)[:-1] > 0)]
        ends = np.cumsum(size)
        longest = np.zeros(len(size), np.int64)
        np.maximum.at(longest, np.repeat(np.arange(len(size)), size), repeat)
        lines = [[x for x in t.split("\n") if x.strip(_WHITE)] for t in some]
        for field, values in zip(
            FIELDS,
            (
                size,
                np.array([len(t) - sum(map(t.count, _WHITE)) for t in some], np.int64),
                np.array([sum(map(t.count, _SYMBOLS)) for t in some], np.int64),
                np.array([len(x) - len(set(x)) for x in lines], np.int64),
                covered[ends] - covered[ends - size],
                longest,
            ),
        ):
            rows[field].append(values)
    return {f: np.concatenate(v) if v else np.zeros(0, np.int64) for f, v in rows.items()}


def repetition_measures(limits: RepetitionLimits = RepetitionLimits()):
    """A function of a text column: struct of ``FIELDS`` (all long), for null as for an empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` marks such as # or |, ``n_dup_lines``
    lines with a word that equal an earlier line, ``n_repeat_words`` words inside repeated passages
    of at least ``limits.min_repeat`` words and ``longest_repeat`` the longest such passage.
    """
    min_repeat = limits.min_repeat

    @F.arrow_udf(", ".join(f"{f} long" for f in FIELDS))
    def measures(text: pa.Array) -> pa.Array:
        values = measure((t.as_py() for t in text), min_repeat)
        return pa.StructArray.from_arrays([pa.array(values[f]) for f in FIELDS], names=list(FIELDS))

    return measures


def base_rules_fail(m: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text is too short or repeats too large a share of its words."""
    return (m["n_words"] < limits.min_words) | (
        100 * m["n_repeat_words"] > limits.max_repeat_percent * m["n_words"]
    )


def passes_rules(m: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text passes the base rules and holds no overlong repeat."""
    return ~base_rules_fail(m, limits) & (m["longest_repeat"] <= limits.max_longest)
