"""Runs: stretches of words that repeat with a fixed period, found with string synchronising sets.

A run has a smallest period q, covers it at least twice and cannot be extended either way. Periods
below 32 words are read off directly, by comparing each text with itself moved by q words. These runs
are the highly periodic regions.

Longer periods are looked for at doubling scales. At scale t a position counts if the hash of the t
words from there is the least in some window of t neighbours. The choice depends on the words alone,
so in a run of period q between 2t and 4t some chosen position has its twin q words later; positions
close by with equal words propose their distance as a period. Inside highly periodic regions (period
up to t/4) everything looks alike, so nothing is chosen there; the periods this omits join two
neighbouring regions of one period, and are supplied from these. Every proposal is extended word by
word, so only real runs are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from folioflow.llm.words import in_slices, words_of

_DIRECT = 32  # periods below this are found by comparison; a power of two


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _stretch(codes: np.ndarray, a: int, b: int, q: int) -> tuple[int, int]:
    """The widest [a, b) around the given one in which every word equals the one q later."""
    n, step = len(codes) - q, 16
    while b < n:
        to = min(n, b + step)
        differs = np.flatnonzero(codes[b:to] != codes[b + q : to + q])
        b = b + int(differs[0]) if len(differs) else to
        if len(differs):
            break
        step *= 2
    step = 16
    while a > 0:
        to = max(0, a - step)
        differs = np.flatnonzero(codes[to:a] != codes[to + q : a + q])
        a = to + int(differs[-1]) + 1 if len(differs) else to
        if len(differs):
            break
        step *= 2
    return a, b


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class _Runs:
    """Runs found so far in one sequence: the smallest period of each (start, end)."""

    def __init__(self, codes: np.ndarray, least: int):
        self.codes, self.least = codes, least
        self.period: dict[tuple[int, int], int] = {}
        self.reached: dict[int, int] = {}  # by period, how far its last stretch came

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= max(self.least, 2 * period):
            self.period[start, end] = min(period, self.period.get((start, end), period))

    def propose(self, a: int, b: int, period: int) -> None:
        """Words in [a, b) equal those one period later. Proposals of a period come from left to right."""
        if a >= self.reached.get(period, 0):
            a, b = _stretch(self.codes, a, b, period)
            self.reached[period] = b
            self.add(a, b + period, period)


def _short_periods(runs: _Runs) -> None:
    codes = runs.codes
    for q in range(1, min(_DIRECT, len(codes) // 2 + 1)):
        equal = np.zeros(len(codes) - q + 2, np.int8)
        np.equal(codes[:-q], codes[q:], out=equal[1:-1].view(bool))
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        a, b = edges[::2], edges[1::2]
        for at in np.flatnonzero(b - a >= max(q, runs.least - q)):
            runs.add(int(a[at]), int(b[at]) + q, q)


def _from_regions(runs: _Runs, regions: list[tuple[int, int, int]], scale: int) -> Iterator[tuple[int, int, int]]:
    """Periods between 2 and 4 times ``scale`` that lead from one periodic region into the next."""
    codes = runs.codes
    for (p, a, b), (q, c, d) in zip(regions, regions[1:]):
        if p != q or not b - p < c <= b or min(b - a, d - c) < 2 * scale:
            continue
        # Where in the first region its words run as they do at the start of the second.
        shift = next((s for s in range(p) if np.array_equal(codes[a + s : a + s + p], codes[c : c + p])), None)
        if shift is None:
            continue
        # The first of these lies up to one period before the region, which may still meet the second.
        for start in range(a + shift - p, c - 2 * scale + 1, p):
            if c - start < 4 * scale and max(a, start) < (end := min(b, d - (c - start))):
                yield c - start, max(a, start), end


def _long_periods(runs: _Runs, longest: int) -> None:
    codes = runs.codes
    ids, scale = _mix(codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)), 1
    while 4 * scale <= longest:
        if 2 * scale >= _DIRECT:
            proposals = []
            least = ids.copy()
            regions = sorted((p, a, b) for (a, b), p in runs.period.items() if 4 * p <= scale <= b - a)
            for _, a, b in regions:
                least[a : b - scale + 1] = np.iinfo(np.uint64).max
            window = _sliding(least, scale + 1, np.minimum)
            edge = np.zeros(scale, np.uint64)
            chosen = np.flatnonzero(
                (least == _sliding(np.r_[edge, window, edge], scale + 1, np.maximum)) & (least != np.iinfo(np.uint64).max)
            )
            step = 1
            while step < len(chosen):
                distance = chosen[step:] - chosen[:-step]
                near = distance < 4 * scale
                if not near.any():
                    break
                equal = near & (distance >= 2 * scale) & (ids[chosen[step:]] == ids[chosen[:-step]])
                proposals += [(int(distance[i]), int(chosen[i]), int(chosen[i]) + scale) for i in np.flatnonzero(equal)]
                step += 1
            for period, a, b in sorted([*proposals, *_from_regions(runs, regions, scale)]):
                runs.propose(a, b, period)
        ids = _mix(ids[:-scale] * np.uint64(0xD1342543DE82EF95) + ids[scale:])
        scale *= 2


def find_runs(codes: np.ndarray, sizes: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of at least ``least`` words in texts that share no code: rows of start, length and
    period, by start, then period. ``codes`` holds the texts one after another, ``sizes`` their lengths."""
    runs = _Runs(codes, least)
    _short_periods(runs)
    _long_periods(runs, int(sizes.max(initial=0)))
    found = sorted((a, q, b - a) for (a, b), q in runs.period.items())
    return np.array([(a, length, q) for a, q, length in found], np.int64).reshape(-1, 3)


class TextRuns(NamedTuple):
    runs: np.ndarray  # start, length and period, in words
    collapsed: bytes  # the text with each run cut to its first period, words joined by one space


def text_runs(texts: Iterable[str | None], least: int = 12) -> Iterator[TextRuns]:
    """The runs of each text and the text without their repetitions; null counts as empty."""
    for some in in_slices(texts):
        words = [words_of(t) for t in some]
        codes, seen = [], 0
        for own in words:
            code = dict(zip(dict.fromkeys(own), range(seen, seen + len(own))))
            seen += len(code)  # no code occurs in two texts, so no run spans texts
            codes.append(np.fromiter(map(code.__getitem__, own), np.int32, len(own)))
        sizes = np.array([len(w) for w in words], np.int64)
        runs = find_runs(np.concatenate(codes), sizes, least)
        ends = np.cumsum(sizes)
        bounds = np.searchsorted(runs[:, 0], np.r_[0, ends])
        for own, first, a, b in zip(words, ends - sizes, bounds[:-1], bounds[1:]):
            found = runs[a:b] - [first, 0, 0]
            if len(found):
                edges = np.bincount(found[:, 0] + found[:, 2], minlength=len(own) + 1) - np.bincount(
                    found[:, 0] + found[:, 1], minlength=len(own) + 1
                )
                own = [own[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            yield TextRuns(found, b" ".join(own))


def periodic_runs(least: int = 12):
    """A function of a text column: struct of runs (array of start, length and period, in words, by
    start, then period) and collapsed (the text in which each run keeps only its first period).

    Words are separated by ASCII white space and compared exactly. A null or empty text has no runs
    and collapses to an empty one. ``least`` is the least length of a run.
    """
    fields = ("start", "length", "period")

    @F.arrow_udf(f"runs array<struct<{', '.join(f'{f}: long' for f in fields)}>>, collapsed string")
    def runs(text: pa.Array) -> pa.Array:
        results = list(text_runs((t.as_py() for t in text), least))
        flat = np.concatenate([np.zeros((0, 3), np.int64), *(r.runs for r in results)])
        ends = np.cumsum([0, *(len(r.runs) for r in results)]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=fields)
        collapsed = pa.array([r.collapsed for r in results], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), rows), collapsed], names=["runs", "collapsed"])

    return runs
