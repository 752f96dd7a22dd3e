"""Suffix arrays by induced sorting, and permuted longest common prefixes.

A suffix is of type S if it is smaller than the next one, else of type L. Leftmost S suffixes (LMS)
start each descent's turn upwards. Sorting them sorts all: the L suffixes follow from them in one
pass over the buckets of first symbols, the S suffixes from the L ones in a pass backwards. The LMS
suffixes themselves are sorted by naming the pieces between them, which the same two passes put in
order, and by sorting the shorter string of names in the same way.
"""

from __future__ import annotations

import numpy as np

_FEW_SYMBOLS = 512


def _types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are of type S; the last one is."""
    n = len(text)
    smaller, differs = text[:-1] < text[1:], text[:-1] != text[1:]
    # A symbol equal to the next one takes the type of the first that differs.
    at = np.where(differs, np.arange(n - 1), n)
    at = np.minimum.accumulate(at[::-1])[::-1]
    return np.r_[smaller[at], True]


def _spread_by_bucket(text, wanted, after, after_ends, n_symbols):
    own_sizes = np.bincount(text[wanted], minlength=n_symbols)
    ends = np.cumsum(own_sizes)
    free = ends - own_sizes
    out = np.empty(int(ends[-1]), np.int64)

    def put(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before]]
        if len(before):
            symbols = text[before]
            order = np.argsort(symbols, kind="stable")
            symbols = symbols[order]
            sizes = np.bincount(symbols, minlength=n_symbols)
            out[np.arange(len(order)) + (free - np.cumsum(sizes) + sizes)[symbols]] = before[order]
            np.add(free, sizes, out=free)

    begin, after_begin = 0, 0
    for symbol in range(n_symbols):
        done = begin
        while done < free[symbol]:
            now, done = done, int(free[symbol])
            put(out[now:done])
        if after_ends[symbol] > after_begin:
            put(after[after_begin : after_ends[symbol]])
        begin, after_begin = int(ends[symbol]), int(after_ends[symbol])
    return out, ends


def _spread_one_by_one(text, wanted, after, after_ends, n_symbols):
    sizes = np.bincount(text[wanted], minlength=n_symbols)
    ends = np.cumsum(sizes)
    free = (ends - sizes).tolist()
    out = [0] * int(ends[-1])
    # The symbol before each suffix if that one is wanted, else -1.
    symbol_before = np.r_[-1, np.where(wanted[:-1], text[:-1], -1)]
    before_after = symbol_before[after].tolist()
    symbol_before, after = symbol_before.tolist(), after.tolist()
    begin = after_begin = 0
    for symbol, (end, after_end) in enumerate(zip(ends.tolist(), after_ends.tolist())):
        for at in range(begin, end):
            suffix = out[at]
            s = symbol_before[suffix]
            if s >= 0:
                out[free[s]] = suffix - 1
                free[s] += 1
        for at in range(after_begin, after_end):
            s = before_after[at]
            if s >= 0:
                out[free[s]] = after[at] - 1
                free[s] += 1
        begin, after_begin = end, after_end
    return np.array(out, np.int64), ends


def _induce(text: np.ndarray, is_s: np.ndarray, lms: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """L suffixes and S suffixes (without the last) in the order that follows from that of ``lms``,
    which is grouped by first symbol. Each comes with the symbols' ends; S suffixes run downwards."""
    spread = _spread_by_bucket if n_symbols <= _FEW_SYMBOLS else _spread_one_by_one
    larger, ends = spread(text, ~is_s, lms, np.cumsum(np.bincount(text[lms], minlength=n_symbols)), n_symbols)
    rest = is_s.copy()
    rest[-1] = False
    sizes = np.diff(np.r_[0, ends])[::-1]
    mirrored = (n_symbols - 1 - text).astype(text.dtype)
    smaller, _ = spread(mirrored, rest, larger[::-1], np.cumsum(sizes), n_symbols)
    return larger, smaller


def _names(text: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Numbers for pieces in sorted order, equal for equal pieces."""
    a, b = starts[:-1], starts[1:]
    same = length[:-1] == length[1:]
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + at] == text[b[open_] + at]
        same[open_[~equal]] = False
        at += 1
        open_ = open_[equal]
        open_ = open_[length[open_] > at]
    return np.r_[0, np.cumsum(~same)]


def suffix_array(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds integers below ``n_symbols`` and ends with its
    only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    is_s = _types(text)
    is_lms = np.r_[False, is_s[1:] & ~is_s[:-1]]
    lms = np.flatnonzero(is_lms)
    if len(lms) > 1:
        _, smaller = _induce(text, is_s, lms[np.argsort(text[lms], kind="stable")], n_symbols)
        pieces = np.r_[n - 1, smaller[::-1][is_lms[smaller[::-1]]]]
        number = np.empty(n, np.int64)
        number[lms] = np.arange(len(lms))
        length = np.r_[np.diff(lms) + 1, 1]
        name = np.empty(len(lms), np.int64)
        name[number[pieces]] = named = _names(text, pieces, length[number[pieces]])
        lms = pieces if named[-1] == len(lms) - 1 else lms[suffix_array(name, int(named[-1]) + 1)]
    larger, smaller = _induce(text, is_s, lms, n_symbols)
    # In each bucket the L suffixes come first.
    out = np.empty(n, np.int64)
    out[0] = n - 1
    large, small = text[larger], text[smaller[::-1]]
    n_small = np.cumsum(np.bincount(small, minlength=n_symbols))
    n_large = np.cumsum(np.bincount(large, minlength=n_symbols))
    out[1 + np.arange(len(large)) + np.r_[0, n_small][large]] = larger
    out[1 + np.arange(len(small)) + n_large[small]] = smaller[::-1]
    return out


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix just before it in order and how many symbols both share.

    ``ends`` gives for each position the end of the stretch it lies in, beyond which nothing counts.
    A position whose left neighbour equals that of its predecessor shares one symbol less than that
    neighbour does, so only the others are compared.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = n - 1
    compared = np.r_[True, (text[:-1][: n - 1] != text[before[1:] - 1]) | (before[1:] == 0) | (ends[1:] != ends[:-1])]
    at = np.flatnonzero(compared)
    common = np.zeros(len(at), np.int64)
    most = ends[at] - at
    width = 8 // text.itemsize
    padded = np.r_[text, np.zeros(width, text.dtype)]
    packed = np.lib.stride_tricks.as_strided(padded[:width].view(np.uint64), (n + 1,), (text.itemsize,))
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        i = at[open_] + common[open_]
        j = np.minimum(before[at[open_]] + common[open_], n)
        equal = packed[i] == packed[j]
        common[open_[equal]] += width
        stopped = open_[~equal]
        x, y = at[stopped] + common[stopped], np.minimum(before[at[stopped]] + common[stopped], n)
        more = np.ones(len(stopped), bool)
        for k in range(width - 1):
            more &= padded[np.minimum(x + k, n)] == padded[np.minimum(y + k, n)]
            common[stopped] += more
        open_ = open_[equal]
        open_ = open_[common[open_] < most[open_]]
    common = np.minimum(common, most)
    places = np.arange(n)
    last = np.maximum.accumulate(np.where(compared, places, 0))
    value = np.zeros(n, np.int64)
    value[at] = common
    return before, np.maximum(value[last] - (places - last), 0)
