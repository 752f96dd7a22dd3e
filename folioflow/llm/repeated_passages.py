"""Passages that occur more than once in a collection, found with suffix arrays in shards.

Texts are UTF-8 bytes. A byte is repeated if some string of ``length`` bytes that covers it starts at
another place too, in the same document or another one.

Strings that are equal must meet in one shard. Every string is therefore dealt by its anchor, the
piece of it (a third of its length) with the least hash: equal strings have equal anchors. Neighbouring
strings mostly share their anchor, so a document is cut into few ranges of string starts. Only ranges
whose anchor occurs again move on, and equal ranges travel once. A shard puts what differs around an
anchor into suffix arrays by induced sorting; neighbours in order with a common prefix of
``length`` bytes are repeats. The few anchors with too many different surroundings for one array have
their strings counted one by one instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.suffix_sorting import common_prefixes, suffix_array
from folioflow.session import materialise

_BLOCK = 1_000_000  # string starts looked at together
_ARRAY = 500_000  # bytes in a suffix array; larger ones outgrow the processor's cache
_RANDOM = np.random.default_rng(20240907)
_CODES = _RANDOM.integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_TIMES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class _Hashes:
    """Hashes of any stretches of a block of bytes, from sums over its beginnings."""

    def __init__(self, flat: np.ndarray, which: int):
        n = len(flat) + 1
        if which not in _POWERS or len(_POWERS[which][0]) < n:
            times = [np.uint64(_TIMES[which]), np.uint64(pow(_TIMES[which], -1, 1 << 64))]
            _POWERS[which] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(max(n, _BLOCK + 1000), t)]) for t in times)
        up, self.down = _POWERS[which]
        self.sums = np.r_[np.uint64(0), np.cumsum(_CODES[which][flat] * up[: n - 1])]

    def __call__(self, starts, ends) -> np.ndarray:
        down = self.down[starts]
        return _mix((self.sums[ends] - self.sums[starts]) * down)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_ranges(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Ranges of string starts with one anchor: row (place in ``texts``), start, size (bytes from the
    first string's start to the last one's end), anchor and content (hashes)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends, flat = np.cumsum(sizes), np.frombuffer(b"".join(texts), np.uint8)
    piece = max(1, length // 3)
    width = length - piece + 1
    out: dict[str, list[np.ndarray]] = {k: [] for k in ("row", "start", "size", "anchor", "content")}
    for at in range(0, max(0, len(flat) - length + 1), _BLOCK):
        block = flat[at : at + _BLOCK + length - 1]
        n = len(block) - length + 1
        pieces, contents = _Hashes(block, 0), _Hashes(block, 1)
        m = len(block) - piece + 1
        hashes = pieces(slice(0, m), slice(piece, piece + m))
        least = _sliding_least(hashes, width)
        # The rightmost least piece changes when an equal or smaller one comes in or it goes out.
        new = np.r_[True, (least[1:] != least[:-1]) | (hashes[width:] <= least[:-1])]
        row = np.searchsorted(ends, np.arange(at, at + n, dtype=np.int64), side="right") if len(texts) > n else np.repeat(
            np.arange(len(texts)), np.clip(ends, at, at + n) - np.clip(ends - sizes, at, at + n)
        )
        inside = ends[row] >= np.arange(at + length, at + n + length)
        new |= np.r_[True, row[1:] != row[:-1]] | np.r_[True, inside[1:] != inside[:-1]]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, n]) + length - 1
        keep = inside[first]
        first, size = first[keep], size[keep]
        out["row"].append(row[first])
        out["start"].append(first + at - (ends - sizes)[row[first]])
        out["size"].append(size)
        out["anchor"].append(least[first].view(np.int64))
        out["content"].append(contents(first, first + size).view(np.int64))
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}


def repeated_starts(ranges: list[bytes], length: int) -> np.ndarray:
    """Which bytes of the concatenated ranges begin a string that also begins elsewhere in them."""
    joint = np.frombuffer(b"\0".join([*ranges, b""]), np.uint8).astype(np.int16) + np.int16(2)
    ends = np.cumsum([len(r) + 1 for r in ranges]) - 1
    joint[ends] = 1
    text = np.r_[joint, np.int16(0)]
    before, common = common_prefixes(text, suffix_array(text, 258), np.r_[np.repeat(ends, np.diff(np.r_[-1, ends])), len(joint)])
    equal = np.flatnonzero(common >= length)
    found = np.zeros(len(text), bool)
    found[equal] = found[before[equal]] = True
    return np.delete(found[:-1], ends)


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False].view(np.int8)))
    return edges[::2], edges[1::2]


_PLACE = "doc_id long, tie int, start int, size int"
_PARTS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def _bytes_of(column: pa.Array) -> Iterator[bytes]:
    return (t or b"" for t in column.cast(pa.binary()).to_pylist())


def _slices(texts: Iterable[bytes], most: int = 4_000_000) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _ranges(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(_bytes_of(batch["text"])):
                r = anchored_ranges(texts, length)
                rows = batch.slice(at, len(texts)).select(["doc_id", "tie"]).take(pa.array(r["row"]))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(r[k].astype(np.int32)) for k in ("start", "size")), pa.array(r["anchor"]), pa.array(r["content"])],
                    names=["doc_id", "tie", "start", "size", "anchor", "content"],
                )

    return docs.mapInArrow(cut, f"{_PLACE}, anchor long, content long")


def _cut_out(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of ``places`` (anchor, content, copied and a place), read from their documents."""
    wanted = places.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("anchor", "content", "copied", "start", "size")).alias("places"))
    there = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.tie") == F.col("w.tie"))
    pieces = F.transform("places", lambda p: p.withField("bytes", F.substring(F.col("raw"), p["start"] + 1, p["size"])).dropFields("start"))
    joined = docs.alias("d").join(wanted.alias("w"), there).select("places", F.encode("text", "UTF-8").alias("raw"))
    return joined.select(F.inline(pieces))


def _repeats_in_arrays(pieces: DataFrame, length: int) -> DataFrame:
    """Ranges of string starts [a, b) within each piece that also begin elsewhere around its anchor."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def results() -> pa.RecordBatch:
            found = repeated_starts([p["bytes"] for p in held], length)
            parts, at = [], 0
            for p in held:
                a, b = _runs(found[at : at + p["size"]])
                parts.append([{"a": int(x), "b": int(y)} for x, y in zip(a, b)])
                at += p["size"]
            return pa.RecordBatch.from_arrays(
                [pa.array([p["anchor"] for p in held], pa.int64()), pa.array([p["content"] for p in held], pa.int64()), pa.array(parts, _PARTS)],
                names=["anchor", "content", "parts"],
            )

        for batch in batches:
            for piece in batch.to_pylist():
                key = piece["anchor"], piece["content"]
                if key == last:  # equal rows of documents each give it
                    continue
                if size >= _ARRAY and key[0] != last[0]:
                    yield results()
                    held, size = [], 0
                held.append(piece)
                size, last = size + piece["size"], key
        if held:
            yield results()

    dealt = pieces.select("anchor", "content", "size", "bytes").repartition("anchor").sortWithinPartitions("anchor", "content")
    return dealt.mapInArrow(sort, "anchor long, content long, parts array<struct<a:int,b:int>>")


def _repeats_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """As ``_repeats_in_arrays``, by counting every string of the pieces."""
    string = F.expr(f"substring(bytes, a + 1, {length})")
    each = pieces.select("anchor", "content", "bytes", F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("a")).select(
        "anchor", "content", "a", F.sha2(string, 256).alias("string")
    )
    again = each.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return each.join(again, "string", "left_semi").groupBy("anchor", "content").agg(
        F.collect_list(F.struct("a", (F.col("a") + 1).alias("b"))).alias("parts")
    )


def repeated_spans(docs: DataFrame, length: int = 200, max_texts: int = 5_000) -> DataFrame:
    """Documents (doc_id, tie) that hold repeated strings, with the ranges [a, b) of their starts.

    ``docs`` has doc_id long, tie int and text; rows equal in doc_id and tie are one document.
    ``max_texts`` is the number of different surroundings of one anchor that a suffix array takes.
    """
    count = F.count(F.lit(1))
    ranges = _ranges(docs, length)
    shared = ranges.groupBy("anchor").agg(count.alias("n")).filter("n > 1").select("anchor")
    found = materialise(ranges.join(shared, "anchor", "left_semi"), "shared-anchors")
    place = F.struct("doc_id", "tie", "start", "size")
    each = found.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    each = materialise(each.select("anchor", "content", "first.*", (F.col("first") != F.col("last")).alias("copied")), "anchored-texts")
    several = each.groupBy("anchor").agg(count.alias("texts")).filter("texts > 1")
    pieces = materialise(_cut_out(docs, each.join(several.select("anchor"), "anchor", "left_semi")), "anchored-bytes")
    crowded = several.filter(F.col("texts") > max_texts).select("anchor")
    parts = _repeats_in_arrays(pieces.join(crowded, "anchor", "left_anti"), length).union(
        _repeats_one_by_one(pieces.join(crowded, "anchor", "left_semi").dropDuplicates(["anchor", "content"]), length)
    )
    whole = F.array(F.struct(F.lit(0).alias("a"), (F.col("size") - (length - 1)).alias("b")))
    known = each.filter("copied").select("anchor", "content", whole.alias("parts")).union(
        parts.join(each.filter("copied"), ["anchor", "content"], "left_anti").filter(F.size("parts") > 0)
    )
    spans = found.join(known, ["anchor", "content"]).select(
        "doc_id", "tie", F.transform("parts", lambda p: F.struct((p["a"] + F.col("start")).alias("a"), (p["b"] + F.col("start")).alias("b"))).alias("parts")
    )
    return spans.groupBy("doc_id", "tie").agg(F.flatten(F.collect_list("parts")).alias("starts"))


def remove_repeated_passages(docs: DataFrame, length: int = 200, max_texts: int = 5_000) -> DataFrame:
    """Remove every byte of a text that lies in a string of ``length`` bytes found more than once.

    ``docs`` has doc_id and text. Returns doc_id, n_bytes, removed (array of the maximal removed spans,
    struct of start and end in bytes) and kept (binary, the bytes left over; cutting can split a
    character). All copies of a passage go, the first one included. A null text counts as empty, a
    text shorter than ``length`` is left as it is, and rows equal in doc_id and text are one document.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tie"), "text")
    spans = materialise(repeated_spans(keyed, length, max_texts), "repeated-spans")

    @F.arrow_udf("n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    def cut(text: pa.Array, starts: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for raw, found in zip(_bytes_of(text), starts):
            sizes.append(len(raw))
            if not found.is_valid:
                removed.append([])
                kept.append(raw)
                continue
            a, b = (found.values.field(k).to_numpy() for k in range(2))
            edges = np.bincount(a, minlength=len(raw) + 1) - np.bincount(b + length - 1, minlength=len(raw) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            removed.append([{"start": int(x), "end": int(y)} for x, y in zip(*_runs(gone))])
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["n_bytes", "removed", "kept"])

    there = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.tie") == F.col("s.tie"))
    joined = keyed.alias("d").join(spans.alias("s"), there, "left")
    return joined.select("d.doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
