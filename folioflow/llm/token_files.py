"""Token ids in flat binary files, ordered by document id.

Each file set holds the documents of one range of ids:

* ``<name>.bin``: token ids one after another, little-endian unsigned integers (16 bits if the
  vocabulary allows, else 32);
* ``<name>.idx``: where each document starts within ``.bin`` (in ids), plus the end, as 64-bit integers;
* ``<name>.doc``: the document ids as 64-bit integers, the smallest integer standing for null.

A manifest table lists the file sets with the number of ids in all files before each of them (a
prefix sum over the files' totals), so any document's place in the whole corpus is known. Only
files named in the manifest count: a task that is run again writes new names.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow.llm.words import in_slices
from folioflow.session import materialise, new_work_dir
from folioflow.sources.files import pyarrow_filesystem

NULL_ID = np.iinfo(np.int64).min
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
_SPACE = r"\t-\r \x85\xa0"
_LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
# The split of byte-level tokenizers, for texts in Latin-1.
_LATIN_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


class ByteLevelEncoder:
    """The tokenizers library for byte-level files, with the ids of words met before kept at hand."""

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.max_words = max_words

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a text: a line break always stands alone between two words that
        hold no white space but a leading blank."""
        joint = [w for w in words if not w.isspace()]
        for at in range(0, len(joint), 5000):
            some = joint[at : at + 5000]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n" + "\n".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            starts = np.flatnonzero(ids == self.line_break) + 1
            ends = np.r_[starts[1:] - 1, len(ids)] * self.dtype.itemsize
            flat = ids.tobytes()
            self.known.update((w, flat[a:b]) for w, a, b in zip(some, (starts * self.dtype.itemsize).tolist(), ends.tolist()))
        spaces = [w for w in words if w.isspace()]
        self.known.update(zip(spaces, self._ids(spaces)))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text in the file's number format."""
        for some in in_slices(texts):
            simple = [not _BEYOND_LATIN.search(t) and not any(s in t for s in self.special) for t in some]
            words = [_LATIN_WORD.findall(t) if ok else None for t, ok in zip(some, simple)]
            if len(self.known) > self.max_words:
                self.known.clear()
            self._learn(list(set().union(*filter(None, words)).difference(self.known)))
            whole = iter(self._ids([t for t, ok in zip(some, simple) if not ok]))
            for w in words:
                yield next(whole) if w is None else b"".join(map(self.known.__getitem__, w))


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files and return their manifest.

    Every text is encoded whole (null as empty) and closed with ``end_id``. Documents are stored in
    ascending order of doc_id, null first, equal ids by their text's hash. ``folder`` must be
    shared storage; by default a new one is made under the session's checkpoint folder. The
    manifest has: part int, path, width (bytes per id), n_docs, n_tokens, base (ids in earlier
    files). An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tie.alias("tie"))
    ranged = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(model.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        fs, root = pyarrow_filesystem(folder)
        path, ids, counts, out = f"{root}/{part:06d}-{uuid.uuid4().hex}", [], [], None
        for batch in batches:
            if out is None and batch.num_rows:
                fs.create_dir(root, recursive=True)
                out = fs.open_output_stream(f"{path}.bin")
            ids.append(batch["doc_id"].fill_null(NULL_ID).to_numpy())
            for text_ids in encoder.encode(t.as_py() for t in batch["text"]):
                out.write(text_ids + end)
                counts.append(len(text_ids + end) // encoder.dtype.itemsize)
        if out is None:
            return
        out.close()
        starts = np.r_[0, np.cumsum(counts)].astype("<i8")
        for suffix, values in ((".idx", starts), (".doc", np.concatenate(ids).astype("<i8"))):
            with fs.open_output_stream(path + suffix) as f:
                f.write(values.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{
                "part": part, "path": f"{folder}/{os.path.basename(path)}", "width": encoder.dtype.itemsize,
                "n_docs": len(counts), "n_tokens": int(starts[-1]),
            }],
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    written = materialise(
        ranged.mapInArrow(write, "part int, path string, width int, n_docs long, n_tokens long"), "token-manifest"
    )
    # One row per file, so the running total is small however large the corpus is.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(uri: str, dtype: str) -> np.ndarray:
    """A file's numbers: memory-mapped on a mounted folder, else read from the remote store."""
    fs, path = pyarrow_filesystem(uri)
    if fs.type_name == "local":
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_files(manifest: DataFrame, batch_tokens: int = 2_000_000) -> DataFrame:
    """Documents read back from the files: doc_id, start (ids of all documents before it), n_tokens
    and ids (binary, little-endian unsigned 32-bit integers)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            tokens = _mapped(f"{entry['path']}.bin", f"<u{entry['width']}")
            starts, docs = _mapped(f"{entry['path']}.idx", "<i8"), _mapped(f"{entry['path']}.doc", "<i8")
            at = 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + batch_tokens, side="right")) - 1)
                bounds = starts[at : to + 1]
                some = docs[at:to]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some, mask=some == NULL_ID),
                        pa.array(bounds[:-1] + entry["base"]),
                        pa.array(np.diff(bounds)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    ],
                    schema=schema,
                )
                at = to

    # A fixed number of tasks: the manifest is so small that Spark would read all files in one.
    spread = manifest.select("path", "width", "base").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
