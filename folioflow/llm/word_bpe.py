"""Byte-pair encoding and decoding of whole texts with numpy merge rounds.

The tokenizer file supplies normalisation, pre-tokenisation, vocabulary and merges. The merges
themselves run here, for many words at once: the symbols of all words lie in one flat array, every
neighbouring pair is looked up by binary search over the sorted keys of the merge table, and each
round merges the lowest-ranked pair of every word. Words that no pair of theirs can merge leave
the array.

The same words come up again and again, so each task keeps the ids of words that it has met and
sends only new ones through the merge rounds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.words import in_slices

# Words of a lower-cased text in Latin-1, as the tokenizer's own pattern finds them: contractions,
# letters, single digits, other marks. Latin-1 texts are already in composed form.
_LETTER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
_LATIN_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^\t-\r \x85\xa0{_LETTER}{_DIGIT}]+"
)
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
_NO_RANK = np.iinfo(np.int64).max


class MergeTable:
    """Merge rules as sorted pair keys with their ranks and results."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ", 1) for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.width = max(vocab.values(), default=0) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        # If every merge that uses a token comes after those that make it, all occurrences of a
        # pair can merge in one round; otherwise only the first one of each word may.
        first_use = np.full(self.width, len(pairs), np.int64)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.all_at_once = bool((first_use[made] > np.arange(len(pairs))).all())

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (a huge number where no rule fits) and the token it merges into."""
        if not len(self.keys):
            return np.full(len(left), _NO_RANK), np.zeros(len(left), np.int64)
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK), self.made[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given one after another with their lengths (at least
        1). Returns the final symbols, word by word in the order given, and the new lengths."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_words = [], []
        # Rank and result of the pair that begins at each symbol. A merge changes only the pairs next to it.
        rank, made = np.full(len(symbols), _NO_RANK), np.zeros(len(symbols), np.int64)
        fresh = np.flatnonzero(word[:-1] == word[1:])
        while len(symbols):
            rank[fresh], made[fresh] = self.find(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            over = best == _NO_RANK
            if over.any():
                done_symbols.append(symbols[over])
                done_words.append(word[over])
                live = ~over
                symbols, word, rank, made, best = symbols[live], word[live], rank[live], made[live], best[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            if self.all_at_once:
                # In a run such as "aaaa", where hits overlap, every second one merges.
                run = np.flatnonzero(np.r_[True, np.diff(hits) != 1])
                nth = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
                hits = hits[nth % 2 == 0]
            else:
                hits = hits[np.r_[True, word[hits][1:] != word[hits][:-1]]]
            symbols[hits] = made[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            hits = hits - np.arange(len(hits))  # each earlier merge took one symbol away
            rank[hits] = _NO_RANK
            fresh = np.r_[hits[hits > 0] - 1, hits[hits < len(word) - 1]]
            fresh = fresh[word[fresh] == word[fresh + 1]]
        if not done_symbols:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary of a byte-level
    tokenizer: printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file (given as its JSON text)."""

    def __init__(self, tokenizer_json: str, max_words: int = 300_000):
        spec = json.loads(tokenizer_json)
        self.tokenizer_json = tokenizer_json
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.table = MergeTable(vocab, spec["model"]["merges"])
        self.byte_ids = np.array([vocab[s] for s in _byte_symbols()], np.int64)
        self.last_byte_ids = np.array([vocab[s + suffix] for s in _byte_symbols()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.max_words = max_words

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        ids, counts = [], []
        for some in in_slices(texts):
            words = [self._words(t) for t in some]
            if len(self.known) > self.max_words:
                self.known.clear()
            self.known.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
            self._learn(list(set().union(*words).difference(self.known)))
            for text in words:
                ids.append(b"".join(map(self.known.__getitem__, text)))
                counts.append(len(ids[-1]) // 4)
        return np.frombuffer(b"".join(ids), np.int32), np.array(counts, np.int64)

    @cached_property
    def tokenizer(self):
        """The tokenizers library's own tokenizer, for texts beyond Latin-1."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def _words(self, text: str) -> list[str]:
        """Normalised words of a text, with special tokens as they stand."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self._plain_words(p))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if text.isascii() or not _BEYOND_LATIN.search(text):
            return _LATIN_WORD.findall(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, words: list[str]) -> None:
        """Merge new words and keep their ids."""
        if not words:
            return
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw], np.int64)
        flat = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.byte_ids[flat]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.last_byte_ids[flat[last]]
        merged, lengths = self.table.merge(symbols, lengths)
        ids, ends = merged.astype(np.int32).tobytes(), np.cumsum(lengths) * 4
        starts = ends - lengths * 4
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, starts.tolist(), ends.tolist()))


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> WordBpe:
    return WordBpe(tokenizer_json)


@lru_cache(maxsize=2)
def _token_names(tokenizer_json: str) -> pa.Array:
    spec = json.loads(tokenizer_json)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)])


def decode_ids(ids: pa.Array, names: pa.Array, slice_rows: int = 500) -> pa.Array:
    """Each list of ids as its tokens' texts joined by spaces, which is what a tokenizer file without
    a decoder asks for."""
    parts = [pa.array([], pa.string())]
    for at in range(0, len(ids), slice_rows):
        some = ids.slice(at, slice_rows)
        lengths = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
        tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), names.take(some.flatten()))
        parts.append(pc.if_else(some.is_valid(), pc.binary_join(tokens, " "), None))
    return pa.concat_arrays(parts)


def word_bpe(spark: SparkSession, tokenizer_file: str):
    """Functions ``(encode, decode)`` over columns for the tokenizer in ``tokenizer_file``.

    ``encode(text)`` gives the ids (array<int>) of each whole text, without added special tokens;
    special tokens that a text spells out become their ids. Null and blank texts give an empty
    array. ``decode(ids)`` gives the tokens back as text; null ids stay null.

    The file is read once here and sent to the tasks (a tokenizer has a fixed size of a few
    megabytes), so workers need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        ids, counts = _loaded(model.value).encode(t.as_py() for t in text)
        ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, _token_names(model.value))

    return encode, decode


def ids_digest(ids: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the decimal ids joined by single spaces."""
    col = F.col(ids) if isinstance(ids, str) else ids
    return F.sha2(F.array_join(col.cast("array<string>"), " "), 256)
