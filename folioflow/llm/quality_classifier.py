"""Document quality by co-training a text view and a metadata view.

Each view has a small logistic model of its own: one sees only what the text looks like (case,
repetition, marks, word lengths), the other only the record about it (source, language, length).
They start from the labelled documents. In every round each view labels the unlabelled documents it is
most sure of, and the other view learns from them. At the end both are calibrated on held-out labels and
their log-odds are combined, so a view that says little weighs little.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.labelled import labelled_sample, unlabelled_sample
from folioflow.llm.words import in_slices

METADATA = ["source", "lang", "n_chars"]
_SOURCE_SLOTS, _LANG_SLOTS = 64, 16


def text_features(texts: Iterable[str | None]) -> np.ndarray:
    """One row per text with shares between 0 and 1, or logs of counts; all zero for an empty text."""
    rows = []
    for text in (t for some in in_slices(texts) for t in some):
        words = text.split()
        n, size = len(words), len(text)
        if not n:
            rows.append([0.0] * 14)
            continue
        lines = [x for x in text.split("\n") if x.strip()]
        pairs = len(set(zip(words, words[1:])))
        same = sum(map(str.__eq__, words, words[1:]))
        marks = [text.count(c) / n for c in "|!*#"]
        upper = sum(map(str.isupper, words)) / n
        rows.append([
            np.log1p(n), len(set(words)) / n, pairs / n, same / n, upper, *(min(m, 3) for m in marks),
            min(sum(map(text.count, "$%&<>{}=")) / n, 3), min((text.count(".") + text.count(",")) / n, 3),
            min(size / n / 20, 3), len(set(lines)) / len(lines), sum(map(text.count, "0123456789")) / size,
        ])
    return np.array(rows, float).reshape(-1, 14)


def metadata_features(source: Iterable, lang: Iterable, n_chars: Iterable) -> np.ndarray:
    """Source and language as hashed indicators, the recorded length in steps; nulls have their own slots."""
    rows = []
    for s, l, n in zip(source, lang, n_chars):
        row = np.zeros(_SOURCE_SLOTS + _LANG_SLOTS + 16)
        row[zlib.crc32(str(s).encode("utf-8", "surrogatepass")) % _SOURCE_SLOTS] = 1
        row[_SOURCE_SLOTS + zlib.crc32(str(l).encode("utf-8", "surrogatepass")) % _LANG_SLOTS] = 1
        known = n is not None and n == n and n >= 0
        row[_SOURCE_SLOTS + _LANG_SLOTS + (min(int(np.log2(n + 1)), 14) if known else 15)] = 1
        rows.append(row)
    return np.array(rows).reshape(-1, _SOURCE_SLOTS + _LANG_SLOTS + 16)


class View(NamedTuple):
    """Logistic model over standardised features (with squares, so a middling value can be best)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return _expand((x - self.mean) / self.scale) @ self.weights


def _expand(z: np.ndarray) -> np.ndarray:
    z = np.clip(z, -6, 6)
    return np.c_[np.ones(len(z)), z, z**2]


def _newton(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        change = np.linalg.solve(hessian, gradient)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def _fit_view(x: np.ndarray, y: np.ndarray) -> View:
    mean, scale = x.mean(0), x.std(0) + 1e-3
    return View(mean, scale, _newton(_expand((x - mean) / scale), y, 1.0))


class QualityModel(NamedTuple):
    text: View | None
    metadata: View | None
    combine: np.ndarray  # weights of: 1, the text view's log-odds, the metadata view's log-odds

    def chance(self, text_x: np.ndarray, metadata_x: np.ndarray) -> np.ndarray:
        """Chance that each document is good; 1 where the sample had no two kinds of labels."""
        if self.text is None:
            return np.ones(len(text_x))
        views = np.c_[np.ones(len(text_x)), self.text.score(text_x), self.metadata.score(metadata_x)]
        return 1 / (1 + np.exp(-np.clip(views @ self.combine, -30, 30)))


def co_train(text_x: np.ndarray, metadata_x: np.ndarray, y: np.ndarray, rounds: int = 5, held_share: float = 0.3) -> QualityModel:
    """Co-train on rows labelled 0 or 1 and a pool of unlabelled ones (-1). A share of the labels is held
    out for calibration; all others are the seed."""
    pool = y < 0
    held = ~pool & (np.cumsum(~pool) > (1 - held_share) * (~pool).sum())
    seed = ~pool & ~held
    if min(len(set(y[seed])), len(set(y[held]))) < 2:
        return QualityModel(None, None, np.zeros(3))
    views = [text_x, metadata_x]
    # What each view has to learn from: the seed, and later what the other view is sure of.
    known = [np.where(seed, y, -1) for _ in views]
    base = y[seed].mean()
    for _ in range(rounds):
        models = [_fit_view(x[k >= 0], k[k >= 0]) for x, k in zip(views, known)]
        for me, other in ((0, 1), (1, 0)):
            score = models[me].score(views[me])
            free = np.flatnonzero(pool & (known[other] < 0))
            quota = max(1, int(pool.sum() / (2 * rounds)))
            order = free[np.argsort(score[free], kind="stable")]
            # Sure means at least 95% by the view's own reckoning, in the seed's proportions.
            bad, good = order[: round(quota * (1 - base))], order[::-1][: round(quota * base)]
            known[other][bad[score[bad] < -3]] = 0
            known[other][good[score[good] > 3]] = 1
    models = [_fit_view(x[k >= 0], k[k >= 0]) for x, k in zip(views, known)]
    scores = np.c_[np.ones(held.sum()), models[0].score(text_x[held]), models[1].score(metadata_x[held])]
    combine, used = np.zeros(3), [0, 1, 2]
    while True:  # a view whose score points the wrong way on held-out labels has no say
        combine[:] = 0
        combine[used] = _newton(np.clip(scores[:, used], -30, 30), y[held], 1.0)
        wrong = [i for i in used[1:] if combine[i] < 0]
        if not wrong:
            return QualityModel(models[0], models[1], combine)
        used = [i for i in used if i not in wrong]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents (labels: doc_id, quality 0/1) and as many unlabelled ones."""
    text_x, metadata_x, y = [], [], []
    for sample in (labelled_sample, unlabelled_sample):
        rows = sample(docs, labels, "quality", ["text", *METADATA], max_rows)
        text_x.append(text_features(r.text for r in rows))
        metadata_x.append(metadata_features(*([r[c] for r in rows] for c in METADATA)))
        y += [int(r._label) if sample is labelled_sample else -1 for r in rows]
    return co_train(np.concatenate(text_x), np.concatenate(metadata_x), np.array(y, int))


def quality_chance(spark: SparkSession, model: QualityModel):
    """A function of (text, source, lang, n_chars): the chance that a document is good, never null."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(shared.value.chance(text_features(text), metadata_features(source, lang, n_chars)))

    return chance
