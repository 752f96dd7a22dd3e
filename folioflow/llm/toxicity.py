"""Toxicity grades from a cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and their opening letters, so inflected forms of a word
that the sample never held still count. One weight per feature is shared by all thresholds between
neighbouring grades: P(grade > k) = sigmoid(score - threshold_k). An L1 penalty leaves only telling
features, so that a long clean text gathers no score from thousands of small weights. The expected
severity is the sum of these probabilities.

Yes/no labels have two grades. A third is drawn from the sample itself: a toxic text in which many
of the words are telling ones is graded more severe than one with few.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.labelled import labelled_sample
from folioflow.llm.words import in_slices

_LETTERS = re.compile(r"[^\W\d_]+")
_STEMS = (4, 7)


def features(text: str) -> set[str]:
    """Distinct lower-case words, their first letters marked with a hyphen, and with two hyphens the
    first letters that several of the words share."""
    words = set(_LETTERS.findall(text.lower()))
    stems = [w[:n] + "-" for n in _STEMS for w in words if len(w) > n]
    found = set(stems)
    if len(found) < len(stems):
        found.update(s + "-" for s, n in Counter(stems).items() if n > 1)
    return found | words


class OrdinalModel(NamedTuple):
    """Weight of each telling feature, and the increasing thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceed(self, texts: list[str]) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold k (column)."""
        known = self.weights.keys()
        scores = np.array([sum(self.weights[f] for f in sorted(known & features(t))) for t in texts], float)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - scores[:, None], -50, 50)))


class Sample(NamedTuple):
    """Features of a sample's texts by number; text i holds numbers[ends[i] - sizes[i] : ends[i]]."""

    names: list[str]
    numbers: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Sample:
        known: dict[str, int] = {}
        numbers = [np.array([known.setdefault(f, len(known)) for f in features(t)], np.int32) for t in texts]
        return Sample(list(known), np.concatenate([np.zeros(0, np.int32), *numbers]), np.array([len(n) for n in numbers], np.int64))


def fit_ordinal(sample: Sample, grades: list[int], l1: float = 5e-4, steps: int = 500, min_texts: int = 5) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by proximal gradient steps.

    Grades are 0, 1, ... in order of severity. Features of fewer than ``min_texts`` texts, and those
    about as frequent in texts of grade 0 as in the others, are left out. A sample without two
    different grades gives a model that calls everything grade 0.
    """
    y = np.array(grades, int)
    if len(set(grades)) < 2:
        return OrdinalModel({}, (50.0,))
    rows = np.repeat(np.arange(len(y)), sample.sizes)
    counts = np.bincount(sample.numbers, minlength=len(sample.names))
    severe = np.bincount(sample.numbers[y[rows] > 0], minlength=len(sample.names))
    part = (y > 0).mean()
    # Telling: more than three standard deviations from the count expected by chance.
    telling = (counts >= min_texts) & (np.abs(severe - part * counts) > 3 * (counts * part * (1 - part)) ** 0.5)
    names = [sample.names[i] for i in np.flatnonzero(telling)]
    used = telling[sample.numbers]
    rows, cols = rows[used], (np.cumsum(telling) - 1)[sample.numbers[used]]
    # Common features get smaller steps, so none of them overshoots.
    step = 4.0 / (1 + np.bincount(cols, minlength=len(names)) ** 0.5)
    k = np.arange(y.max())
    above = (y[:, None] > k).astype(float)
    share = above.mean(0).clip(1e-6, 1 - 1e-6)
    thresholds = np.log((1 - share) / share)
    # Rare grades weigh as much as common ones.
    weight = np.where(above > 0, 0.5 / share, 0.5 / (1 - share)) / len(y)
    w = np.zeros(len(names))
    for _ in range(steps):
        score = np.bincount(rows, weights=w[cols], minlength=len(y))
        p = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        error = weight * (p - above)
        gradient = np.bincount(cols, weights=error.sum(1)[rows], minlength=len(names))
        w -= step * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
        thresholds = np.maximum.accumulate(thresholds + 2.0 * error.sum(0))
    return OrdinalModel({f: float(v) for f, v in zip(names, w) if v}, tuple(map(float, thresholds)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled documents (labels: doc_id, toxic 0/1; docs: doc_id, text)."""
    rows = labelled_sample(docs, labels, "toxic", ["text"], max_rows)
    toxic = np.array([int(r._label) for r in rows], int)
    sample = Sample.of([r.text or "" for r in rows])
    first = fit_ordinal(sample, toxic.tolist())
    telling = np.array([first.weights.get(f, 0) > 0 for f in sample.names], bool)
    ends = np.cumsum(sample.sizes)
    upto = np.r_[0, np.cumsum(telling[sample.numbers])] if len(sample.names) else np.zeros(1, int)
    share = (upto[ends] - upto[ends - sample.sizes]) / (1 + sample.sizes)
    middle = np.median(share[toxic > 0]) if toxic.any() else 0.0
    return fit_ordinal(sample, (toxic + (toxic.astype(bool) & (share > middle))).tolist())


def toxicity_grades(spark: SparkSession, model: OrdinalModel):
    """A function of a text column: struct of severity (expected grade, double), toxic_chance (of a
    grade above 0, double) and grade (the most severe one more likely reached than not, int). Null
    and empty texts hold no features and get what the thresholds alone say."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("severity double, toxic_chance double, grade int")
    def grades(text: pa.Array) -> pa.Array:
        exceed = [shared.value.exceed(some) for some in in_slices(t.as_py() for t in text)]
        p = np.concatenate(exceed) if exceed else np.zeros((0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(p.sum(1)), pa.array(p[:, 0]), pa.array((p >= 0.5).sum(1).astype(np.int32))],
            names=["severity", "toxic_chance", "grade"],
        )

    return grades
