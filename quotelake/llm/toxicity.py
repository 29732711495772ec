"""Toxicity grades by cumulative-link ordinal regression on sparse features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.features import DIMENSIONS, Remembered, fit_logistic, hash_feature

#: Texts are graded passage by passage, so that an attack in a long text counts.
PASSAGE_WORDS = 50
#: Lengths of word beginnings that are features beside the whole word; they
#: carry over to forms of a word that no labelled text has.
STEMS = (4, 5, 6)
#: Pull on every weight towards zero, which ordinary words don't withstand.
SPARSITY = 0.02
#: Documents of at least this expected severity are rejected. One clear attack
#: is enough for it; ordinary texts stay far below.
REJECT_FROM = 0.05

_WORD = re.compile(r"[^\W_]+")


def word_features(word: str) -> list[int]:
    """Places of a lower-cased word and its beginnings in the weights."""
    return [hash_feature(part) % DIMENSIONS for part in (word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n))]


def passages(text: str | None) -> list[set[str]]:
    """The distinct words of each passage; one empty passage if there are none."""
    words = _WORD.findall(text.lower()) if text else []
    return [set(words[at : at + PASSAGE_WORDS]) for at in range(0, len(words), PASSAGE_WORDS)] or [set()]


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(strength - thresholds[k]), where the strength of
    a passage is the sum of its words' weights, the same for every threshold.
    No weight is negative: harmless words don't make up for an attack.
    ``grades`` are the learned grades, ascending."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def strength(self, word: str) -> float:
        return float(self.weights[word_features(word)].sum())

    def expected(self, strengths: np.ndarray) -> np.ndarray:
        """Expected grade for each strength."""
        above = _sigmoid(strengths[:, None] - self.thresholds)
        return self.grades[0] + above @ np.diff(self.grades) if self.grades else np.zeros(len(strengths))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(texts: list[str], grades: list[float], epochs: int = 4, rate: float = 1.0) -> OrdinalModel:
    """Fit the shared weights by AdaGrad, then place the thresholds.

    A text's grade is taught to its strongest passage so far, since the rest
    of a toxic text may be harmless. With fewer than two grades there is
    nothing to learn and every text gets the only one, or 0.
    """
    levels = sorted(set(grades))
    thresholds = np.linspace(2.0, 3.0, max(len(levels) - 1, 0))
    weights, squares, threshold_squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-3), np.full(len(thresholds), 1.0)
    features = Remembered(word_features)
    rows = [[np.array([i for w in sorted(p) for i in features[w]], np.int32) for p in passages(text)] for text in texts]
    above = np.array([[grade > level for level in levels[:-1]] for grade in grades], dtype=float)
    draw = np.random.default_rng(0)
    for _ in range(epochs if len(levels) > 1 else 0):
        for i in draw.permutation(len(rows)):
            strengths = [weights[passage].sum() for passage in rows[i]]
            best = int(np.argmax(strengths))
            slope = _sigmoid(strengths[best] - thresholds) - above[i]
            passage, step = np.unique(rows[i][best]), slope.sum()
            squares[passage] += step**2
            moved = weights[passage] - rate * (step + SPARSITY) / np.sqrt(squares[passage] * max(len(passage), 1))
            weights[passage] = np.maximum(moved, 0)
            threshold_squares += slope**2
            thresholds = np.sort(thresholds + rate * slope / np.sqrt(threshold_squares))
    if len(levels) > 1:
        strengths = np.array([max(weights[passage].sum() for passage in row) for row in rows])
        scale, thresholds = _place_thresholds(strengths, above > 0)
        weights *= scale
    return OrdinalModel([float(level) for level in levels], weights.astype(np.float32), thresholds)


def _place_thresholds(strengths: np.ndarray, above: np.ndarray) -> tuple[float, np.ndarray]:
    """The scale of all strengths and the thresholds under which the grades
    are likeliest: one logistic curve per threshold, with a common slope."""
    texts, steps = above.shape
    inputs = np.column_stack([np.tile(strengths, steps), -np.repeat(np.eye(steps), texts, axis=0)])
    scale, *thresholds = fit_logistic(inputs, above.T.ravel())
    return max(scale, 0.0), np.sort(thresholds)


def severity(text: Column, model: OrdinalModel) -> Column:
    """Expected severity of a whole text: that of its worst passage.

    Null, empty and wordless texts have no evidence, so they get what the
    thresholds alone say, which is close to the lowest grade.
    """

    @F.pandas_udf("double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        strength = Remembered(model.strength)
        for texts in batches:
            worst = [max(sum(map(strength.__getitem__, words)) for words in passages(text)) for text in texts]
            yield pd.Series(model.expected(np.array(worst, dtype=float)))

    return grade(text)
