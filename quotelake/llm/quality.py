"""Text quality by naive Bayes support vectors over n-gram indicators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.features import DIMENSIONS, Remembered, fit_logistic, hash_feature

#: Documents scored below this are rejected.
ACCEPT_FROM = 0.7
FOLDS = 3

_LETTERS = re.compile(r"[^\W\d_]+")
_REPEATS = re.compile(r"(.)\1+")


def shape(word: str) -> str:
    """How a word is written: letters become A, Aa or a, digits 0, and
    repeated marks are shortened to two."""
    word = _LETTERS.sub(lambda run: "a" if run[0].islower() else "A" if run[0].isupper() else "Aa", word)
    return _REPEATS.sub(r"\1\1", re.sub(r"\d+", "0", word))


def _hashes(word: str) -> int:
    """The word's hash above that of its shape, in one number: many are remembered."""
    return hash_feature(word.lower()) << 32 | hash_feature("shape " + shape(word))


def word_hashes() -> Remembered:
    return Remembered(_hashes)


def indicators(text: str | None, hashes: Remembered) -> np.ndarray:
    """Which features a text has: its words, and 1 to 3 neighbouring shapes.
    A text without words has one feature of its own."""
    words = text.split() if text else []
    if not words:
        return np.zeros(1, dtype=np.int64)
    pairs = np.array([hashes[word] for word in words], dtype=np.uint64)
    words, shapes = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
    found, grams = [words], shapes
    for n in range(3):
        found.append(grams)
        grams = grams[:-1] * np.uint64(1_000_003) + shapes[n + 1 :]
    return np.unique(np.concatenate(found) % np.uint64(DIMENSIONS - 1)).astype(np.int64) + 1


@dataclass
class QualityModel:
    """score = sigmoid(slope * margin + shift), the margin being the sum of the
    weights of a text's features over the root of their number."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features)))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -60, 60))))


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Learn label 1 against the others. Margins of held-back folds say how a
    margin translates to a probability. Without two classes to tell apart,
    every text scores the smoothed share of label 1."""
    hashes = word_hashes()
    rows = [indicators(text, hashes) for text in texts]
    signs = np.where(np.array(labels, dtype=int) == 1, 1.0, -1.0)
    folds = np.arange(len(rows)) % FOLDS
    if min((signs > 0).sum(), (signs < 0).sum()) < 2 * FOLDS:
        share = ((signs > 0).sum() + 1) / (len(signs) + 2)
        return QualityModel(np.zeros(DIMENSIONS, np.float32), 1.0, float(np.log(share / (1 - share))))
    margins = np.zeros(len(rows))
    for fold in range(FOLDS):
        part = np.flatnonzero(folds != fold)
        held_back = QualityModel(support_vectors([rows[i] for i in part], signs[part]), 1.0, 0.0)
        for i in np.flatnonzero(folds == fold):
            margins[i] = held_back.margin(rows[i])
    slope, shift = fit_logistic(np.column_stack([margins, np.ones(len(margins))]), signs > 0)
    return QualityModel(support_vectors(rows, signs).astype(np.float32), float(slope), float(shift))


def support_vectors(rows: list[np.ndarray], signs: np.ndarray, cost: float = 1.0, epochs: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model over indicators that are scaled by
    the log ratio of their shares in the two classes, by dual coordinate descent."""
    counts = {sign: np.ones(DIMENSIONS) for sign in (1.0, -1.0)}
    for features, sign in zip(rows, signs):
        counts[sign][features] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    values = [ratio[features] / np.sqrt(len(features)) for features in rows]
    lengths = [max(float(value @ value), 1e-12) for value in values]
    weights, duals = np.zeros(DIMENSIONS), np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            dual = min(max(duals[i] - slope / lengths[i], 0.0), cost)
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights * ratio


def score(text: Column, model: QualityModel) -> Column:
    """Quality of a whole text from 0 to 1, higher where label 1 is likelier.
    Null texts count as empty."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = word_hashes()
        for texts in batches:
            yield pd.Series([model.score(indicators(text, hashes)) for text in texts], dtype=float)

    return rate(text)
