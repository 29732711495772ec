"""Word memory and bounded training samples shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the hashed feature space; two features rarely meet in it.
DIMENSIONS = 1 << 20
#: Words whose values a Python worker remembers; past it, it starts afresh.
REMEMBERED = 200_000
#: Labelled rows that a classifier learns from at most, about.
SAMPLE_ROWS = 12_000
#: Longer texts are scored like any other but not learned from.
LONGEST_SAMPLE = 50_000


class Remembered(dict):
    """Values by word, worked out when first looked up."""

    def __init__(self, value: Callable, most: int = REMEMBERED):
        super().__init__()
        self.value, self.most = value, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.value(word)
        return value


def hash_feature(part: str) -> int:
    return xxhash.xxh32_intdigest(part.encode("utf-8", "surrogatepass"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS
) -> tuple[list[str], list]:
    """Texts and labels to learn from, at most about ``rows`` of them.

    ``labels`` has doc_id and one more column, the label; ``usable`` is a
    condition on doc_id. Rows are drawn by a hash of their id, so every run and
    every partitioning draws the same ones. Rows without text or label and
    texts beyond ``LONGEST_SAMPLE`` characters are left out.
    """
    name = next(column for column in labels.columns if column != "doc_id")
    known = labels.select("doc_id", F.col(name).alias("label")).where("label is not null")
    known = known.where(usable) if usable is not None else known
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE)
    sample = sorted(texts.join(drawn, "doc_id").collect())
    return [row["text"] for row in sample], [row["label"] for row in sample]


def fit_logistic(inputs: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Coefficients of the logistic curve that fits best, by Newton's method.
    Classes that a line tells apart are smoothed, so the curve stays finite."""
    positive = hits.sum()
    target = np.where(hits, (positive + 1) / (positive + 2), 1 / (len(hits) - positive + 2))
    found = np.zeros(inputs.shape[1])
    for _ in range(100):
        share = 1 / (1 + np.exp(-np.clip(inputs @ found, -60, 60)))
        curve = inputs.T @ (inputs * (share * (1 - share))[:, None]) + 1e-6 * np.eye(len(found))
        found += np.clip(np.linalg.solve(curve, inputs.T @ (target - share)), -2, 2)
    return found
