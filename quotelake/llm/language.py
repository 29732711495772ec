"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows convolved at once; keeps the activations in the processor's cache.
BATCH = 256
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased text's bytes in rows of ``WINDOW``, and how many each
    row really holds; the last one is filled up with spaces."""
    data = text.lower().encode("utf-8", "replace")
    rows = max(-(-len(data) // WINDOW), 1)
    sizes = np.full(rows, WINDOW)
    sizes[-1] = len(data) - WINDOW * (rows - 1)
    return np.frombuffer(data.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW), sizes


@dataclass
class ByteNetwork:
    """Filters of several widths, max pooling over a window, and softmax.

    A filter of width w is w tables of byte values, so convolving one-hot
    bytes is w lookups. ``output`` has a column for each of ``languages``.
    """

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], draw: np.random.Generator) -> ByteNetwork:
        filters = [draw.normal(0, 0.3 / width, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        pooled = FILTERS * len(WIDTHS)
        output = draw.normal(0, pooled**-0.5, (pooled, len(languages))).astype(np.float32)
        return cls(languages, filters, output, np.zeros(len(languages), np.float32))

    def convolve(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Activations (row, position, filter) for each width."""
        for tables in self.filters:
            places = WINDOW - len(tables) + 1
            total = tables[0][rows[:, :places]]
            for shift in range(1, len(tables)):
                total += tables[shift][rows[:, shift : shift + places]]
            yield total

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        raw = np.maximum(pooled, 0) @ self.output + self.bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        parts = [
            self.softmax(np.concatenate([a.max(axis=1) for a in self.convolve(rows[at : at + BATCH])], axis=1))
            for at in range(0, len(rows), BATCH)
        ]
        return np.concatenate(parts)


def fit(texts: list[str], languages: list[str], windows_per_text: int = 6, epochs: int = 3) -> ByteNetwork:
    """Train on random windows of labelled texts with Adam."""
    draw = np.random.default_rng(0)
    names = sorted(set(languages))
    network = ByteNetwork.start(names, draw)
    rows, labels = [], []
    for text, language in zip(texts, languages):
        cut, sizes = windows(text)
        full = np.flatnonzero(sizes >= min(WINDOW // 2, sizes.max()))
        chosen = draw.choice(full, min(windows_per_text, len(full)), replace=False)
        rows.append(cut[chosen])
        labels += [names.index(language)] * len(chosen)
    if len(names) < 2:
        return network
    rows, labels = np.concatenate(rows), np.array(labels)
    weights = [*network.filters, network.output, network.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn = 0
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(rows), 64):
            turn += 1
            batch = order[at : at + 64]
            for w, slope, mean, square in zip(weights, _slopes(network, rows[batch], labels[batch]), means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.005 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return network


def _slopes(network: ByteNetwork, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy for the filters, output and bias.
    Only the window's strongest place for a filter passes its error on."""
    places, pooled = [], []
    for activations in network.convolve(rows):
        places.append(activations.argmax(axis=1))
        pooled.append(activations.max(axis=1))
    pooled = np.concatenate(pooled, axis=1)
    error = network.softmax(pooled)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ network.output.T) * (pooled > 0)
    slopes = []
    for i, (tables, place) in enumerate(zip(network.filters, places)):
        slope = np.zeros_like(tables)
        for shift in range(len(tables)):
            byte = np.take_along_axis(rows, place + shift, axis=1)
            np.add.at(slope[shift], (byte, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
        slopes.append(slope)
    return [*slopes, np.maximum(pooled, 0).T @ error, error.sum(axis=0)]


def identify(text: Column, network: ByteNetwork) -> Column:
    """struct<lang_pred, score>: the likeliest language of a whole text and its
    mean probability over all windows. Texts that are null or have no letter,
    and all texts if no language was learned, are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_predict(text, network) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def _predict(text: str | None, network: ByteNetwork) -> tuple[str, float]:
    if not network.languages or not text or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    rows, sizes = windows(text)
    shares = sizes @ network.shares(rows) / sizes.sum()
    best = int(shares.argmax())
    return network.languages[best], float(min(shares[best], 1.0))
