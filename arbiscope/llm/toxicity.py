"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the words of a text, its word pairs, and pairs that skip one or
two words, each counted once. FTRL-proximal gives every weight its own learning
rate and sets weights without enough evidence to zero, so the model is a short
list of hashes and weights that every worker can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.hashing import ngrams, word_hashes
from arbiscope.llm.sampling import labelled_sample

SHAPES = ((0,), (0, 1), (0, 2), (0, 3))
TRAIN_ROWS = 10_000
MIN_TEXTS = 4
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
_COUNTER_BITS = 26


class Model(NamedTuple):
    """Sorted feature hashes, their weights, the bias, and whether any labelled text was learned from."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True


def features(text: str | None) -> np.ndarray:
    """Hashes of the words, word pairs and skip-pairs of a text, repeats included."""
    words = word_hashes(text)
    return np.concatenate([ngrams(words, shape) for shape in SHAPES])


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> Model:
    """FTRL-proximal over texts given as unique feature hashes; the bias has no L1."""
    keys, places = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True)
    ends = np.cumsum([0, *map(len, texts)])
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    bias = len(keys)

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == bias, 0.0, L1)
        over = np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0.0)
        return -over / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(texts)):
            at = np.append(places[ends[k]:ends[k + 1]], bias)
            w = weights(at)
            gradient = _sigmoid(w.sum()) - labels[k]
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    final = weights(np.arange(len(keys) + 1))
    kept = np.flatnonzero(final[:-1])
    return Model(keys[kept], final[kept], float(final[-1]))


def _fit_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit on all rows of one task; features in fewer than MIN_TEXTS texts are left out."""
    seen, texts, labels = np.zeros(1 << _COUNTER_BITS, dtype=np.uint8), [], []
    slot = lambda x: (x >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            texts.append(np.unique(features(text)))
            labels.append(label)
            places = np.unique(slot(texts[-1]))
            seen[places] = np.minimum(seen[places], MIN_TEXTS - 1) + 1
    if not texts:
        return
    texts = [x[seen[slot(x)] >= MIN_TEXTS] for x in texts]
    model = fit(texts, np.array(labels, dtype=float))
    yield pd.DataFrame({"key": np.append(model.keys.view(np.int64), 0), "weight": np.append(model.weights, model.bias),
                        "is_bias": np.append(np.zeros(len(model.keys), bool), True)})


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAIN_ROWS) -> Model:
    """Fit on a sample of about ``max_rows`` labelled documents, in one task.

    Without any labelled row the model is empty, not ``fitted``, and scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    rows = sample.coalesce(1).mapInPandas(_fit_task, "key long, weight double, is_bias boolean").toPandas()
    fitted = len(rows) > 0
    bias = float(rows.loc[rows["is_bias"], "weight"].sum())
    rows = rows[~rows["is_bias"]]
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Model(keys[order], rows["weight"].to_numpy(float)[order], bias, fitted)


def score(model: Model, text: str | None, marks: np.ndarray) -> float:
    """Probability that a whole text is toxic. ``marks`` comes from ``key_marks``."""
    words = word_hashes(text)
    total = model.bias
    for shape in SHAPES:
        found = ngrams(words, shape)
        found = np.unique(found[marks[found >> np.uint64(44)]])
        if len(found):
            at = np.minimum(np.searchsorted(model.keys, found), len(model.keys) - 1)
            total += model.weights[at][model.keys[at] == found].sum()
    return float(_sigmoid(total))


def key_marks(model: Model) -> np.ndarray:
    """By the leading 20 bits of a hash, whether any key of the model starts so."""
    marks = np.zeros(1 << 20, dtype=bool)
    marks[model.keys >> np.uint64(44)] = True
    return marks


def score_column(model: Model, text: Column) -> Column:
    """``score`` of a text column; null and empty texts get the bias alone."""
    @F.pandas_udf("double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = key_marks(model)
        for texts in batches:
            yield pd.Series([score(model, t, marks) for t in texts], dtype="float64")

    return compute(text)
