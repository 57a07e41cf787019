"""Quality scores from an additive model with pairwise interactions.

A text is described by a few counts and shares (word lengths, letter cases,
symbols, repeats). Every feature, and every chosen pair of features, has a
lookup table over its bins; a score is the sum of one entry per table. The
tables are learned by boosting: features take turns, and each turn adds a
shallow tree, grown on that feature's bins alone, to its table. Pairs are then
boosted on what the single features leave unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.sampling import labelled_sample

TRAIN_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 120
RATE = 0.15
LEAVES = 4
SHRINK = 5.0

FEATURES = ("words", "word_length", "longest_word", "distinct_words", "upper", "digits", "symbols", "commas_stops",
            "loudest_symbol", "word_end_symbols", "lines", "distinct_lines", "short_words", "capital_words",
            "non_ascii", "bars")

# Kinds of bytes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 comma or stop, 6 symbol, 7 non-ASCII.
KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in ((6, range(33, 127)), (1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)),
                      (4, [9, 10, 11, 12, 13, 32]), (5, b".,"), (7, range(128, 256))):
    KINDS[[*_bytes]] = _kind


def describe(data: bytes | None) -> list[float]:
    """The features of a whole text given as UTF-8 bytes; all 0 for null and blank texts."""
    words = (data or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(data, dtype=np.uint8)
    counts = np.bincount(codes, minlength=256)
    kinds = np.bincount(KINDS, weights=counts, minlength=8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    visible, total = len(codes) - kinds[4], len(words)
    ends = np.bincount([w[-1] for w in words], minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [float(np.log1p(total)), visible / total, float(lengths.max()), len(set(words)) / total,
            kinds[2] / visible, kinds[3] / visible, kinds[6] / visible, kinds[5] / total,
            float(counts[KINDS == 6].max()) / total, ends[KINDS == 6].sum() / total, len(lines) / total,
            len(set(lines)) / len(lines), float((lengths <= 2).mean()),
            sum(65 <= w[0] <= 90 for w in words) / total, kinds[7] / visible, counts[ord("|")] / total]


class Model(NamedTuple):
    """Bin edges by feature, and (features, table) for single features and pairs."""

    edges: list[np.ndarray]
    tables: list[tuple[tuple[int, ...], np.ndarray]]
    bias: float


def _bins(edges: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def _places(bins: np.ndarray, of: tuple[int, ...]) -> np.ndarray:
    """Table entry of each row; pairs use coarser bins."""
    if len(of) == 1:
        return bins[:, of[0]]
    coarse = BINS // PAIR_BINS
    return bins[:, of[0]] // coarse * PAIR_BINS + bins[:, of[1]] // coarse


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best cut of consecutive bins and what it gains."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    fit = lambda a, b: a ** 2 / (b + SHRINK)
    gain = fit(g, h) + fit(g[-1] - g, h[-1] - h) - fit(g[-1], h[-1])
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (float(gain[at]) if len(gain) > 1 else 0.0), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Steps of a tree with a few leaves over the bins of one feature, or over a grid of two."""
    if gradient.ndim == 2:
        rows = _cuts(gradient.sum(axis=1), weight.sum(axis=1), 2)
        out = np.zeros_like(gradient)
        for a, b in rows:
            for c, d in _cuts(gradient[a:b].sum(axis=0), weight[a:b].sum(axis=0), 2):
                out[a:b, c:d] = gradient[a:b, c:d].sum() / (weight[a:b, c:d].sum() + SHRINK)
        return out
    out = np.zeros_like(gradient)
    for a, b in _cuts(gradient, weight, LEAVES):
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SHRINK)
    return out


def _cuts(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        gain, at, (a, b) = max((*_split(gradient[a:b], weight[a:b]), (a, b)) for a, b in parts)
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    return parts


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Boost the tables of all features in turn, then those of the most useful pairs."""
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(rows[:, k], inner)) for k in range(rows.shape[1])]
    bins = _bins(edges, rows)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(mean / (1 - mean)))
    total = np.full(len(labels), bias)

    def gather(of: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        places = _places(bins, of)
        shape = BINS if len(of) == 1 else (PAIR_BINS, PAIR_BINS)
        size = int(np.prod(shape))
        return (places, np.bincount(places, labels - chance, size).reshape(shape),
                np.bincount(places, chance * (1 - chance), size).reshape(shape))

    def boost(groups: list[tuple[int, ...]]) -> list[tuple[tuple[int, ...], np.ndarray]]:
        tables = {of: np.zeros(BINS if len(of) == 1 else PAIR_BINS ** 2) for of in groups}
        for _ in range(ROUNDS):
            for of in groups:
                places, gradient, weight = gather(of)
                step = RATE * _tree(gradient, weight).ravel()
                tables[of] += step
                total[:] += step[places]
        return list(tables.items())

    tables = boost([(k,) for k in range(rows.shape[1])])
    worth = {}
    for of in combinations(range(rows.shape[1]), 2):
        _, gradient, weight = gather(of)
        worth[of] = float((_tree(gradient, weight) * gradient).sum())
    return Model(edges, tables + boost(sorted(worth, key=worth.get)[-PAIRS:]), bias)


def predict(model: Model, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1: the sum of one entry per table, through the logistic curve."""
    bins = _bins(model.edges, rows)
    total = np.full(len(rows), model.bias)
    for of, table in model.tables:
        total += table[_places(bins, of)]
    return 1 / (1 + np.exp(-total))


def _described(texts: pd.Series) -> np.ndarray:
    return np.array([describe(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAIN_ROWS) -> Model:
    """Fit on a sample of about ``max_rows`` labelled documents.

    Tasks describe the texts; only the numbers reach the driver. Without any
    labelled row every text scores 0.5.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_described(texts)))

    sample = labelled_sample(docs, labels, label, max_rows).select(
        features(F.col("text").cast("binary")).alias("features"), "label").toPandas()
    if sample.empty:
        return Model([np.empty(0)] * len(FEATURES), [], 0.0)
    return fit(np.stack(sample["features"].to_list()), sample["label"].to_numpy(float))


def score_column(model: Model, text: Column) -> Column:
    """``predict`` of a text column; null and blank texts are scored by their features, all 0."""
    @F.pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(model, _described(texts)))

    return compute(text.cast("binary"))
