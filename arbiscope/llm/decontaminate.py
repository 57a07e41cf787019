"""Passages of test items inside training texts, edited copies included.

A passage matches an item when their word-by-word alignment (Smith-Waterman)
scores at least half the item's words; copies with changed, missing or added
words do. Each edit costs a point and breaks at most one more pair of
neighbouring words, so a passage shares at least as many word pairs with the
item as its score, less one. Only stretches of text with fewer shared pairs are
left unaligned, which loses no match, whatever else the documents hold.

Items are held by every worker, in blocks of bounded size; a larger set of
items takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.hashing import ngrams, word_hashes

PAIR = (0, 1)
MIN_SCORE = 0.5
# Fewer matching words cannot be told from ordinary text.
MIN_WORDS = 3
# An item is looked up by its rarest pairs, so many that every match holds this number of them.
SURE_PAIRS = 5
# Characters of test items held by the workers in one pass.
BLOCK_CHARS = 20_000_000
MATCH_TYPE = "array<struct<item_id:bigint,score:double,first_word:bigint,last_word:bigint>>"


class Items(NamedTuple):
    """A block of test items.

    ``of`` and ``key`` list the distinct word pairs each item is looked up by,
    ordered by key; a text without ``needs`` of them cannot match the item.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    needs: np.ndarray
    of: np.ndarray
    key: np.ndarray


def least_score(item: np.ndarray) -> int:
    """The lowest alignment score that counts as a match."""
    return max(MIN_WORDS, int(np.ceil(MIN_SCORE * len(item))))


def _block(rows: list) -> Items:
    words = [word_hashes(r["text"]) for r in rows]
    pairs = [np.unique(ngrams(w, PAIR)) for w in words]
    known, held = np.unique(np.concatenate([np.empty(0, np.uint64), *pairs]), return_counts=True)
    needs = np.empty(len(rows), dtype=np.int64)
    for k, (item, found) in enumerate(zip(words, pairs)):
        # So many of the item's pairs may be missing from a match.
        spare = max(len(item) - 1, 0) - (least_score(item) - 1)
        rarest = np.argsort(held[np.searchsorted(known, found)], kind="stable")
        pairs[k] = found[rarest[:spare + SURE_PAIRS]]
        needs[k] = max(len(pairs[k]) - spare, 1)
    key = np.concatenate([np.empty(0, np.uint64), *pairs])
    of = np.repeat(np.arange(len(rows)), [len(p) for p in pairs])
    order = np.argsort(key, kind="stable")
    return Items([r["item_id"] for r in rows], words, needs, of[order], key[order])


def _marks(items: Items) -> np.ndarray:
    marks = np.zeros(1 << 20, dtype=bool)
    marks[items.key >> np.uint64(44)] = True
    return marks


def _candidates(items: Items, marks: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Places of the items that a text with these word pairs may match."""
    pairs = np.unique(pairs[marks[pairs >> np.uint64(44)]])
    low, high = np.searchsorted(items.key, pairs), np.searchsorted(items.key, pairs, side="right")
    sizes = high - low
    rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
    return np.flatnonzero(np.bincount(items.of[rows], minlength=len(items.ids)) >= items.needs)


def _stretches(item: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of a text, as (start, stop) in words, that together hold every match of an item."""
    shared = np.flatnonzero(np.isin(pairs, ngrams(item, PAIR)))
    need = least_score(item) - 1
    # A match is no longer than this: each added word costs a point.
    longest = 2 * len(item) - least_score(item)
    first, last = shared[:max(len(shared) - need + 1, 0)], shared[need - 1:]
    dense = last - first < longest
    first, last = first[dense], last[dense]
    if len(first):
        cuts = np.flatnonzero(np.diff(first) > longest) + 1
        for start, stop in zip(first[np.append(0, cuts)], last[np.append(cuts, len(first)) - 1]):
            yield max(0, int(start) - longest), int(stop) + longest + len(PAIR)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: score (+1 match, -1 change or gap) and where it ends in the passage."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -1.0))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def matches(items: Items, marks: np.ndarray, text: str | None) -> list[tuple]:
    """(item_id, score, first_word, last_word) of the best passage for every item found in a text."""
    words = word_hashes(text)
    pairs = ngrams(words, PAIR)
    found = []
    for k in _candidates(items, marks, pairs):
        item, best = items.words[k], (0.0, 0, 0)
        for start, stop in _stretches(item, pairs):
            passage = words[start:stop]
            score, end = align(item, passage)
            if score > best[0]:
                length = align(item[::-1], passage[:end][::-1])[1]
                best = (score, start + end - length, start + end - 1)
        if best[0] >= least_score(item):
            found.append((items.ids[k], best[0] / len(item), best[1], best[2]))
    return found


def item_blocks(benchmark: DataFrame) -> list[Items]:
    """Test items in blocks of bounded size."""
    known = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS)
    parts = (known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) for k in range(blocks))
    return [_block(part.distinct().orderBy("item_id", "text").collect()) for part in parts]


def matches_column(blocks: list[Items], text: Column) -> Column:
    """All test items found in a text, as an array of (item_id, score, first_word, last_word).

    Scores run from MIN_SCORE to 1, an exact copy; word positions count from 0.
    Items of fewer than three words cannot be told from ordinary text and match
    nothing; null and empty texts hold nothing. Several items with equal text
    are all listed.
    """
    def one(items: Items) -> Column:
        @F.pandas_udf(MATCH_TYPE)
        def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            marks = _marks(items)
            for texts in batches:
                yield pd.Series([[dict(zip(("item_id", "score", "first_word", "last_word"), m))
                                  for m in matches(items, marks, t)] for t in texts], dtype=object)

        return compute(text)

    return reduce(F.concat, map(one, blocks), F.array().cast(MATCH_TYPE))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for every test item found in a document."""
    found = matches_column(item_blocks(benchmark), F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
