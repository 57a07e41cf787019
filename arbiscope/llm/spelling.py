"""Spelling variants of frequent words, found through grams of variable length.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. A dictionary holds the grams that are frequent among the words. A
word is cut into one gram per letter: the shortest that is no longer frequent,
so common beginnings get long grams and rare ones short grams. Whether a gram
is cut depends on its own letters only. An edit therefore changes just the
grams that cover it, and the most that any letter of a word is covered by
bounds how many grams a near word can lack.

Of each word's grams, sorted from rare to frequent, a near word shares one
among the first ``bound + 1``; only those are indexed. The index lists of equal
grams are merged into pairs of words, which are then verified.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.exact_dedup import LOWER, UPPER
from arbiscope.llm.store import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
SHORTEST, LONGEST = 2, 8
# The dictionary is fitted to about this many words, chosen by hash; all words are indexed.
DICTIONARY_WORDS = 200_000
# A gram is frequent from this share of all gram places on, which bounds the dictionary.
FREQUENT_SHARE = 1 / 100_000
_START, _END = "\x02", "\x03"
_SHORTER, _LONGER, _SAME = range(3)


def lower_a_to_z(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every run of letters in the texts as a ``word``, A-Z in lower case, beside the other columns.

    Null texts have no words.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(LETTERS), 0)).alias("word")
    return docs.select(*kept, runs).withColumn("word", lower_a_to_z(F.col("word")))


def gram_dictionary(words: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The frequent grams of a sample of the words, with their counts; its size is bounded."""
    share = min(1.0, size / max(words.count(), 1))
    marked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select(
        F.concat(F.lit(_START), "word", F.lit(_END)).alias("word"))
    places = marked.agg(F.sum(F.length("word") - 1)).first()[0] or 0
    at = marked.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at"))
    grams = at.select(F.explode(F.array(*[
        F.when(F.col("at") + k <= F.length("word") + 1, F.substring("word", F.col("at"), F.lit(k)))
        for k in range(SHORTEST, LONGEST + 1)])).alias("gram"))
    frequent = grams.where("gram IS NOT NULL").groupBy("gram").count().where(
        F.col("count") > max(4, places * FREQUENT_SHARE))
    return {r["gram"]: r["count"] for r in frequent.toLocalIterator()}


def longest_gram(letters: int) -> int:
    """Longest gram for pairs whose longer word has so many letters; short enough to leave grams untouched."""
    return min(max(letters // 2 + 1, SHORTEST + 1), letters - 1, LONGEST)


def decompose(marked: str, frequent: dict[str, int]) -> list[int]:
    """Where the gram at each place of a marked word ends: it is the shortest that is not frequent."""
    ends, size = [], len(marked)
    for at in range(size - 1):
        end = at + SHORTEST
        while end < size and end - at < LONGEST and marked[at:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def affected_bound(ends: list[int]) -> int:
    """The most grams that one edit can change: those that cover one letter."""
    most = open_grams = 0
    closed = [0] * (ends[-1] + 1)
    for at, end in enumerate(ends):
        closed[end] += 1
        open_grams += 1 - closed[at]
        if at and open_grams > most:
            most = open_grams
    return most


def index_keys(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """(role, key) under which a word meets all near words.

    The length of the longer word sets the longest gram for both. A gram that
    an edit leaves alone keeps its place, or is one place further on in the
    longer word.
    """
    marked = _START + word + _END
    free, keys = decompose(marked, frequent), []
    for longer in (len(word), len(word) + 1):
        longest = longest_gram(longer)
        ends = [min(end, at + longest) for at, end in enumerate(free)]
        grams = [marked[at:end] for at, end in enumerate(ends)]
        first = sorted([(frequent.get(g, 0), g, at) for at, g in enumerate(grams)])[:affected_bound(ends) + 1]
        for _, gram, at in first:
            if longer > len(word):
                keys.append((_SHORTER, f"{longer} {at} {gram}"))
            else:
                keys += ((_SAME, f"={longer} {at} {gram}"), (_LONGER, f"{longer} {at} {gram}"),
                         (_LONGER, f"{longer} {at - 1} {gram}"))
    return keys


def _index(frequent: dict[str, int]) -> Callable:
    def run(batches):
        for batch in batches:
            words, roles, keys = [], [], []
            for word in batch.column(0).to_pylist():
                for role, key in index_keys(word, frequent):
                    words.append(word), roles.append(role), keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(roles, pa.int32()), pa.array(keys, pa.string())],
                ["word", "role", "gram"])
    return run


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, other) for all pairs of distinct words that one edit separates, each pair once.

    ``words`` is a saved table with a column word, without nulls or repeats,
    whose words have four letters or more.
    """
    found = words.select("word").mapInArrow(_index(gram_dictionary(words)), "word string, role int, gram string")
    lists = materialize(found.select("word", "role", F.xxhash64("gram").alias("gram")), "gram-lists")
    others = lists.where(F.col("role") != _SHORTER).select("gram", F.col("word").alias("other"))
    return (lists.where(F.col("role") != _LONGER).join(others, "gram")
            .where((F.col("role") == _SHORTER) | (F.col("word") < F.col("other")))
            .where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form) by following forms; every round doubles the steps."""
    roots = forms.toDF("word", "root")
    while True:
        step = materialize(roots.join(roots.toDF("root", "next"), "root", "left"), "word-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if not step.where("next IS NOT NULL").head(1):
            return roots


def word_forms(occurrences: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a table with a row per occurrence.

    ``n`` counts a word's rows and ``n_near`` the near words. ``form`` is the
    most frequent near word (of ties the first in code-point order) if it
    occurs at least twice as often as the word, else null; ``root`` is reached
    by following forms. Words with fewer than MIN_LETTERS letters or MIN_COUNT
    occurrences, and null words, are left out everywhere. Columns other than
    ``word`` are not read. An empty table gives an empty result.
    """
    words = materialize(occurrences.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT), "words")
    pairs = materialize(near_pairs(words), "near-words")
    both = pairs.union(pairs.select("other", "word"))
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("other"))).alias("best")
    near = both.join(words.withColumnRenamed("word", "other"), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("is_form", -F.col("best.minus_n") >= 2 * F.col("n"))
    found = materialize(found.select(
        "word", F.when(F.col("is_form"), F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
