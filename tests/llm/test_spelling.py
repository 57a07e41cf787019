"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from arbiscope.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced, tried out."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set:
    rows = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = (form, n, len(others), counts.get(form))
    found = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, *rest))
    return found


def test_forms_equal_all_pairs(spark):
    """Made-up words of few letters with all kinds of edits, repeated letters and frequent endings."""
    rng = random.Random(1)
    counts = Counter()
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 12))) + rng.choice(["", "tion", "aaaa"])
        for _ in range(6):
            counts[word] += rng.choice([1, 3, 7, 40])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "x" + word[at:at + 1]]) + word[at + 1:]
    rows = [*counts.items(), ("abcde", 2), ("abcde", 2), ("abcd", 9), (None, 5)]
    repeated = spark.createDataFrame(rows, "word string, n int").withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    found = spelling.word_forms(repeated)
    kept = {w: n for w, n in {**counts, "abcde": 4}.items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in found.collect()} == expected(kept)


def test_grams_outside_an_edit_stay():
    """Made-up dictionary: near words always meet under a key."""
    rng = random.Random(2)
    frequent = Counter(w[k:k + n] for w in ("\x02abab", "babab\x03", "aaaaaaa\x03", "\x02aabba") for n in range(2, 8)
                       for k in range(len(w) - n + 1))
    for _ in range(3000):
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(5, 14)))
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice("abc") + word[at + rng.randrange(2):]
        if other == word or len(other) < 5:
            continue
        short, long = sorted((word, other), key=len)
        roles = (spelling._SAME, spelling._SAME) if len(short) == len(long) else (spelling._SHORTER, spelling._LONGER)
        ours, theirs = ({k for r, k in spelling.index_keys(w, frequent) if r == role}
                        for w, role in zip((short, long), roles))
        assert ours & theirs, (word, other)


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, "Ça Va ça va", "x"), (2, None, "x"), (3, "", "x"), (4, "a1b ÉÉ-éé", "x")],
                                  "doc_id long, text string, word string")
    found = spelling.words_of(texts)
    assert sorted(map(tuple, found.collect())) == sorted([
        (1, "Ça"), (1, "va"), (1, "ça"), (1, "va"), (4, "a"), (4, "b"), (4, "ÉÉ"), (4, "éé")])
    assert spelling.word_forms(found).count() == spelling.word_forms(found.where("false")).count() == 0
