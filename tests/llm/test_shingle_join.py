"""Similar shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from arbiscope.llm import shingle_join

SCHEMA = "doc_id long, text string, size string, shingle string"
WORDS = [f"w{k}" for k in range(200)]


def words_of(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ")


def plain_set(text):
    words = [w for w in words_of(text) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """Component names by comparing every pair of texts."""
    sets = [plain_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), names[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    """Made-up texts: edited copies around the limit, a passage shared by many, odd and repeated rows."""
    rng = random.Random(1)
    sentence = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage, base = sentence(80), sentence(300)
    texts = [None, "", " \x0b", "One", "one", "ONE two", "a\x1cb", "É é É é É", "é é é é é", "x" * 70_000, "x" * 70_001,
             *[f"{passage} {sentence(rng.randrange(5, 30))}" for _ in range(60)],
             *[edited(rng, base, rng.randrange(14)) for _ in range(80)], *[sentence(6) for _ in range(20)],
             sentence(20_000)]
    chain = base
    for _ in range(30):
        chain = edited(rng, chain, 4)
        texts.append(chain)
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, "no id", "x", "y"), (None, base, "x", "y")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == all_pairs(rows)


@pytest.mark.parametrize("text", [None, "", "  ", "a b c", "a b c d e a b c d e a", "word " * 50_000 + "end", "y" * 600_000 + " b"])
def test_set_sizes(text):
    assert len(shingle_join.shingle_set(text)) == len(plain_set(text))


def test_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overlaps_are_counted_a_few_fragments_at_a_time(spark, monkeypatch):
    """Made-up texts; what is saved for counting never holds the whole sets."""
    saved, save = [], shingle_join.saved_for_now

    def seen(rows, label):
        if label == "segments":
            saved.append({r["fragment"] for r in rows.select("fragment").distinct().collect()})
        return save(rows, label)

    monkeypatch.setattr(shingle_join, "saved_for_now", seen)
    text = " ".join(random.Random(2).choices(WORDS, k=300))
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")
    assert [r["component_id"] for r in shingle_join.similar_documents(docs).collect()] == [1, 1]
    assert max(map(len, saved)) <= shingle_join.FRAGMENTS_AT_ONCE and len(set.union(*saved)) == shingle_join.FRAGMENTS


def test_large_batches_are_worked_on_in_small_ones(monkeypatch):
    monkeypatch.setattr(shingle_join, "SETS_AT_ONCE", 2)
    texts = ["a b c d e f", None, "g h i j k l m", "n o", "p q r s t u v w"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    found = list(shingle_join._shingle_sets(5)([batch]))
    assert [part.num_rows for part in found] == [2, 2, 1]
    sets = pa.Table.from_batches(found).combine_chunks().to_batches()[0].select(["doc_id", "size", "shingles"])

    class Order:
        fragment = np.arange(1 << shingle_join.COUNT_BITS) % 3

    parts = pa.Table.from_batches(shingle_join._segments(Order, range(3))([sets])).to_pylist()
    joined = {node: sorted(h for p in parts if p["node"] == node for h in p["part"]) for node in range(5)}
    assert joined == {row["doc_id"]: sorted(row["shingles"]) for row in sets.to_pylist()}
