"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint is 64 bits; two documents are linked when at most three bits
differ. Each 31-bit half of a fingerprint has an anchor: the word of the
perfect [31, 26] Hamming code at most one bit away. If two fingerprints differ
in up to three bits, one of the halves differs in one bit at most, so one
fingerprint lies within two bits (covering radius plus one) of the other's
anchor in that half. Every fingerprint is therefore sent to its own anchor and
to all anchors two bits away, and only fingerprints that share an anchor are
compared. Joins merge sorted partitions, as in ``components``.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.components import connected_components
from arbiscope.llm.store import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HALF_BITS = 31
_BLOCK = 255 * 64


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
    bits = np.pad(bits, (0, -len(bits) % (255 * 64))).view(np.uint64).reshape(-1, 255, 8)
    # Eight one-byte counters are added at a time; 255 rows cannot overflow them.
    return bits.sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A-Z count as a-z; words are runs without ASCII white space. A text with
    fewer words than a shingle counts as one shingle; null and blank texts have
    fingerprint 0. A bit is set when over half the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, stops = [0, *ends[:len(words) - size]], ends[size - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _BLOCK):
        counts += _bit_counts([digest(joined[i:j - 1], HASH_SEED)
                               for i, j in zip(starts[at:at + _BLOCK], stops[at:at + _BLOCK])])
    set_bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a long column."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text.cast("binary"))


def _half(value: Column, half: int) -> Column:
    return F.shiftrightunsigned(value, half * HALF_BITS).bitwiseAND(F.lit((1 << HALF_BITS) - 1))


def _syndrome(word: Column) -> Column:
    """Position (1 to 31) of the bit that separates a word from its anchor; 0 for none."""
    parts = []
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> k & 1)
        parts.append((F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << k))
    return sum(parts[1:], parts[0]).cast("int")


def _reach() -> Column:
    """By syndrome, the bit patterns that lead to the anchors within two bits."""
    bit = lambda i: 1 << (i - 1) if i else 0
    rows = [[f"{bit(i) | bit(i ^ s)}L" for i in range(HALF_BITS + 1) if i < i ^ s or s == i == 0]
            for s in range(HALF_BITS + 1)]
    return F.expr("array(" + ", ".join(f"array({', '.join(row)})" for row in rows) + ")")


def _at_anchors(nodes: DataFrame, visiting: bool) -> DataFrame:
    """Rows of ``nodes`` by half and anchor: at their own, or at all they can visit."""
    parts = []
    for half in (0, 1):
        word = _half(F.col("print"), half)
        patterns = F.element_at(_reach(), _syndrome(word) + 1)
        pattern = F.explode(patterns) if visiting else patterns[0]
        parts.append(nodes.select("*", F.lit(half).alias("half"), word.alias("word"), pattern.alias("pattern")))
    return parts[0].union(parts[1]).select(
        *nodes.columns, "half", F.col("word").bitwiseXOR(F.col("pattern")).alias("anchor"))


def _star_links(prints: DataFrame) -> DataFrame:
    """Links inside groups that agree outside one half and share its anchor.

    A visitor there is two bits from the anchor at most and a resident one, so
    each visitor may be linked to the lowest resident without comparing pairs.
    """
    rest = F.col("print").bitwiseXOR(F.when(F.col("half") == 0, _half(F.col("print"), 0)).otherwise(
        F.shiftleft(_half(F.col("print"), 1), HALF_BITS)))
    keys = ["half", "anchor", "rest"]
    lowest = _at_anchors(prints, False).withColumn("rest", rest).groupBy(keys).agg(F.min("print").alias("low"))
    visitors = _at_anchors(prints, True).withColumn("rest", rest)
    return visitors.join(lowest.hint("merge"), keys).where("print != low").select("print", "low")


def _compared_links(nodes: DataFrame) -> DataFrame:
    """Links between groups that are still apart, from comparisons per anchor."""
    own = _at_anchors(nodes, False).toDF("own", "own_group", "half", "anchor")
    close = F.bit_count(F.col("own").bitwiseXOR(F.col("print"))) <= MAX_BITS
    return (own.join(_at_anchors(nodes, True).hint("merge"), ["half", "anchor"])
            .where((F.col("own_group") != F.col("group")) & close)
            .select("own_group", "group").distinct())


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """(print, group) for every fingerprint in the one long column of ``prints``.

    ``group`` is the same for all fingerprints joined by links of at most three
    bits. Equal fingerprints are compared once. Close-packed fingerprints are
    first joined without forming pairs, and comparisons then link only groups
    that are still apart.
    """
    nodes = materialize(prints.toDF("print").distinct(), "fingerprints")

    def grouped(table: DataFrame, key: str, roots: DataFrame) -> DataFrame:
        return table.join(roots.withColumnRenamed("node", key).hint("merge"), key, "left")

    packed = grouped(nodes, "print", connected_components(_star_links(nodes))).select(
        "print", F.coalesce("root", "print").alias("group"))
    packed = materialize(packed, "fingerprint-groups")
    return grouped(packed, "group", connected_components(_compared_links(packed))).select(
        "print", F.coalesce("root", "group").alias("group"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most three differing bits. Repeated rows stay repeated. Rows
    without an id are grouped like any other but never name a group, unless no
    row of the group has an id: then ``component_id`` is null. Other columns
    are not read. An empty table gives an empty result.
    """
    rows = materialize(docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                                   fingerprint_column(F.col(f"`{text_col}`")).alias("print")), "simhash")
    groups = materialize(fingerprint_groups(rows.select("print")), "fingerprint-groups")
    lowest = rows.groupBy("print").agg(F.min("doc_id").alias("low")).join(groups.hint("merge"), "print")
    names = lowest.groupBy("group").agg(F.min("low").alias("component_id"))
    labels = groups.join(names.hint("merge"), "group").select("print", "component_id")
    return rows.join(labels.hint("merge"), "print").select("doc_id", "print", "component_id")


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
