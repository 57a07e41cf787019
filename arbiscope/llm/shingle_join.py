"""Documents whose word-shingle sets have a high Jaccard similarity, by vertical partitioning.

All shingles of the corpus get one global order, rare ones first. The order is
cut into fragments, which cut every document's set into segments. The overlap
of two sets is counted segment by segment, each fragment for itself, and the
partial counts are summed per pair; no step holds a whole set of a long text
against another.

Which pairs to count follows from the same order. Two similar sets differ in
few shingles, so they share one near the start of both. Sets are looked up by
the shingles of that start. Of all sets found under one shingle, the one with
the fewest rarer shingles of its own is compared with the rest first: in a
group of edited copies that is the text closest to the original, which links
most of the group without forming its pairs. Only sets that are still in
different groups are then compared with each other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.components import connected_components
from arbiscope.llm.hashing import byte_word_hashes, ngrams
from arbiscope.llm.store import materialize, saved_for_now
from arbiscope.session import shuffles_dropped

SHINGLE_WORDS = 5
PERCENT = 80
FRAGMENTS = 8
FRAGMENTS_AT_ONCE = 2
# Shingle frequencies are counted in a table of fixed size, by hash.
COUNT_BITS = 18
# Sets that Python works on at once; a batch from Spark may hold many more.
SETS_AT_ONCE = 500
# Up to this many numbers of sets are sent to every executor, about 32 MB; more are joined by a shuffle.
BROADCAST_NODES = 1 << 20

_NOT_SPACE = np.ones(256, dtype=bool)
_NOT_SPACE[[*range(9, 14), 32]] = False
# Longer words are replaced by a digest before hashing, so that they count as one word.
_LONG_WORD = 1 << 16
_LONG_WORDS = re.compile(rb"[^\x20\x09-\x0D]{%d,}" % _LONG_WORD)

SET = "doc_id long, size long, set_key binary, shingles array<long>"


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles.

    A-Z count as a-z; words are runs without ASCII white space. A text with
    fewer words than a shingle has its whole sequence as one; a text without
    words has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) >= _LONG_WORD:
        data = _LONG_WORDS.sub(lambda m: hashlib.sha256(m.group()).digest().hex().encode(), data)
    hashes = byte_word_hashes(data, _NOT_SPACE)
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, tuple(range(min(words, len(hashes))))))


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _rows_of(lists: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column as arrays, without copying their values."""
    values = lists.values.to_numpy().view(np.uint64)
    offsets = lists.offsets.to_numpy()
    return [values[i:j] for i, j in zip(offsets[:-1], offsets[1:])]


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task's memory does not follow the size of Spark's."""
    for batch in batches:
        for start in range(0, batch.num_rows, SETS_AT_ONCE):
            yield batch.slice(start, SETS_AT_ONCE)


def _shingle_sets(words: int) -> Callable:
    def run(batches):
        for batch in _few_at_once(batches):
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 _list_array(sets)], ["doc_id", "size", "set_key", "shingles"])
    return run


def _bucket(hashes):
    return hashes & ((1 << COUNT_BITS) - 1)


class GlobalOrder:
    """Rank of every shingle from rare to frequent, and the fragment it falls into.

    Frequencies are counted over all sets, in a table of fixed size; shingles
    that share an entry share its rank and are ordered by hash.
    """

    def __init__(self, sets: DataFrame):
        shingle = F.explode("shingles").alias("shingle")
        counts = sets.select(shingle).groupBy(_bucket_column(F.col("shingle")).alias("bucket")).count().toPandas()
        table = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        table[counts["bucket"].to_numpy(np.int64)] = counts["count"]
        order = np.argsort(table, kind="stable")
        self.rank = np.empty(len(table), dtype=np.uint32)
        self.rank[order] = np.arange(len(table), dtype=np.uint32)
        total = np.cumsum(table[order])
        # Fragments hold about the same number of shingles each.
        cuts = np.searchsorted(total, total[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS)
        self.fragment = np.searchsorted(cuts, self.rank, side="right").astype(np.uint8)

    def sort(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of a set in global order, and their ranks."""
        rank = self.rank[_bucket(hashes).astype(np.int64)]
        order = np.argsort(rank, kind="stable")
        return hashes[order], rank[order]


def _bucket_column(shingle: Column) -> Column:
    return shingle.bitwiseAND(F.lit((1 << COUNT_BITS) - 1))


def _first_shingles(order: GlobalOrder, percent: int) -> Callable:
    """From (node, size, shingles): one row for each shingle at which a similar set may first agree."""
    def run(batches):
        for batch in _few_at_once(batches):
            nodes, sizes = (batch.column(k).to_numpy() for k in range(2))
            starts = [order.sort(s)[0][:len(s) + 1 - -(-percent * len(s) // 100)] for s in _rows_of(batch.column(2))]
            counts = [len(s) for s in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(starts).view(np.int64) if starts else [], pa.int64()),
                 pa.array(np.concatenate([np.arange(c) for c in counts]) if starts else [], pa.int64()),
                 pa.array(np.repeat(nodes, counts)), pa.array(np.repeat(sizes, counts))],
                ["shingle", "at", "node", "size"])
    return run


def _segments(order: GlobalOrder, fragments: range) -> Callable:
    """From (node, size, shingles): one row for each of the ``fragments`` that holds shingles of the set."""
    def run(batches):
        for batch in _few_at_once(batches):
            lists = batch.column(2)
            hashes, offsets = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
            fragment = order.fragment[_bucket(hashes).astype(np.int64)]
            for k in fragments:
                inside = fragment == k
                ends = np.concatenate(([0], np.cumsum(inside)))[offsets - offsets[0]].astype(np.int32)
                parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[inside].view(np.int64)))
                found = pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(parts), k, np.int32)), parts], ["node", "fragment", "part"])
                yield found.filter(pa.array(np.diff(ends) > 0))
    return run


def _may_link(percent: int) -> Column:
    """Whether sets that first agree at ``at`` and ``other_at`` can be similar: they share none of the shingles before."""
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    return (100 + percent) * most >= percent * (F.col("size") + F.col("other_size"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, order: GlobalOrder, percent: int = PERCENT) -> DataFrame:
    """The pairs (node, other) whose sets are similar enough.

    ``pairs`` has node, size, other and other_size, ``sets`` node, size and
    shingles. Overlaps are counted for each fragment and then summed. Only the
    segments of a few fragments are on disk at once, in whatever number of pairs.
    """
    wanted = materialize(pairs.select("node").union(pairs.select("other")).distinct(), "wanted-sets")
    if wanted.count() <= BROADCAST_NODES:  # then the sets are read where they lie
        wanted = F.broadcast(wanted)
    chosen = sets.join(wanted, "node", "left_semi").select("node", "size", "shingles")
    counted = []
    for first in range(0, FRAGMENTS, FRAGMENTS_AT_ONCE):
        cut = chosen.mapInArrow(_segments(order, range(first, first + FRAGMENTS_AT_ONCE)),
                                "node long, fragment int, part array<long>")
        with saved_for_now(cut, "segments") as segments:
            theirs = segments.toDF("other", "fragment", "other_part")
            shared = F.size(F.array_intersect("part", "other_part"))
            counted.append(materialize(
                pairs.join(segments, "node").join(theirs, ["other", "fragment"])
                .groupBy("node", "other", "size", "other_size").agg(F.sum(shared).alias("shared")), "overlaps"))
    return materialize(
        reduce(DataFrame.union, counted).groupBy("node", "other", "size", "other_size")
        .agg(F.sum("shared").alias("overlap"))
        .where((100 + percent) * F.col("overlap") >= percent * (F.col("size") + F.col("other_size")))
        .select("node", "other"), "similar-pairs")


def _grouped(nodes: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``nodes`` with ``column`` replaced by the root of its component, if it has one."""
    joined = nodes.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(nodes.columns)


def open_pairs(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a shingle and may be similar, saved.

    ``found`` has shingle, at, node, size and group. Pairs inside the largest
    group under a shingle are never formed.
    """
    with saved_for_now(found, "grouped-shingles") as found:
        largest = (found.groupBy("shingle", "group").count().groupBy("shingle")
                   .agg(F.max_by("group", "count").alias("main"), F.count("*").alias("groups")).where("groups > 1"))
        # Similar sizes lie in the same class or in neighbouring ones.
        size_class = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent) * 1.0001)).cast("int")
        rest = materialize(found.join(largest, "shingle").withColumn("size_class", size_class), "open-shingles")
    minor = rest.where(F.col("group") != F.col("main")).withColumn(
        "size_class", F.explode(F.array(*[F.col("size_class") + k for k in (-1, 0, 1)])))
    theirs = rest.select("shingle", "size_class", F.col("node").alias("other"),
                         *[F.col(c).alias(f"other_{c}") for c in ("at", "size", "group")])
    once = (F.col("other_group") == F.col("main")) | (F.col("node") < F.col("other"))
    return materialize(minor.join(theirs, ["shingle", "size_class"]).where(
        (F.col("group") != F.col("other_group")) & once & _may_link(percent)).select(
        "node", "size", "other", "other_size").distinct(), "open-pairs")


def similar_groups(sets: DataFrame, copies: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, root) for every set that is similar to another; root is the lowest node reachable.

    ``sets`` is a saved table of non-empty sets with columns node, size and
    shingles. ``copies`` has the node of every set that equals an earlier one,
    and that one's as ``original``, which stands for both. Only single shingles
    are shuffled here, never whole sets.
    """
    order = GlobalOrder(sets)
    starts = sets.select("node", "size", "shingles").mapInArrow(
        _first_shingles(order, percent), "shingle long, at long, node long, size long")
    several = starts.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = starts.join(several.select("shingle"), "shingle").join(copies, "node", "left").select(
        "shingle", "at", F.coalesce("original", "node").alias("node"), "size").distinct()
    with saved_for_now(shared, "shared-shingles") as shared:
        first = shared.groupBy("shingle").agg(F.min(F.struct("at", "size", "node")).alias("first"))
        stars = shared.join(first, "shingle").withColumns({
            "other": F.col("first.node"), "other_size": F.col("first.size"), "other_at": F.col("first.at")}).where(
            (F.col("node") != F.col("other")) & _may_link(percent)).select(
            "node", "size", "other", "other_size").distinct()
        roots = connected_components(similar_pairs(materialize(stars, "star-pairs"), sets, order, percent))
        found = _grouped(shared.withColumn("group", F.col("node")), "group", roots)
        pairs = open_pairs(found, percent)
    more = similar_pairs(pairs, sets, order, percent)
    links = more.union(roots.select("node", "root"))
    return connected_components(links)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest id
    reachable over links. Equal sets are compared once, however many rows have
    them. Texts without words are linked with nothing and name themselves.
    Repeated rows stay repeated. Rows without an id never name a group, unless
    no row of it has an id: then ``component_id`` is null. Other columns are
    not read. An empty table gives an empty result.
    """
    found = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    found = materialize(found.mapInArrow(_shingle_sets(words), SET).withColumn("row", F.monotonically_increasing_id()),
                        "shingle-sets")
    rows = found.select("doc_id", F.col("size").alias("n_shingles"), "set_key")
    filled = found.where("size > 0").withColumnRenamed("row", "node")
    keys = materialize(filled.groupBy("set_key").agg(F.min("node").alias("node"), F.min("doc_id").alias("low")), "set-keys")
    copies = filled.select("node", "set_key").join(keys.select("set_key", F.col("node").alias("original")), "set_key").where(
        "node != original").select("node", "original")
    with shuffles_dropped(docs.sparkSession):
        roots = similar_groups(filled, copies, percent)
    labels = keys.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    names = labels.groupBy("group").agg(F.min("low").alias("component_id"))
    named = labels.join(names, "group").select("set_key", "component_id")
    return rows.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id").union(
        rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
