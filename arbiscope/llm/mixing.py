"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a number of words. Every document of the source starts
with the same expected number of copies, target over size. The whole part is
granted; the fractions are settled in pairs: words move at random from one
document to the other, in expectation fairly, until one of the two has a whole
number of copies. The sum of expected words never changes, so a source misses
its target by less than one document. Pairs are settled inside small groups;
what is left of each group meets in the next level of a reduction tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbiscope.llm.store import materialize

MAX_COPIES = 3
GROUP_ROWS = 100
# Documents with more words are settled before the others.
LONG_WORDS = 1000
WORD = r"[^\x20\x09-\x0D]+"
_ITEM = "struct<words:bigint,doc_id:bigint,text_key:bigint,part:double>"


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the sum of all sizes. No target exceeds three times its source's size; what
    is cut off is shared by weight among the others.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = sizes.select("*", total.alias("total"), ((F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).alias("weight"))
    cap = F.col("source_size") * MAX_COPIES
    # From the lowest cap per weight on: sources stay at their cap while an even share would exceed it.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = (F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    shared = ranked.withColumn("share", share.cast("double")).withColumn("place", F.row_number().over(order))
    open_at = F.when(cap > F.col("share") * F.col("weight"), F.struct("place", "share"))
    return shared.withColumn("level", F.min(open_at).over(Window.partitionBy())["share"]).select(
        *sizes.columns,
        F.least(cap.cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def _toss(*keys: Column) -> Column:
    """A number from 0 to below 1 that depends on the keys alone."""
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def _settle(items: Column, seed: int) -> Column:
    """Fold a group of fractions into settled copies and at most one open fraction."""
    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        a, b, v, w = old["part"], new["part"], old["words"], new["words"]
        # The two ways to move words: towards the old document, or towards the new one.
        up = F.least((1 - a) * v, b * w)
        down = F.least(a * v, (1 - b) * w)
        toss = _toss(old["doc_id"], old["text_key"], new["doc_id"], new["text_key"], F.lit(seed))
        rise = toss * (up + down) < down
        old_whole = F.when(rise, (1 - a) * v <= b * w).otherwise(a * v <= (1 - b) * w)
        old_part = F.when(old_whole, rise.cast("double")).otherwise(
            F.when(rise, a + b * w / v).otherwise(a - (1 - b) * w / v))
        new_part = F.when(~old_whole, (~rise).cast("double")).otherwise(
            F.when(rise, b - (1 - a) * v / w).otherwise(b + a * v / w))
        first, second = old.withField("part", old_part), new.withField("part", new_part)
        moved = F.struct(F.when(old_whole, second).otherwise(first).alias("open"),
                         F.array_append(state["done"], F.when(old_whole, first).otherwise(second)).alias("done"))
        return F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done"))).otherwise(moved)

    start = F.struct(F.lit(None).cast(_ITEM).alias("open"), F.array().cast(f"array<{_ITEM}>").alias("done"))
    return F.aggregate(items, start, step)


def _copies(planned: DataFrame, seed: int) -> DataFrame:
    """Replace the expected copies in ``share`` by whole copies, keeping each source's sum of words."""
    kept = [c for c in planned.columns if c not in ("words", "doc_id", "text_key", "share")]
    planned = planned.withColumn("whole", F.floor("share")).withColumn("part", F.col("share") - F.floor("share"))
    kept.append("whole")
    open_rows = planned.where("part > 0")
    items = open_rows.select(
        *kept, F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.ceil(F.col("rows") / GROUP_ROWS)).alias("group"),
        F.struct("words", "doc_id", "text_key", "part").alias("item"))
    done = [planned.where("part = 0").select(*kept, "words", "doc_id", "text_key", "part")]

    left, level = open_rows.agg(F.max("rows")).first()[0], 0
    while left and (left > 1 or level == 0):
        # Long documents first: what stays open at the end is then short.
        folded = items.groupBy(*kept, "group").agg(
            F.sort_array(F.collect_list("item"), asc=False).alias("items")).select(
            *kept, "group", _settle(F.col("items"), seed + level).alias("state"))
        folded = materialize(folded.select(*kept, "group", "state.*"), "mix-level")
        done.append(folded.select(*kept, F.inline("done")))
        items = folded.select(*kept, F.floor(F.col("group") / GROUP_ROWS).alias("group"), F.col("open").alias("item"))
        left, level = -(-left // GROUP_ROWS), level + 1
    if level:
        last = items.select(*kept, "item.*")
        toss = _toss(F.col("doc_id"), F.col("text_key"), F.lit(seed))
        done.append(last.withColumn("part", (toss < F.col("part")).cast("double")))
    return reduce(DataFrame.unionByName, done).select(
        *kept[:-1], "words", "doc_id", "text_key", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs``: doc_id, text_key (hash of the text),
    source, size in words, source_size, target and copies (0 to 3). Long
    documents are settled first; the others then share what is left of the
    target, so a source misses it by less than one short document, if it has
    enough of them. Reruns with the same seed agree. A null source is a source
    of its own; repeated rows are settled one by one. Null and wordless texts
    have size 0 and are taken once, as they add no words. Only the three named
    columns are read.
    """
    sizes = materialize(docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.xxhash64(f"`{text_col}`").alias("text_key"),
        F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("words")), "sizes")
    sources = materialize(source_targets(sizes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("rows"))), "targets")

    def planned(rows: DataFrame, per_source: DataFrame, share: Column) -> DataFrame:
        same = F.col("source").eqNullSafe(F.col("_of"))
        return rows.join(per_source.withColumnRenamed("source", "_of"), same).drop("_of").withColumn("share", share)

    even = F.col("target") / F.col("source_size")
    long = materialize(_copies(planned(sizes.where(F.col("words") > LONG_WORDS), sources, even), seed), "long")
    taken = long.groupBy(F.col("source").alias("_long")).agg(
        F.sum(F.col("words") * F.col("copies")).alias("taken"), F.sum("words").alias("held"))
    rest = sources.join(taken, F.col("source").eqNullSafe(F.col("_long")), "left").drop("_long").na.fill(
        0, ["taken", "held"])
    fair = (F.col("target") - F.col("taken")) / (F.col("source_size") - F.col("held"))
    share = F.when(F.col("words") > 0, F.least(F.greatest(fair, F.lit(0.0)), F.lit(float(MAX_COPIES))))
    short = planned(sizes.where(F.col("words") <= LONG_WORDS), rest, F.coalesce(share, F.lit(1.0)))
    short = _copies(short.drop("taken", "held"), seed)
    return long.unionByName(short).select(
        "doc_id", "text_key", "source", F.col("words").alias("size"), "source_size", "target", "copies")
