"""Connected components by alternating star contraction.

Links grow with the data, so every join here merges sorted partitions. Small
files of links can hold millions of rows; sent to all executors, each round's
would pile up in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.store import materialize


def _links(df: DataFrame, high, low) -> DataFrame:
    return df.select(high.alias("node"), low.alias("root")).where("node > root").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = links.union(links.select("root", "node")).toDF("centre", "other")
    lowest = both.groupBy("centre").agg(F.least("centre", F.min("other")).alias("low"))
    return _links(both.where("other > centre").join(lowest.hint("merge"), "centre"), F.col("other"), F.col("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    lower = links.join(lowest.hint("merge"), "node").select(F.col("root"), F.col("low"))
    return _links(lower.union(lowest), F.col("root"), F.col("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the lowest node reachable.

    ``links`` holds two long columns; direction, repeats and self-links do not
    matter. Roots themselves have no row. Each round is saved in the shared
    folder, so a lost executor repeats one round at most. The number of rounds
    grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    state = materialize(_links(links, F.greatest(a, b), F.least(a, b)), "links")
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == seen or mark[0] == 0:
            return state
        seen = mark
        state = materialize(_small_star(_large_star(state)), "links")
