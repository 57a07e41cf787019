"""Allow or block page addresses by rules and by a list of canonical addresses.

A list may hold very many addresses. A blocked Bloom filter of it, of bounded
size, is sent to every executor and lets through possible hits only; an exact
join of those with the list then removes the false ones. A short list of rules,
each a host and the beginning of a path, overrides the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbiscope.llm.store import unused

KEYS_PER_BLOCK = 12
# Blocks of 32 bytes; a longer list fills them more, which costs time but no correctness.
MAX_BLOCKS = 1 << 20


def host(url: Column) -> Column:
    """From the first '://' to the next '/', '?' or '#', A-Z in lower case; '' without '://'."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to '?' or '#'; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without 'www.' or 'm.' and port, path without a trailing slash; no scheme, query or fragment."""
    name = F.regexp_replace(F.regexp_replace(host(url), r"^(www|m)\.", ""), r":\d*$", "")
    return F.concat(name, F.regexp_replace(path(url), r"/+$", ""))


def matching_rule(host_col: Column, path_col: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (action, host, path) rules that fits, as a struct; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [F.when(((host_col == h) | host_col.endswith("." + h)) & path_col.startswith(p),
                   F.struct(F.lit(action).alias("action"), F.lit(h + p).alias("rule"))) for action, h, p in ranked]
    return F.coalesce(*fits, F.lit(None).cast("struct<action:string,rule:string>"))


def _words(key: Column) -> list[Column]:
    """Four masks of one bit each, from different bits of a second hash."""
    bits = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0..w3): a Bloom filter in which every key sets four bits of one 256-bit block."""
    key = F.col("key")
    rows = listed.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
                         *[w.alias(f"w{i}") for i, w in enumerate(_words(key))])
    return rows.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)])


def listed_keys(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """The distinct values of ``keys.key`` that are also in ``listed.key``."""
    listed = listed.select("key").where("key is not null").distinct()
    blocks = min(MAX_BLOCKS, max(1, listed.count() // KEYS_PER_BLOCK))
    hit = F.pmod(F.xxhash64("key"), F.lit(blocks)) == F.col("block")
    for i, word in enumerate(_words(F.col("key"))):
        hit = hit & (F.col(f"w{i}").bitwiseAND(word) != 0)
    possible = keys.select("key").distinct().join(F.broadcast(bloom_blocks(listed, blocks)), hit, "left_semi")
    return possible.join(listed, "key", "left_semi")


def judge(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    The longest fitting rule decides; other addresses are blocked if their
    canonical form is in ``listed`` (one column, url) and allowed otherwise.
    Null addresses and those without '://' have an empty host and path, fit no
    rule and are allowed. Existing columns with these four names are replaced.
    """
    url = F.col(f"`{url_col}`")
    key, fitting, mark = (unused(pages, name) for name in ("key", "fitting", "listed"))
    rows = pages.withColumns({key: canonical(url), fitting: matching_rule(host(url), path(url), rules)}).withColumns(
        {"host": host(url), "path": path(url)})
    blocked = listed_keys(rows.where(F.col(fitting).isNull() & (F.col("host") != "")).select(F.col(key).alias("key")),
                          listed.select(canonical(F.col("url")).alias("key")).where("key != ''"))
    return (rows.join(blocked.select(F.col("key").alias(key), F.lit("block").alias(mark)), key, "left")
            .withColumns({"rule": F.col(f"{fitting}.rule"),
                          "verdict": F.coalesce(f"{fitting}.action", mark, F.lit("allow"))})
            .drop(key, fitting, mark))
