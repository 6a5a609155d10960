"""Judges URLs by a list of host and path rules, with DataFrame functions only.

A blocked Bloom filter over the listed canonical URLs lets possible hits through to
an exact join, which removes false positives.  The filter is a table of blocks: one
hash picks a key's block, four more its bits there, so a lookup reads one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import stored
from riskframe.session import bounded_broadcast

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys per 64-bit block of the filter: about 2 % of other keys pass with 4 bits each.
KEYS_PER_BLOCK = 6
BITS_PER_KEY = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII capitals lowered."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def block_bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS_PER_KEY)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits its
    host and all subdomains when the page's path starts with the rule's; the longest
    fitting one decides, ``block`` if two equal ones disagree.  A URL that no rule
    fits has a null ``rule`` and is allowed.  A null URL, or one without ``://``, has
    an empty host and path.  Rules with a null field are ignored; columns of
    ``pages`` that have the name of a result column are replaced.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.translate("host", CAPITALS, SMALL), F.lit("\n"), "path").alias("key"),
        F.concat(F.translate("host", CAPITALS, SMALL), "path").alias("rule"),
        "verdict",
        F.length("path").alias("size"),
    )
    rules = rules.groupBy("key", "rule", "size").agg(F.max("verdict").alias("verdict"))
    blocks = max(1, rules.count() // KEYS_PER_BLOCK)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    bloom = rules.groupBy(block.alias("block")).agg(F.bit_or(block_bits(F.col("key"))).alias("bits"))
    # A rule's path may end anywhere in a page's, so each listed length gives one prefix.
    sizes = [r[0] for r in rules.select("size").distinct().orderBy("size").collect()]

    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.array(*[F.substring("path", 1, n) for n in sizes]) if sizes else F.array().cast("array<string>")
    keys = F.flatten(
        F.transform(suffixes, lambda s: F.transform(F.array_distinct(prefixes), lambda p: F.concat(s, F.lit("\n"), p)))
    )
    candidates = judged.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
    possible = candidates.withColumn("block", block).join(bounded_broadcast(bloom), "block")
    possible = possible.where(block_bits(F.col("key")).bitwiseAND(F.col("bits")) == block_bits(F.col("key")))
    hits = possible.join(bounded_broadcast(rules), "key")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
    best = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    # Stored, so that Spark can split the pages of one very common host and path in the join.
    judged = judged.drop("rule", "verdict").join(stored(best, "url-verdicts"), ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict"
    )
