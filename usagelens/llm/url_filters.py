"""Judges URLs by a list of host and path rules.

A Bloom filter of the listed rules is tested against each URL's parent domains
and path prefixes; only possible hits are joined with the list itself, which
removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import BlockedBloom
from .store import stored
from .text import let, lower_ascii

_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, query or fragment, in lower case; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Per page: id, host, path, the longest rule that fits (host and path) and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the URL's path starts with the rule's. Of
    rules with equal length the one with the longer host wins, then ``block``.
    URLs that no rule fits, null and malformed ones included, get ``otherwise``.
    Repeated pages stay apart; rules with a null in any column are ignored.
    """
    listed = stored(
        rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("host", "path")),
        "url-rules",
    )
    bloom = BlockedBloom.of(listed.select(F.explode(F.array(F.xxhash64("host"), F.xxhash64("host", "path")))))
    lengths = F.array(*[F.lit(r[0]) for r in listed.select(F.length("path")).distinct().collect()]).cast("array<int>")

    def fitting(blocks: Column) -> Column:
        labels = F.split("host", r"\.", -1)
        parents = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")))
        known = F.filter(parents, lambda h: bloom.may_hold(blocks, F.xxhash64(h)))
        prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
        return let(prefixes, lambda ps: F.flatten(F.transform(known, lambda h: F.transform(
            F.filter(ps, lambda p: bloom.may_hold(blocks, F.xxhash64(h, p))), lambda p: F.struct(h.alias("host"), p.alias("path"))
        ))))

    parsed = pages.select(
        F.col(page_id).alias("page_id"), F.monotonically_increasing_id().alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    possible = parsed.withColumn("hit", F.explode_outer(let(bloom.column(), fitting)))
    # Pages without a possible hit get a key of their own, so they spread over all partitions.
    keyed = possible.select(
        "page_id", "row", "host", "path",
        F.coalesce("hit.host", F.concat(F.lit("/"), F.col("row").cast("string"))).alias("rule_host"), F.col("hit.path").alias("rule_path"),
    )
    sure = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "rule", "verdict")
    joined = keyed.join(sure, ["rule_host", "rule_path"], "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("h"), "rule", "verdict")))
    judged = joined.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
