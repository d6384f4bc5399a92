"""Finds passages of evaluation benchmarks in training documents.

Benchmark texts are cut into windows of consecutive words. A Bloom filter of
the windows' hashes is tested against every window of every document inside one
projection; only possible hits leave it, and an exact join on the window's words
confirms them and names the benchmark items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import BlockedBloom
from .store import join_by_row, stored
from .text import NO_LETTERS, add_up, let, lower_ascii, window, window_starts, words

WINDOW = 13
#: A document is contaminated once one word in this many lies in benchmark passages.
ONE_WORD_IN = 20


def plain_words(text: Column) -> Column:
    return words(lower_ascii(text), NO_LETTERS)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Distinct windows with their length and the items that hold them; shorter items are one window each."""

    def cut(w: Column) -> Column:
        whole = F.filter(F.array(w), lambda x: F.size(x) > 0)
        return F.when(F.size(w) < length, whole).otherwise(F.transform(window_starts(w, length), lambda i: window(w, i, length)))

    cuts = benchmark.select(F.col(item_id).alias("item"), F.explode(let(plain_words(F.col(text)), cut)).alias("w"))
    keyed = cuts.select("item", F.size("w").alias("length"), F.xxhash64("w").alias("hash"), F.array_join("w", " ").alias("window"))
    return keyed.groupBy("length", "hash", "window").agg(F.collect_set("item").alias("items"))


def _possible_windows(w: Column, length: int, may_hold: Callable[[Column], Column]) -> Column:
    """Windows of ``length`` words that the filter lets through, with their words."""
    starts = F.filter(window_starts(w, length), lambda i: let(F.xxhash64(window(w, i, length)), may_hold))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(window(w, i, length), " ").alias("window")))


def _hit_words(spans: Column) -> Column:
    """Words covered by spans sorted by start, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    add = lambda a, s: F.struct(
        (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], s["start"] + s["length"]).alias("upto"),
    )
    return F.aggregate(spans, start, add, lambda a: a["n"])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = WINDOW
) -> DataFrame:
    """Per document row: id, text hash, word counts, hit spans, items found and the verdict.

    Null and empty texts have no words and are clean. Repeated rows stay apart,
    benchmark rows without text or words match nothing, items without an id mark
    words but are not named, and other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, length=length), "benchmark-windows")
    bloom = BlockedBloom.of(windows.select("hash"))
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # at most `length` numbers

    def candidates(w: Column, blocks: Column) -> Column:
        found = [_possible_windows(w, n, lambda h: bloom.may_hold(blocks, h)) for n in lengths]
        return F.concat(*found) if found else F.array().cast("array<struct<start:int,length:int,window:string>>")

    scan = let(
        bloom.column(),
        lambda blocks: let(plain_words(F.col(text)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), candidates(w, blocks).alias("found"))),
    )
    scanned = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("key_text"), F.monotonically_increasing_id().alias("row"), scan.alias("scan")
    )
    possible = scanned.select("doc_id", "key_text", "row", "scan.n_words", F.explode_outer("scan.found").alias("hit"))
    # Rows without a candidate get a key of their own that no window has, so they spread over all partitions.
    keyed = possible.withColumn("window", F.coalesce("hit.window", F.concat(F.lit("-"), F.col("row").cast("string"))))
    joined = keyed.join(windows.select("window", "items"), "window", "left")
    span = F.when(F.col("items").isNotNull(), F.struct("hit.start", "hit.length"))
    per_row = joined.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("key_text").alias("key_text"),
        F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_hit = _hit_words(F.col("spans"))
    return per_row.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words"))).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that no benchmark passage contaminates."""
    found = find_benchmark_passages(docs, benchmark, doc_id, text).where("contaminated")
    return join_by_row(docs, stored(found.select(F.col("doc_id").alias("key_id"), "key_text"), "contaminated"), doc_id, text, "left_anti")
