"""Draws the documents that resemble target texts most, by importance weights of hashed n-grams.

Every run of up to ``longest`` words is a feature and falls into one of a fixed
number of buckets. A bucket that the target texts use more than the corpus does
adds to the weight of the documents that hold it. Seeded Gumbel noise turns the
weights into a random draw without replacement.

Newlines separate words, so texts are cut into lines. Corpora repeat many lines
(menus, notices, copied paragraphs): each distinct line's features are counted
once, multiplied by its occurrences for the corpus's counts, and looked up again
for every document that holds the line. Runs that cross lines are added for each
document by themselves.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from ..sources.remote import ship_package_with_tasks
from .positions import number_rows
from .store import stored

#: A plain word in UTF-8: digits, letters and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lines or documents whose features Python holds at a time.
_ROWS = 2000
#: A line that makes up one in this many of all lines is joined by broadcast, so at most this many are.
_FREQUENT = 100_000


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def within(self, words: list[bytes]) -> list[int]:
        """Buckets of all runs of ``words``, shorter runs first."""
        sums = [zlib.crc32(word) for word in words]
        runs = list(sums)
        for length in range(1, self.longest):
            sums = [zlib.crc32(b" " + word, start) for start, word in zip(sums, words[length:])]
            runs += sums
        return [run % self.buckets for run in runs]

    def across(self, lines: list[list[bytes]]) -> list[int]:
        """Buckets of the runs that begin in one line and end in a later one."""
        found, before = [], []
        for words in lines:
            for start in range(len(before)):
                run = zlib.crc32(b" ".join(before[start:]))
                for word in words[:self.longest - len(before) + start]:
                    run = zlib.crc32(b" " + word, run)
                    found.append(run % self.buckets)
            before = (before + words)[1 - self.longest:] if self.longest > 1 else []
        return found


def _words(line: str | None) -> list[bytes]:
    return _WORD.findall(line.encode().lower()) if line else []


def _line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _in_lines(text: str) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line != "")


def _with_buckets(df: DataFrame, column: str, count: Callable[..., tuple[int, list[int]]]) -> DataFrame:
    """``df`` stored with ``column`` replaced by its number of words and the buckets of its features."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [count(value) for value in batch.column(column).to_pylist()]
            kept = batch.drop_columns([column])
            columns = [pa.array([n for n, _ in counted], pa.int64()), pa.array([b for _, b in counted], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, "n_words", "buckets"])

    ship_package_with_tasks()
    schema = StructType(df.drop(column).schema.fields).add("n_words", LongType()).add("buckets", ArrayType(IntegerType()))
    return stored(df.mapInArrow(add, schema), "features", _ROWS)


def _distinct_lines(texts: DataFrame, features: Features) -> DataFrame:
    """``key``, ``occurrences``, ``n_words`` and ``buckets`` of every distinct line of ``text``."""
    lines = texts.select(F.explode(_in_lines("text")).alias("line")).groupBy("line").agg(F.count("*").alias("occurrences"))

    def count(line: str) -> tuple[int, list[int]]:
        words = _words(line)
        return len(words), features.within(words)

    return _with_buckets(lines.select(_line_key(F.col("line")).alias("key"), "occurrences", "line"), "line", count)


def _cut_texts(texts: DataFrame, features: Features) -> DataFrame:
    """Per row of ``texts`` (``doc_id``, ``text``) a number, the keys of its lines and the buckets of runs that cross lines."""
    lines = _in_lines("text")
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.transform(lines, _line_key).alias("keys"), F.lit(1).cast("long").alias("occurrences"),
        (lines if features.longest > 1 else F.array().cast("array<string>")).alias("lines"),
    )
    return _with_buckets(rows, "lines", lambda lines: (0, features.across([_words(line) for line in lines or []])))


def _bucket_counts(tables: list[DataFrame], n_buckets: int) -> np.ndarray:
    """How often each bucket occurs; one number per bucket reaches the driver."""
    counts = np.zeros(n_buckets)
    for table in tables:
        found = table.select("occurrences", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.sum("occurrences").alias("n"))
        for bucket, n in found.collect():
            counts[bucket] += n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of its smoothed share in the target over that in the corpus."""
    n, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n)))) for s, t in zip(corpus.tolist(), target.tolist())])


def _weighed(table: DataFrame, gains: np.ndarray) -> DataFrame:
    """``table`` with ``buckets`` replaced by ``n_features`` and the ``weight`` they add up to."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("buckets")
            sizes = buckets.value_lengths().to_numpy()
            upto = np.concatenate([[0], np.cumsum(gains[buckets.flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            kept = batch.drop_columns(["buckets"])
            sums = [pa.array(sizes.astype(np.int64)), pa.array((upto[ends] - upto[ends - sizes]).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *sums], names=[*kept.schema.names, "n_features", "weight"])

    schema = StructType(table.drop("buckets").schema.fields).add("n_features", LongType()).add("weight", LongType())
    return table.mapInArrow(weigh, schema)


def _document_weights(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per row of cut texts the words, features and weight of its lines and of the runs between them."""
    sums = ["n_words", "n_features", "weight"]
    lines = stored(lines, "line-weights")
    total = lines.agg(F.sum("occurrences")).first()[0] or 0
    often = F.col("occurrences") * _FREQUENT >= total
    # A line that many documents share would send them all to one task, so such lines come by broadcast.
    frequent = lines.where(often).select("key", F.struct(*sums).alias("frequent"))
    met = rows.select("row", F.explode("keys").alias("key")).join(F.broadcast(frequent), "key", "left")
    rare = met.where("frequent is null").join(lines.where(~often), "key").select("row", *sums)
    parts = met.where("frequent is not null").select("row", "frequent.*").unionByName(rare).withColumn("doc_id", F.lit(None))
    parts = rows.select("row", *sums, "doc_id").unionByName(parts)
    return parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums], F.first("doc_id", ignorenulls=True).alias("doc_id"))


def _gumbel(doc_id: str, seed: int) -> Column:
    """Noise from a hash of seed and id, in thousandths."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(
    docs: DataFrame, target: DataFrame, features: Features = Features(), percent: int = 10, min_words: int = 20, seed: int = 2024,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Per document row: id, ``n_words``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw (null: not drawn).

    ``percent`` of the documents with ``min_words`` or more are drawn, highest
    scores first, equal ones by smaller id. Null and empty texts have no
    features and weight 0. Rows repeated with one id get the same noise, each a
    rank of its own; a null id takes part like an empty one and comes last.
    Without target texts every feature counts by its rarity in the corpus
    alone. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = target.select(F.lit(None).alias("doc_id"), F.col(target_text).alias("text"))
    lines, rows = _distinct_lines(texts, features), _cut_texts(texts, features)
    wanted_counts = _bucket_counts([_distinct_lines(wanted, features), _cut_texts(wanted, features)], features.buckets)
    gains = bucket_gains(_bucket_counts([lines, rows], features.buckets), wanted_counts)
    weights = _document_weights(_weighed(rows, gains), _weighed(lines, gains))
    scored = weights.withColumn("score", F.col("weight") + _gumbel("doc_id", seed))
    ranked = number_rows(scored.drop("row"), (F.col("n_words") < min_words).asc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    n_drawn = ranked.where(F.col("n_words") >= min_words).count() * percent // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("position") < n_drawn, F.col("position") + 1).alias("rank"))
