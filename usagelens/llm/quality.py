"""Quality rules for documents, with verdicts on whole hosts.

Every document is judged by counts over its whole text. Failures are then added
up by host, each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the corpus, and hosts that stay above a limit take
their remaining documents with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored
from .text import SPACES, add_up, let, window, window_starts, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A row of a table, or a line of source code by its start, indent or end.
LAID_OUT = r"^\s*+\|.*\|\s*$|^\s*+(?:#include|#define|//|/\*|(?:def|class|import|from|return|for|while|if)\b.*[:;)]\s*$)|^(?:\t| {4})|[;{}]\s*$"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules for texts, and the host failure rate that condemns a host.

    The first two make up the base rules. The others find texts made of symbols,
    menus and lists that repeat their lines, and texts whose words are too short
    or too long on average to be prose.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_repeated_lines_percent: int = 35
    min_word_length: int = 3
    max_word_length: int = 10
    max_host_rate: float = 0.5


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice; sorts, so long texts stay cheap."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        twin = lambda x, i: F.get(pairs, i - 1)["h"].eqNullSafe(x["h"]) | F.get(pairs, i + 1)["h"].eqNullSafe(x["h"])
        return F.sort_array(F.transform(F.filter(pairs, twin), lambda x: x["i"]))

    def length(starts: Column) -> Column:
        return add_up(F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))))

    return let(let(ordered, repeated), length)


def text_counts(text: Column) -> Column:
    """Struct of the counts the rules use; a null text counts as one without words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)

    def of_words(w: Column) -> Column:
        hashes = F.transform(window_starts(w, WINDOW), lambda i: F.xxhash64(window(w, i, WINDOW)))
        repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(F.lit(0).cast("long")))
        return F.struct(F.size(w).cast("long").alias("n_words"), repeated.alias("n_repeat_words"))

    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"),
        F.size(F.filter(x, lambda line: line.rlike(LAID_OUT))).cast("long").alias("laid_out")))
    of_letters = let(
        F.translate(text, " \t\n\x0b\f\r", ""),
        lambda x: F.struct(F.length(x).cast("long").alias("chars"), F.octet_length(x).cast("long").alias("bytes")),
    )

    def joined(parts: Column) -> Column:
        in_words, in_lines, letters = parts["words"], parts["lines"], parts["letters"]
        return F.struct(
            in_words["n_words"].alias("n_words"),
            letters["chars"].alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (in_lines["n"] - in_lines["distinct"]).alias("n_dup_lines"),
            in_words["n_repeat_words"].alias("n_repeat_words"),
            in_lines["n"].alias("n_lines"),
            in_lines["laid_out"].alias("n_laid_out_lines"),
            letters["bytes"].alias("word_bytes"),
        )

    return let(F.struct(let(words(text, SPACES), of_words).alias("words"), of_lines.alias("lines"), of_letters.alias("letters")), joined)


def base_rule_failed(counts: Column, limits: QualityLimits) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (counts["n_words"] < limits.min_words) | (100 * counts["n_repeat_words"] > limits.max_repeated_percent * counts["n_words"])


def rule_failed(counts: Column, limits: QualityLimits) -> Column:
    """The whole verdict on a text: the base rules and those on symbols, repeated lines and word length.

    Scripts of three and more bytes a character, such as Chinese or Thai, don't
    part words by spaces or write few signs a word, so word length doesn't judge them.
    Source code and tables are full of symbols and repeated lines by nature; where
    they make up most lines, only the base rules judge a text.
    """
    n_words, chars = counts["n_words"], counts["word_chars"]
    odd_length = (chars < limits.min_word_length * n_words) | (chars > limits.max_word_length * n_words)
    no_prose = (
        (100 * counts["n_symbols"] > limits.max_symbols_per_100_words * n_words)
        | (100 * counts["n_dup_lines"] > limits.max_repeated_lines_percent * counts["n_lines"])
        | (odd_length & (counts["word_bytes"] <= 2 * chars))
    )
    return base_rule_failed(counts, limits) | (no_prose & (2 * counts["n_laid_out_lines"] <= counts["n_lines"]))


def _text_failed(text: Column, limits: QualityLimits) -> Column:
    """``rule_failed`` for a text, counted once although the rules refer to several counts."""
    return let(text_counts(text), lambda counts: rule_failed(counts, limits))


def judge_hosts(docs: DataFrame, host: str = "source", text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The prior's mean is the corpus's failure rate, its weight follows from how
    much the hosts differ beyond chance; hosts with few documents stay close to
    the mean. Documents without a host form one host of their own. Only two
    figures, never hosts, reach the driver.
    """
    return _judge_hosts(docs.select(F.col(host).alias("host"), _text_failed(F.col(text), limits).alias("failed")), limits)


def _judge_hosts(judged: DataFrame, limits: QualityLimits) -> DataFrame:
    failed = judged.select("host", F.col("failed").cast("long").alias("failed"))
    hosts = stored(failed.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum("failed").alias("n_failed")), "hosts")
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (total.failed or 0) / (total.docs or 1)
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    beyond = (spread - chance * (total.hosts - 1)) / (total.docs or 1)
    weight = max(1.0, chance / beyond - 1) if beyond > 0 else float(total.docs or 1)
    rate = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", rate > limits.max_host_rate)


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Per document: its id, the counts, ``base_failed``, ``failed``, the host's rate and ``kept``.

    ``base_failed`` is the verdict of the base rules alone; ``failed`` that of all
    rules, which the hosts' rates and ``kept`` follow. Null and empty texts have no
    words and fail. Repeated rows are judged one by one, an empty table gives an
    empty result, and other columns are ignored.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("doc_host"), text_counts(F.col(text)).alias("counts"))
    counted = stored(counted, "quality-counts")
    failed = rule_failed(F.col("counts"), limits)
    hosts = _judge_hosts(counted.select(F.col("doc_host").alias("host"), failed.alias("failed")), limits).select("host", "failure_rate", "host_rejected")
    return counted.join(hosts, F.col("doc_host").eqNullSafe(F.col("host")), "left").select(
        "doc_id", "counts.*", base_rule_failed(F.col("counts"), limits).alias("base_failed"), failed.alias("failed"), "failure_rate", (~failed & ~F.col("host_rejected")).alias("kept")
    )


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the rules and whose host is not condemned.

    Null and empty texts go. Repeated rows stay or go together.

    Counting costs far more than storing, so the documents are stored with their
    verdicts, and neither the hosts' rates nor the result count words again.
    """
    judged = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), _text_failed(F.col(text), limits).alias("failed"))
    judged = stored(judged, "judged-documents")
    rejected = _judge_hosts(judged, limits).where("host_rejected").select("host")
    good = judged.where("not failed").alias("good")
    return good.join(rejected.alias("bad"), F.col("good.host").eqNullSafe(F.col("bad.host")), "left_anti").select("doc.*")
