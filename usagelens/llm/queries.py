"""One function per corpus operator: applies it to a folder's whole table and digests what it returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    credentials, decontamination, extraction, licenses, merkle, mixing, near_duplicates, personal_data, quality, resampling, url_filters,
    vector_search, warc,
)
from .store import scratch_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark, and whether they contaminate it."""
    found = decontamination.find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(items).alias("items_sha256"), "contaminated"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence declarations and licence texts in each document."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("declared", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    found = credentials.find_secrets(_table(spark, sf_dir, "documents"))
    strong = [p.kind for p in credentials.PARTS if p.strong]
    counts = [_count(F.col("spans"), kind) for kind in strong]
    base = F.filter("spans", lambda s: s["kind"].isin(strong))
    return found.select("doc_id", *counts, _digest(_listed(base)).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document and the verdict on it and its source."""
    return quality.judge_documents(_table(spark, sf_dir, "documents"))


#: Example list: host with its subdomains, path prefix and verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    rules = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])
    return url_filters.judge_urls(_table(spark, sf_dir, "pages"), spark.range(1).select(F.inline(rules)))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates by its word pairs, and whether it is the one to keep."""
    found = near_duplicates.find_near_duplicates(_table(spark, sf_dir, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it reads back from the WARC archives it was written to."""
    folder = scratch_path(spark, "warc")
    manifest = warc.write_archives(_table(spark, sf_dir, "pages"), folder)
    read = warc.read_archives(manifest, folder, with_payload=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    return extraction.extract_main_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    documents = _table(spark, sf_dir, "documents")
    return mixing.mixture_counts(documents, mixing.cyclic_weights(documents))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document, by kind and place."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    counts = [_count(exact, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _digest(_listed(exact)).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark by single words, and its rank if it is drawn."""
    drawn = resampling.resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), resampling.Features(longest=1))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in the corpus manifest, checked after half of the texts lost their line breaks."""
    documents = _table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_digest([*fields, F.col("text")])
    without_breaks = merkle.row_digest([*fields, F.replace("text", F.lit("\n"), F.lit(""))])
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    proved = merkle.prove_rows(documents, "doc_id", "source", leaf, F.when(lost, without_breaks))
    return proved.withColumnRenamed("proof", "proof_sha256")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner product."""
    return vector_search.search_top_k(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
