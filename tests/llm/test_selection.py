"""Drawing documents, proving rows and searching vectors, compared with plain Python.

All texts and vectors in here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from usagelens.llm import merkle, positions, resampling, vector_search

from . import brute

WORDS = "the River and a stone, of many old Houses where people go été 12 to see".split()
DOCS = "doc_id long, text string, source string, score string, weight int, position long"


def lines(seed, n):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(rng.choice([0, 1, 2, 5, 9]))) for _ in range(n))


def same(df, expected):
    key = lambda row: tuple((v is None, v if isinstance(v, int) else str(v)) for v in row)
    assert sorted((tuple(r) for r in df.collect()), key=key) == sorted(expected, key=key)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "\n\n", "one", "- -\n--", "x " * 3000, lines(1, 900), *(lines(s, 8) for s in range(2, 40)), *[lines(2, 8)] * 30, *["a notice\nof two lines"] * 40]
    rows = [(i if i != 7 else None, t, f"s{i % 3}" if i % 4 else None, "clash", 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[8:10], DOCS)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_python(spark, docs, longest):
    target = spark.createDataFrame([(lines(90, 6),), (None,), ("stone\nhouses",)], "text string")
    found = resampling.resample(docs, target, resampling.Features(longest, 50), percent=30, min_words=5, seed=3)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = brute.draw(rows, [r.text for r in target.collect()], longest, 50, 30, 5, 3)
    same(found, expected)


def test_draw_from_nothing(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target, resampling.Features(1)).where("rank is not null").count() > 0


def proved(df):
    leaf = merkle.row_digest([F.col("doc_id"), F.col("text")])
    arrived = F.when(F.col("doc_id") % 2 == 0, merkle.row_digest([F.col("doc_id"), F.replace("text", F.lit("\n"), F.lit(""))]))
    expected = df.select("doc_id", "source", leaf, arrived).collect()
    return merkle.prove_rows(df, "doc_id", "source", leaf, arrived), list(brute.proofs([tuple(r) for r in expected]))


def test_proofs_match_plain_python(docs):
    found, expected = proved(docs)
    same(found, expected)
    assert {r.verified for r in found.collect()} == {True, False}


def test_proofs_of_trees_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "HEIGHT", 1)
    monkeypatch.setattr(merkle, "_BLOCK", 3)
    rows = spark.range(200).select(
        F.col("id").alias("doc_id"), F.concat_ws("\n", F.lit("row"), "id").alias("text"), F.when(F.col("id") > 90, F.lit("big")).otherwise((F.col("id") % 11).cast("string")).alias("source")
    )
    found, expected = proved(rows)
    same(found, expected)


def test_proofs_of_one_row_and_none(docs):
    found, expected = proved(docs.where("doc_id = 8 and source is null").limit(1))
    same(found, expected)
    one = found.first()
    assert one.root == one.leaf and one.proof == brute.sha256("")
    assert merkle.prove_rows(docs.limit(0), "doc_id", "source", F.col("text"), F.col("text")).count() == 0


def test_row_digest_states_lengths_and_nulls(spark):
    row = spark.sql("select 12 as n, 'é' as t, cast(null as string) as u, '' as v")
    found = row.select(merkle.row_digest([F.col(c) for c in row.columns])).first()[0]
    assert found == brute.sha256("2:122:é-0:")


def test_nearest_vectors_match_plain_python(spark, monkeypatch):
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(6)], "clash", 1) for i in range(300)]
    vectors += [(i, [0.5, -0.5, 0.25, 0.0, 0.0, 1.0], "copy", 1) for i in range(300, 400)]
    vectors += [(400, None, "", 1), (410, [], "", 1), (420, [0.1, None], "", 1), (430, [float("nan"), 1.0], "", 1), (440, [float("inf")], "", 1), (None, [9.0], "", 1)]
    vectors += [(450, [0.0] * 6, "zero", 1), (460, [0.3, 0.2], "short", 1), (460, [0.3, 0.2], "again", 1), (470, [1e5, -1e5], "large", 1)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, score string, rank int")
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_SPAN", 150)
    expected = list(brute.nearest([v[:2] for v in vectors], lambda i: i % 10 == 0, 7))
    same(vector_search.search_top_k(df, F.col("vec_id") % 10 == 0, 7), expected)
    few = df.where("vec_id < 3")
    same(vector_search.search_top_k(few, F.col("vec_id") == 0), list(brute.nearest([v[:2] for v in vectors[:3]], lambda i: i == 0, 5)))
    assert vector_search.search_top_k(few.where("false"), F.lit(True)).count() == 0


def test_search_keeps_no_rows_for_each_block_and_query(spark, monkeypatch):
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(4)]) for i in range(600)]
    tables, store = [], vector_search.stored
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "QUERY_SPAN", 25)
    monkeypatch.setattr(vector_search, "stored", lambda *args, **options: tables.append(store(*args, **options)) or tables[-1])
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    same(vector_search.search_top_k(df, F.col("vec_id") % 10 == 0, 3), list(brute.nearest(vectors, lambda i: i % 10 == 0, 3)))
    assert max(table.count() for table in tables) == 60 * 3


def test_row_numbers_are_consecutive_and_ordered(spark):
    df = spark.range(5000).select((F.hash("id") % 50).alias("key"), "id").repartition(13)
    found = positions.number_rows(df, F.desc("key"), F.asc("id")).orderBy("position").collect()
    assert [r.position for r in found] == list(range(5000))
    assert [(r.key, r.id) for r in found] == sorted(((r.key, r.id) for r in found), key=lambda r: (-r[0], r[1]))
    assert positions.number_rows(df.limit(0)).count() == 0
