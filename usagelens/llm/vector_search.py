"""Exact search for the vectors with the largest inner product, term at a time over inverted lists.

Components become whole numbers. Blocks of vectors are stored as posting lists:
for each dimension, the places of the vectors that aren't zero there and their
values. A query is a sparse row of terms; each term adds its weight times the
dimension's postings to an array of scores, one score for each vector of the
block. Every block's best vectors are selected from that array, and the best of
all blocks are merged. Every vector is scored for every query.

Queries are broadcast, a bounded number at a time, to the stored blocks. So
neither vectors nor queries are shuffled to meet, and each task hands on only
its best vectors of all its blocks: disk and memory don't grow with the number
of queries times vectors, though computing time does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.remote import ship_package_with_tasks
from .positions import number_rows
from .store import scratch_path, stored

#: Vectors in a block, and queries that are broadcast together.
BLOCK, QUERY_SPAN = 4096, 4096
#: Queries whose scores are held at a time.
SCORED_TOGETHER = 64

_POSTINGS = "block long, ids array<long>, sizes array<int>, places array<int>, values array<long>"
_FOUND = "query long, query_id long, vec_id long, score long"


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null, empty or hold a null, NaN or infinite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _invert(key: tuple, rows: pa.Table) -> pa.Table:
    """One block's posting lists, dimension after dimension."""
    rows = rows.sort_by("position")
    components = rows.column("components").combine_chunks()
    lengths = components.value_lengths().to_numpy()
    values = components.flatten().to_numpy()
    places = np.repeat(np.arange(len(lengths)), lengths)
    dimensions = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.lexsort((places, dimensions))
    order = order[values[order] != 0]
    sizes = np.bincount(dimensions[order], minlength=lengths.max())
    columns = [rows.column("vec_id").to_pylist(), sizes, places[order], values[order]]
    types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    return pa.table([pa.array([key[0].as_py()], pa.int64()), *(pa.array([c], t) for c, t in zip(columns, types))], names=["block", "ids", "sizes", "places", "values"])


def _scores(queries: list[np.ndarray], postings: list[tuple[np.ndarray, np.ndarray]], n_vectors: int) -> np.ndarray:
    """Inner products of some queries with a block's vectors: one row per vector, one column per query."""
    n_terms = min(max(map(len, queries)), len(postings))
    weights = np.zeros((n_terms, len(queries)), dtype=np.int64)
    for column, query in enumerate(queries):
        weights[:len(query), column] = query[:n_terms]
    largest = max((float(np.abs(values).max()) for _, values in postings if len(values)), default=0.0)
    narrow = largest * float(np.abs(weights).max(initial=0)) * n_terms < 2**31
    weights = weights.astype(np.int32 if narrow else np.int64)
    scores = np.zeros((n_vectors, len(queries)), dtype=weights.dtype)
    for (places, values), weight in zip(postings, weights):
        if weight.any():
            scores[places if len(places) < n_vectors else slice(None)] += values.astype(weights.dtype)[:, None] * weight
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; of equal ones those with the smallest ids."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cut = np.partition(scores, -k)[-k]
    above, level = np.flatnonzero(scores > cut), np.flatnonzero(scores == cut)
    return np.concatenate([above, level[np.argsort(ids[level], kind="stable")[:k - len(above)]]])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows hold the same queries, each with another block; gives every query's best of these blocks."""
        terms, best = [], []
        for batch in batches:
            for block, ids, sizes, places, values, queries in zip(*batch.columns):
                if not terms:
                    query_ids, asked_by = (queries.values.field(name).to_numpy() for name in ("vec_id", "row"))
                    terms = [row.values.to_numpy() for row in queries.values.field("components")]
                    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms)
                ids = ids.values.to_numpy()
                ends = np.cumsum(sizes.values.to_numpy())[:-1]
                postings = list(zip(np.split(places.values.to_numpy(), ends), np.split(values.values.to_numpy(), ends)))
                own = asked_by - block.as_py() * BLOCK
                for first in range(0, len(terms), SCORED_TOGETHER):
                    some = terms[first:first + SCORED_TOGETHER]
                    for number, scores in enumerate(np.ascontiguousarray(_scores(some, postings, len(ids)).T), first):
                        others = ids
                        if 0 <= own[number] < len(ids):
                            scores, others = np.delete(scores, own[number]), np.delete(ids, own[number])
                        known_ids, known = best[number]
                        if len(known) == k and (not len(scores) or scores.max() < known.min()):
                            continue
                        found = _best(scores, others, k)
                        both_ids, both = np.concatenate([known_ids, others[found]]), np.concatenate([known, scores[found].astype(np.int64)])
                        kept = _best(both, both_ids, k)
                        best[number] = both_ids[kept], both[kept]
        if terms:
            lengths = [len(ids) for ids, _ in best]
            columns = [np.repeat(asked_by, lengths), np.repeat(query_ids, lengths), *(np.concatenate(c) for c in zip(*best))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "query_id", "vec_id", "score"])

    return search


def search_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Per query the ``k`` other rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vectors``. Equal scores are ranked by the
    smaller id. Rows take no part if their id is null or their vector is null,
    empty or holds a null or non-finite component. A shorter vector counts as
    zero in the dimensions it lacks. A query never finds its own row, but does
    find another row of the same id. Fewer rows than ``k`` are all returned.
    Other columns are ignored. Scores are exact within 64 bits.
    """
    ship_package_with_tasks()
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), whole_components(vector, scale).alias("components"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    numbered = number_rows(usable.where("vec_id is not null and components is not null"))
    in_blocks = numbered.select("vec_id", "position", "components", F.floor(F.col("position") / BLOCK).alias("block"))
    postings = stored(in_blocks.groupBy("block").applyInArrow(_invert, _POSTINGS), "postings")
    asked = number_rows(numbered.where("asks").select("vec_id", F.col("position").alias("row"), "components"))
    last = asked.agg(F.max("position")).first()[0]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    path = scratch_path(vectors.sparkSession, "nearest")
    for first in range(0, (last or 0) + 1, QUERY_SPAN):
        some = asked.where(F.col("position").between(first, first + QUERY_SPAN - 1))
        queries = some.agg(F.collect_list(F.struct("vec_id", "row", "components")).alias("queries"))
        met = postings.crossJoin(F.broadcast(queries)).select("block", "ids", "sizes", "places", "values", "queries")
        ranked = met.mapInArrow(_search(k), _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # A row holds a block and its queries, so Python gets few at a time.
        nearest = stored(ranked.select("query_id", "rank", "vec_id", "score"), "nearest", arrow_rows=1, path=path)
    return nearest
