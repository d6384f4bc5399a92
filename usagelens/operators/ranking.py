"""Ordering, top-k and rank cut-offs.

Ranks use ``RANK()`` semantics: ties share a rank and leave gaps, and a cut-off
``rank <= n`` keeps every row tied at ``n``. A rank filter over a window lets
Spark insert a partial ``WindowGroupLimit`` before the shuffle, so only the
leading rows of each input partition travel, even for a global ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def desc(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def top_k(df: DataFrame, measure: str, k: int, tie_keys: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (nulls last), ties broken by ``tie_keys``.

    Planned as a distributed top-k (each partition keeps ``k`` rows).
    """
    return df.orderBy(*desc(measure), *asc(*tie_keys)).limit(k)


def rank_by(df: DataFrame, measure: str, rank_col: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add a descending ``RANK()`` of ``measure`` (nulls rank last), globally or per group."""
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("bigint"))


def top_n_per_group(df: DataFrame, group: list[str], measure: str, n: int, rank_col: str = "lab_rank") -> DataFrame:
    """Rows whose rank within ``group`` by ``measure`` is at most ``n`` (ties at ``n`` kept)."""
    return rank_by(df, measure, rank_col, group).where(F.col(rank_col) <= n)


# Ranked keys that a filter of the scan may list; more are joined.
FEW_KEYS = 1000


def keep_ranked(rows: DataFrame, ranked: DataFrame, key: str) -> DataFrame:
    """The rows of ranked keys with each key's rank.

    ``ranked`` has two columns, ``key`` and the rank, and holds the keys that
    passed a rank cut-off, usually a handful. It is computed at once; up to
    ``FEW_KEYS`` keys then filter the scan, so other rows are neither read nor
    shuffled. Ties can leave more, which are joined.
    """
    few = ranked.limit(FEW_KEYS + 1).collect()
    if len(few) > FEW_KEYS:
        return rows.join(ranked, key)
    (rank,) = (c for c in ranked.columns if c != key)
    ranks = F.create_map(*[F.lit(value) for row in few for value in (row[key], row[rank])])
    kept = rows.where(F.col(key).isin([row[key] for row in few]))
    return kept.withColumn(rank, F.try_element_at(ranks, F.col(key)) if few else F.lit(None).cast("bigint"))
