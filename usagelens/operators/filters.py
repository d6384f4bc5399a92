"""Row selections used by the dashboard and its reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def humans_only(df: DataFrame) -> DataFrame:
    """Rows of people, not service accounts."""
    return df.where(~F.col("IsSystemAccount"))


def named_reports(df: DataFrame) -> DataFrame:
    """Rows that name a report."""
    return df.where(F.col("ReportName").isNotNull())


def for_month(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose ``Month`` matches a SQL ``LIKE`` pattern (case-sensitive; null never matches)."""
    return df.where(F.col("Month").like(pattern))


def _selection(values: Iterable[str] | None) -> list[str] | None:
    """Distinct non-null values; None when there is no restriction ([] matches nothing)."""
    if values is None:
        return None
    given = list(values)
    if not given:
        return None
    return sorted({v for v in given if v is not None})


def apply_filters(
    df: DataFrame,
    labs: Iterable[str] | None = None,
    reports: Iterable[str] | None = None,
    users: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows matching every non-empty selection on lab, report and clean account.

    A missing or empty list means no restriction. Matching is exact and a null
    column value matches no list. The predicates are plain ``IN`` lists, so
    they push down to the scan when ``df`` comes straight from a stored table.
    """
    for col, values in (("Entity", labs), ("ReportName", reports), ("UserName_Clean", users)):
        sel = _selection(values)
        if sel is None:
            continue
        df = df.where(F.col(col).isin(sel)) if sel else df.where(F.lit(False))
    return df


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """N-way union matching columns by name; absent columns become null and duplicates stay."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look (no order is implied)."""
    return df.limit(n)
