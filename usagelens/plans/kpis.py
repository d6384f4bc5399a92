"""Dashboard KPIs over the summary layer (Gold).

Every function takes Gold rows and returns a DataFrame. "Executions" is always
the sum of ``Total_Executions``. Means of Gold measures are unweighted over Gold
rows and rounded half away from zero on exact decimals. Distinct user counts
for "active users" only count people (``IsSystemAccount`` false); report user
counts include service accounts, as the dashboard has always shown them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import is_valid_month
from ..functions.numbers import mean_of, round_exact, rounded_mean
from ..operators.filters import apply_filters, for_month, humans_only, named_reports, union_by_name
from ..operators.ranking import asc, desc, keep_ranked, rank_by, top_k, top_n_per_group

DEFAULT_TOP_N = 10


def executions() -> Column:
    return F.sum("Total_Executions").cast("bigint").alias("Total_Executions")


def active_users(name: str = "Active_Users") -> Column:
    """Distinct non-null clean account names of people."""
    return F.count_distinct(F.when(~F.col("IsSystemAccount"), F.col("UserName_Clean"))).alias(name)


def _count_distinct(col: str, name: str) -> Column:
    return F.count_distinct(F.col(col)).alias(name)


def usage_summary(gold: DataFrame) -> DataFrame:
    """One row: executions, distinct reports, distinct people and labs."""
    return gold.agg(
        executions(),
        _count_distinct("ReportName", "Total_Unique_Reports"),
        active_users("Total_Active_Users"),
        _count_distinct("Entity", "Total_Labs"),
    )


def executions_by_lab(gold: DataFrame) -> DataFrame:
    """Per lab: executions, distinct reports, distinct people; busiest lab first."""
    return (
        gold.groupBy("Entity")
        .agg(executions(), _count_distinct("ReportName", "Unique_Reports"), active_users())
        .orderBy(*desc("Total_Executions"), *asc("Entity"))
    )


def top_reports(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most executed (report, lab) pairs with distinct users and mean duration."""
    grouped = gold.groupBy("ReportName", "Entity").agg(
        executions(),
        _count_distinct("UserName_Clean", "Unique_Users"),
        rounded_mean("Avg_Duration_Sec", 2).alias("Avg_Duration_Sec"),
    )
    return top_k(grouped, "Total_Executions", n, ["ReportName", "Entity"])


def top_users(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` people with most executions per (account, domain, lab)."""
    grouped = (
        humans_only(gold)
        .groupBy("UserName_Clean", "Domain", "Entity")
        .agg(executions(), _count_distinct("ReportName", "Reports_Run"))
    )
    return top_k(grouped, "Total_Executions", n, ["UserName_Clean", "Domain", "Entity"])


def _duration_profile() -> list[Column]:
    return [
        rounded_mean("Avg_Duration_Sec", 2).alias("Avg_Duration_Sec"),
        rounded_mean("P95_Duration_Sec", 2).alias("P95_Duration_Sec"),
        round_exact(F.max("Max_Duration_Sec"), 2).alias("Max_Duration_Sec"),
    ]


def slowest_reports(gold: DataFrame) -> DataFrame:
    """Duration profile of every (report, lab), slowest mean P95 first."""
    return (
        gold.groupBy("ReportName", "Entity")
        .agg(
            *_duration_profile(),
            rounded_mean("Avg_DataRetrieval_Sec", 2).alias("Avg_DataRetrieval_Sec"),
            rounded_mean("Avg_Processing_Sec", 2).alias("Avg_Processing_Sec"),
            rounded_mean("Avg_Rendering_Sec", 2).alias("Avg_Rendering_Sec"),
            executions(),
        )
        .select(
            "ReportName",
            "Entity",
            "Avg_Duration_Sec",
            "P95_Duration_Sec",
            "Max_Duration_Sec",
            "Avg_DataRetrieval_Sec",
            "Avg_Processing_Sec",
            "Avg_Rendering_Sec",
            "Total_Executions",
        )
        .orderBy(*desc("P95_Duration_Sec"), *asc("ReportName", "Entity"))
    )


def _size_profile() -> list[Column]:
    return [
        rounded_mean("Avg_Row_Count", 0).alias("Avg_Row_Count"),
        rounded_mean("Avg_Byte_Count", 0).alias("Avg_Byte_Count"),
        executions(),
    ]


def heaviest_reports(gold: DataFrame) -> DataFrame:
    """Average rows and bytes returned by every (report, lab), heaviest first."""
    return (
        gold.groupBy("ReportName", "Entity")
        .agg(*_size_profile())
        .orderBy(*desc("Avg_Byte_Count"), *asc("ReportName", "Entity"))
    )


def account_split_by_lab(gold: DataFrame) -> DataFrame:
    """Executions of people versus service accounts in each lab."""
    return gold.groupBy("Entity", "IsSystemAccount").agg(executions()).orderBy(*asc("Entity", "IsSystemAccount"))


def account_split(gold: DataFrame) -> DataFrame:
    """Executions of people versus service accounts overall."""
    return gold.groupBy("IsSystemAccount").agg(executions()).orderBy(*asc("IsSystemAccount"))


def heaviest_reports_detail(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per lab and user detail of the ``n`` reports with the largest average byte count.

    A report's figure is the unrounded mean of its detail groups' rounded byte
    counts; ``global_rank`` is its ``RANK()`` by that figure, and every report
    tied at ``n`` is kept.
    """
    named, keys = named_reports(gold), ["ReportName", "Entity", "UserName_Clean"]
    bytes_of_users = named.groupBy(*keys).agg(rounded_mean("Avg_Byte_Count", 0).alias("Avg_Byte_Count"))
    figures = bytes_of_users.groupBy("ReportName").agg(mean_of("Avg_Byte_Count", scale=0).alias("_figure"))
    ranked = rank_by(figures, "_figure", "global_rank").where(F.col("global_rank") <= n).select("ReportName", "global_rank")
    detail = keep_ranked(named, ranked, "ReportName").groupBy(*keys, "global_rank").agg(*_size_profile())
    return detail.select(*keys, "Avg_Row_Count", "Avg_Byte_Count", "Total_Executions", "global_rank").orderBy(
        *asc("global_rank"), *desc("Avg_Byte_Count"), *asc("ReportName", "Entity", "UserName_Clean")
    )


def reports_by_lab(gold: DataFrame) -> DataFrame:
    """Executions and distinct users of each named report in each lab."""
    return (
        named_reports(gold)
        .groupBy("Entity", "ReportName")
        .agg(executions(), _count_distinct("UserName_Clean", "Unique_Users"))
        .orderBy(*asc("Entity"), *desc("Total_Executions"), *asc("ReportName"))
    )


def top_users_by_lab(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """People ranked by executions within each lab; ranks up to ``n`` (ties kept)."""
    grouped = (
        humans_only(gold)
        .groupBy("UserName_Clean", "Domain", "Entity")
        .agg(executions(), _count_distinct("ReportName", "Reports_Run"))
    )
    return (
        top_n_per_group(grouped, ["Entity"], "Total_Executions", n)
        .select("Entity", "UserName_Clean", "Domain", "Total_Executions", "Reports_Run", "lab_rank")
        .orderBy(*asc("Entity", "lab_rank", "UserName_Clean", "Domain"))
    )


def slowest_reports_by_lab(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Named reports ranked by mean P95 duration within each lab; ranks up to ``n``."""
    grouped = named_reports(gold).groupBy("ReportName", "Entity").agg(*_duration_profile(), executions())
    return (
        top_n_per_group(grouped, ["Entity"], "P95_Duration_Sec", n)
        .select(
            "Entity",
            "ReportName",
            "Avg_Duration_Sec",
            "P95_Duration_Sec",
            "Max_Duration_Sec",
            "Total_Executions",
            "lab_rank",
        )
        .orderBy(*asc("Entity", "lab_rank", "ReportName"))
    )


def heaviest_reports_by_lab(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Named reports ranked by mean byte count within each lab; ranks up to ``n``."""
    grouped = named_reports(gold).groupBy("ReportName", "Entity").agg(*_size_profile())
    return (
        top_n_per_group(grouped, ["Entity"], "Avg_Byte_Count", n)
        .select("Entity", "ReportName", "Avg_Row_Count", "Avg_Byte_Count", "Total_Executions", "lab_rank")
        .orderBy(*asc("Entity", "lab_rank", "ReportName"))
    )


def report_server_time(silver: DataFrame) -> DataFrame:
    """Total run time of each report in each lab with its components, from clean rows; most time first.

    A row adds its account's executions times the report's average time. Rows
    that lack either add nothing.
    """

    def total(column: str, name: str) -> Column:
        return F.sum(F.col("UserExecCount") * F.col(column)).alias(name)

    return (
        silver.groupBy("ReportName", "Entity")
        .agg(
            F.sum("UserExecCount").alias("Total_Executions"),
            total("Avg_TotalDuration_Sec", "Total_Duration_Sec"),
            total("Avg_DataRetrieval_Sec", "DataRetrieval_Sec"),
            total("Avg_Processing_Sec", "Processing_Sec"),
            total("Avg_Rendering_Sec", "Rendering_Sec"),
        )
        .orderBy(*desc("Total_Duration_Sec"), *asc("ReportName", "Entity"))
    )


# Time components of a report's duration, as (label, Gold column).
DURATION_COMPONENTS = [
    ("DataRetrieval", "Avg_DataRetrieval_Sec"),
    ("Processing", "Avg_Processing_Sec"),
    ("Rendering", "Avg_Rendering_Sec"),
]


def duration_breakdown(gold: DataFrame) -> DataFrame:
    """Mean retrieval, processing and rendering time of each report, one row per component."""
    wide = gold.groupBy("ReportName").agg(
        *[rounded_mean(col, 2).alias(label) for label, col in DURATION_COMPONENTS]
    )
    return wide.unpivot(
        ["ReportName"], [label for label, _ in DURATION_COMPONENTS], "Component", "Avg_Sec"
    ).orderBy(*asc("ReportName", "Component"))


def execution_detail(
    gold: DataFrame,
    labs: Iterable[str] | None = None,
    reports: Iterable[str] | None = None,
    users: Iterable[str] | None = None,
) -> DataFrame:
    """Every Gold row matching the optional lab, report and user selections."""
    return apply_filters(gold, labs, reports, users)


def gold_for_month(gold: DataFrame, pattern: str = "2026-03%") -> DataFrame:
    """Every Gold row whose month matches a ``LIKE`` pattern."""
    return for_month(gold, pattern)


def top_reports_overall(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most executed report names across all labs, with distinct users and labs."""
    grouped = gold.groupBy("ReportName").agg(
        executions(),
        _count_distinct("UserName_Clean", "Unique_Users"),
        _count_distinct("Entity", "Labs"),
    )
    return top_k(grouped, "Total_Executions", n, ["ReportName"])


def top_users_overall(gold: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` people with most executions across all labs and domains."""
    grouped = (
        humans_only(gold)
        .where(F.col("UserName_Clean").isNotNull())
        .groupBy("UserName_Clean")
        .agg(executions(), _count_distinct("ReportName", "Reports_Run"), _count_distinct("Entity", "Labs"))
    )
    return top_k(grouped, "Total_Executions", n, ["UserName_Clean"])


def valid_month_rows(gold: DataFrame) -> DataFrame:
    """Gold rows whose month is a clean ``YYYY-MM`` with a real month number."""
    return gold.where(is_valid_month("Month"))


def monthly_trend_by_lab(gold: DataFrame) -> DataFrame:
    """Executions and people per lab and month, with the change from the previous calendar month.

    The previous month is found with a lag over each lab's months (a handful of
    rows per lab after aggregation), accepted only when it is exactly one
    calendar month earlier.
    """
    monthly = valid_month_rows(gold).groupBy("Entity", "Month").agg(executions(), active_users())
    start = F.to_date(F.concat(F.col("Month"), F.lit("-01")))
    w = Window.partitionBy("Entity").orderBy("Month")
    prev_month = F.lag("Month").over(w)
    prev_total = F.lag("Total_Executions").over(w)
    expected_prev = F.date_format(F.add_months(start, -1), "yyyy-MM")
    out = monthly.withColumn(
        "Prev_Executions", F.when(prev_month == expected_prev, prev_total).cast("bigint")
    ).withColumn("Change", (F.col("Total_Executions") - F.col("Prev_Executions")).cast("bigint"))
    return out.select(
        "Entity", "Month", "Total_Executions", "Active_Users", "Prev_Executions", "Change"
    ).orderBy(*asc("Entity", "Month"))


# Groups in which distinct values are numbered side by side; each has bitmaps of its own.
_NUMBERED_GROUPS = 32

_SUMMARY_COLUMNS = ["Total_Executions", "Total_Unique_Reports", "Total_Active_Users", "Total_Labs"]


def _distinct_in_labs(chosen: DataFrame, pairs: DataFrame, value: str, name: str) -> DataFrame:
    """Per selection the exact number of distinct values in its labs.

    ``chosen`` has a row per ``selection`` and ``Entity``, ``pairs`` one per lab
    and value. Each lab's values become bitmaps, which selections combine, so no
    value is repeated for the selections that include it.
    """
    grouped = pairs.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(_NUMBERED_GROUPS)))
    numbered = grouped.withColumn("_number", F.dense_rank().over(Window.partitionBy("_part").orderBy(value)))
    piece = ["_part", F.bitmap_bucket_number("_number").alias("_piece")]
    bits = numbered.groupBy("Entity", *piece).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits"))
    merged = chosen.join(bits, "Entity").groupBy("selection", "_part", "_piece").agg(F.bitmap_or_agg("_bits").alias("_bits"))
    return merged.groupBy("selection").agg(F.sum(F.bitmap_count("_bits")).alias(name))


def _figures_of_labs(gold: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures of selections that name labs only."""
    chosen = selections.select("selection", F.explode("labs").alias("Entity"))
    by_lab = gold.where(F.col("Entity").isNotNull()).groupBy("Entity").agg(executions())
    totals = chosen.join(by_lab, "Entity").groupBy("selection").agg(executions(), F.count("*").alias("Total_Labs"))
    reports = gold.where("ReportName is not null").select("Entity", "ReportName").distinct()
    people = humans_only(gold).where("UserName_Clean is not null").select("Entity", "UserName_Clean").distinct()
    counted = totals.join(_distinct_in_labs(chosen, reports, "ReportName", "Total_Unique_Reports"), "selection", "left")
    return counted.join(_distinct_in_labs(chosen, people, "UserName_Clean", "Total_Active_Users"), "selection", "left")


def _figures_of_lists(gold: DataFrame, selections: DataFrame, key: str, key_list: str) -> DataFrame:
    """Headline figures of selections joined on one of their lists; the other lists then apply to what it matched."""

    def allows(values: str, column: str) -> Column:
        return (F.size(values) == 0) | F.array_contains(values, F.col(column))

    wanted = selections.withColumn(key, F.explode(key_list))
    met = gold.join(wanted, key).where(allows("labs", "Entity") & allows("reports", "ReportName") & allows("users", "UserName_Clean"))
    return met.groupBy("selection").agg(
        executions(), _count_distinct("ReportName", "Total_Unique_Reports"), active_users("Total_Active_Users"), _count_distinct("Entity", "Total_Labs")
    )


def filtered_usage_summary(gold: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline figures under each saved dashboard filter, one row per filter.

    Filters with the same lists are one selection and computed once. A selection
    meets the summary on its most selective list: accounts, else reports.
    Selections of labs alone match most rows; they combine totals and bitmaps of
    whole labs instead.
    """

    def values(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.coalesce(F.col(column), F.array().cast("array<string>")))).alias(column)

    lists = ["labs", "reports", "users"]
    cleaned = filters.select("filter_id", *[values(c) for c in lists])
    selections = cleaned.groupBy(*lists).agg(F.min("filter_id").alias("selection"))
    labs, reports, users = (F.size(c) > 0 for c in lists)
    figures = union_by_name([
        _figures_of_lists(gold, selections.where(users), "UserName_Clean", "users"),
        _figures_of_lists(gold, selections.where(~users & reports), "ReportName", "reports"),
        _figures_of_labs(gold, selections.where(~users & ~reports & labs)),
    ])
    # Filters without any selection see the whole layer: one scalar subquery
    # (a struct of the headline figures) fills them in, with no join at all.
    overall = usage_summary(gold).select(F.struct(*_SUMMARY_COLUMNS)).scalar()
    everything = selections.where(~labs & ~reports & ~users).select("selection", *[overall[c].alias(c) for c in _SUMMARY_COLUMNS])
    found = selections.join(figures.unionByName(everything), "selection", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _SUMMARY_COLUMNS[1:]]
    return cleaned.join(found, lists).select("filter_id", "Total_Executions", *counts).orderBy("filter_id")


# Dashboard datasets over the summary layer, by view name.
DATASETS = {
    "usage_summary": usage_summary,
    "executions_by_lab": executions_by_lab,
    "top_reports": top_reports,
    "top_users": top_users,
    "slowest_reports": slowest_reports,
    "heaviest_reports": heaviest_reports,
    "account_split_by_lab": account_split_by_lab,
    "heaviest_reports_detail": heaviest_reports_detail,
    "account_split": account_split,
    "reports_by_lab": reports_by_lab,
    "top_users_by_lab": top_users_by_lab,
    "slowest_reports_by_lab": slowest_reports_by_lab,
    "heaviest_reports_by_lab": heaviest_reports_by_lab,
    "duration_breakdown": duration_breakdown,
    "execution_detail": execution_detail,
}


def register_dataset_views(gold: DataFrame, prefix: str = "") -> list[str]:
    """Register the summary layer and every dashboard dataset as temporary views for SQL users.

    Returns the view names. The views are lazy: each query against a view runs
    the dataset's plan over ``gold``.
    """
    names = [f"{prefix}gold"]
    gold.createOrReplaceTempView(names[0])
    for name, build in DATASETS.items():
        build(gold).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names
