"""Data-quality checks over deliveries and layers.

Each check returns the rows that need attention (or a per-lab verdict), so a
damaged or inconsistent delivery can be chased back to its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.files import (
    FORMAT_CSV,
    FORMAT_UNREADABLE,
    FORMAT_WORKBOOK,
    FORMAT_WRAPPED_TSV,
    expected_names,
    file_format,
    header_names,
    is_workbook_magic,
    lab_from_filename,
)
from ..functions.months import batch_month_number, is_valid_month
from ..functions.numbers import parse_failed
from ..operators.ranking import asc
from ..schema import EXTRACT_COLUMNS, INTEGER_COLUMNS, NOTES_COLUMN, NUMERIC_COLUMNS
from ..sources.manifest import (
    STATUS_LOADED,
    STATUS_MISSING_FOLDER,
    file_manifest,
    header_column_count,
    missing_folders,
)


def reconcile_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows and executions per lab across the three layers, with a consistency verdict.

    Each layer is reduced to one row per lab first; the small per-lab results
    are then unioned and combined, which avoids null-safe outer joins.
    """
    b = bronze.groupBy("Entity").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy("Entity").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.sum("UserExecCount").alias("silver_executions")
    )
    g = gold.groupBy("Entity").agg(F.sum("Total_Executions").alias("gold_executions"))
    both = b.unionByName(s, allowMissingColumns=True).unionByName(g, allowMissingColumns=True)
    out = both.groupBy("Entity").agg(
        F.coalesce(F.sum("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.sum("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.sum("silver_executions").cast("bigint").alias("silver_executions"),
        F.sum("gold_executions").cast("bigint").alias("gold_executions"),
    )
    consistent = (F.col("bronze_rows") == F.col("silver_rows")) & F.col("silver_executions").eqNullSafe(
        F.col("gold_executions")
    )
    return out.withColumn("consistent", consistent).orderBy(*asc("Entity"))


def report_total_check(rows: DataFrame) -> DataFrame:
    """Reports whose repeated total runs disagree with the sum of their users' runs in one file.

    ``rows`` are loaded rows with parsed numbers and ``file_id`` and ``sheet``.
    """
    grouped = rows.groupBy("file_id", "sheet", "ItemPath", "ReportName").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.sum("UserExecCount").cast("bigint").alias("user_exec_sum"),
        F.min("NbExecutions").alias("nb_min"),
        F.max("NbExecutions").alias("nb_max"),
    )
    bad = (
        (F.col("nb_min") != F.col("nb_max"))
        | (F.col("user_exec_sum") != F.col("nb_max"))
        | F.col("user_exec_sum").isNull()
        | F.col("nb_max").isNull()
    )
    return grouped.where(F.coalesce(bad, F.lit(True))).orderBy(*asc("file_id", "sheet", "ItemPath", "ReportName"))


# Largest gap between the components' sum and the average that still counts as adding up.
COMPONENT_TOLERANCE_SEC = "0.0015"


def duration_component_check(silver: DataFrame) -> DataFrame:
    """Per lab: rows whose retrieval, processing and rendering times do not add up to the average.

    The comparison is done in exact decimals so that float noise cannot flip it.
    """
    dec = DecimalType(38, 6)
    parts = ["Avg_DataRetrieval_Sec", "Avg_Processing_Sec", "Avg_Rendering_Sec"]
    checked = F.col("Avg_TotalDuration_Sec").isNotNull()
    for p in parts:
        checked = checked & F.col(p).isNotNull()
    total = sum((F.col(p).cast(dec) for p in parts[1:]), F.col(parts[0]).cast(dec))
    gap = F.abs(total - F.col("Avg_TotalDuration_Sec").cast(dec))
    off = checked & (gap > F.lit(COMPONENT_TOLERANCE_SEC).cast(dec))
    return (
        silver.groupBy("Entity")
        .agg(
            F.count(F.when(checked, 1)).alias("rows_checked"),
            F.count(F.when(off, 1)).alias("rows_off"),
        )
        .orderBy(*asc("Entity"))
    )


def _multi_valued(df: DataFrame, keys: list[str], value: str, count_name: str, list_name: str) -> DataFrame:
    """Groups with two or more distinct non-null ``value``s, listing them sorted.

    Distinct (keys, value) pairs are formed first with a map-side combine, so a
    hot key contributes one row per distinct value, never its raw rows.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return (
        pairs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(value)).alias(list_name))
        .where(F.col(count_name) >= 2)
        .orderBy(*asc(*keys))
    )


def report_name_paths(silver: DataFrame) -> DataFrame:
    """Report names that live under more than one path within a lab."""
    named = silver.where(F.col("ReportName").isNotNull())
    return _multi_valued(named, ["Entity", "ReportName"], "ItemPath", "path_count", "paths")


def accounts_multi_domain(silver: DataFrame) -> DataFrame:
    """People seen under more than one domain in the same lab."""
    people = silver.where(~F.col("IsSystemAccount") & F.col("UserName_Clean").isNotNull())
    return _multi_valued(people, ["Entity", "UserName_Clean"], "Domain", "domain_count", "domains")


def lab_label_mismatch(bronze: DataFrame) -> DataFrame:
    """Where the lab named by the file differs from the Entity inside the extract."""
    differs = F.col("Entity").isNull() | ~F.col("Entity").eqNullSafe(F.col("_source_lab"))
    return (
        bronze.where(differs)
        .groupBy("_source_lab", "Entity")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(*asc("_source_lab", "Entity"))
    )


def batch_month_mismatch(silver_with_batch: DataFrame) -> DataFrame:
    """Rows whose cleaned month does not fall in the month their batch folder names.

    Only batches named after a month are checked. ``silver_with_batch`` carries
    ``_source_month``.
    """
    mm = batch_month_number("_source_month")
    matches = F.col("Month").rlike(r"^\d{4}-") & (F.substring(F.col("Month"), 6, 100) == mm)
    bad = mm.isNotNull() & ~F.coalesce(matches & is_valid_month("Month"), F.lit(False))
    return (
        silver_with_batch.where(bad)
        .groupBy("_source_month", "Month", "Entity")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(*asc("_source_month", "Month", "Entity"))
    )


def _row_fingerprint(seed: int) -> Column:
    """A 64-bit hash of one delivered row that tells null apart from any text."""
    parts = []
    for c in ["sheet"] + EXTRACT_COLUMNS + [NOTES_COLUMN]:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Loaded files whose rows repeat another loaded file's rows exactly (as multisets).

    Each file is reduced to an order-independent fingerprint: its row count and
    two sums of independent 64-bit row hashes, kept as exact decimals. Files
    with equal fingerprints form a content group; only the per-file
    fingerprints are shuffled, never the rows themselves.
    """
    wide = DecimalType(38, 0)
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_fingerprint(17).cast(wide)).alias("_h1"),
        F.sum(_row_fingerprint(91).cast(wide)).alias("_h2"),
    )
    groups = per_file.groupBy("rows", "_h1", "_h2").agg(
        F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("copies")
    )
    return (
        per_file.join(groups.where(F.col("copies") >= 2), ["rows", "_h1", "_h2"])
        .select("file_id", "first_file_id", "copies", F.col("rows").cast("bigint").alias("rows"))
        .orderBy("first_file_id", "file_id")
    )


def header_column_check(files: DataFrame) -> DataFrame:
    """Each delivered header against the 15 expected columns: missing, extra, reordered."""
    names = header_names("header")
    expected = expected_names()
    missing = F.filter(expected, lambda x: ~F.array_contains(names, x))
    extra = F.filter(names, lambda x: ~F.array_contains(expected, x))
    present_in_header = F.array_distinct(F.filter(names, lambda x: F.array_contains(expected, x)))
    present_in_expected = F.filter(expected, lambda x: F.array_contains(names, x))
    return (
        files.where(F.col("header").isNotNull())
        .select(
            "file_id",
            missing.alias("missing"),
            extra.alias("extra"),
            (present_in_header != present_in_expected).alias("reordered"),
        )
        .orderBy("file_id")
    )


def failing_cells(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per numeric cell that is not null and not a plain number of its kind.

    Only failing cells are exploded, so the row count grows with the damage,
    not with the data.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), parse_failed(c, c in INTEGER_COLUMNS).alias("failed"))
            for c in NUMERIC_COLUMNS
        ]
    )
    bad = F.filter(cells, lambda s: s["failed"])
    return rows.select(*keep, F.explode(bad).alias("_cell")).select(
        *keep, F.col("_cell.column_name").alias("column_name"), F.col("_cell.value").alias("value")
    )


def cast_failures(usage_extract: DataFrame) -> DataFrame:
    """Numeric cells that fail to parse, per file and column, with the smallest failing value."""
    return (
        failing_cells(usage_extract, ["file_id"])
        .groupBy("file_id", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"), F.min("value").alias("sample"))
        .orderBy("file_id", "column_name")
    )


def cast_failure_count(c_names: list[str] | None = None) -> Column:
    """Number of failing numeric cells in one row."""
    names = c_names or NUMERIC_COLUMNS
    total = F.lit(0)
    for c in names:
        total = total + parse_failed(c, c in INTEGER_COLUMNS).cast("int")
    return total


def file_load_report(files: DataFrame, batches: DataFrame, usage_extract: DataFrame) -> DataFrame:
    """Per file: loaded, skipped or unreadable, with row, column and cast-failure counts.

    Row statistics are aggregated per file before meeting the manifest, so the
    join is between two per-file tables.
    """
    manifest = file_manifest(files, batches)
    stats = usage_extract.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(cast_failure_count()).alias("_failures")
    )
    loaded = F.col("status") == STATUS_LOADED
    report = manifest.join(stats, "file_id", "left").select(
        "batch",
        "file_id",
        "file_name",
        "status",
        F.when(loaded, F.coalesce("_rows", F.lit(0))).cast("bigint").alias("rows"),
        F.when(loaded, header_column_count("header")).cast("int").alias("n_columns"),
        F.when(loaded, F.coalesce("_failures", F.lit(0))).cast("bigint").alias("cast_failures"),
    )
    folders = missing_folders(files, batches).select(
        "batch",
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(STATUS_MISSING_FOLDER).alias("status"),
        F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("int").alias("n_columns"),
        F.lit(None).cast("bigint").alias("cast_failures"),
    )
    return report.unionByName(folders).orderBy(*asc("batch", "file_id"))


def detect_file_formats(files: DataFrame) -> DataFrame:
    """Every delivered file classified by content, flagging names that lie about it."""
    fmt = file_format("header", "magic")
    name = F.col("file_name")
    mismatch = (
        F.when(fmt == FORMAT_UNREADABLE, F.lit(False))
        .when(fmt == FORMAT_WORKBOOK, ~F.coalesce(name.endswith(".xlsx"), F.lit(False)))
        .when(fmt.isin(FORMAT_CSV, FORMAT_WRAPPED_TSV), ~F.coalesce(name.endswith(".csv"), F.lit(False)))
    )
    return files.select("file_id", "file_name", fmt.alias("format"), mismatch.alias("name_mismatch")).orderBy("file_id")


def file_labs(files: DataFrame, usage_extract: DataFrame) -> DataFrame:
    """The lab each delivered file, or each sheet of a workbook, stands for."""
    wb = is_workbook_magic("magic")
    plain = files.where(~wb).select(
        "file_id", F.lit(None).cast("string").alias("sheet"), lab_from_filename("file_name").alias("lab")
    )
    wb_ids = files.where(wb).select("file_id")
    sheets = usage_extract.select("file_id", "sheet").join(wb_ids, "file_id").distinct()
    return plain.unionByName(sheets.select("file_id", "sheet", lab_from_filename("sheet").alias("lab"))).orderBy(
        *asc("file_id", "sheet")
    )


def lab_month_completeness(rows: DataFrame) -> DataFrame:
    """For every lab and valid month seen anywhere: files received, first and last delivery, days late.

    ``rows`` are clean rows with ``file_id`` and ``delivered_at``. The grid of
    labs by months is formed by exploding the (calendar-bounded) list of valid
    months onto the distinct labs; per-pair statistics are aggregated before
    they meet the grid.
    """
    valid = rows.where(is_valid_month("Month"))
    stats = valid.where(F.col("Entity").isNotNull()).groupBy("Entity", "Month").agg(
        F.count_distinct("file_id").alias("files"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    # The calendar-bounded list of valid months arrives as one scalar subquery
    # and is exploded onto the distinct labs, so the grid needs no join.
    months = valid.select("Month").distinct().agg(F.sort_array(F.collect_list("Month"))).scalar()
    labs = rows.where(F.col("Entity").isNotNull()).select("Entity").distinct()
    grid = labs.select("Entity", F.explode(months).alias("Month"))
    next_month_start = F.unix_date(F.add_months(F.to_date(F.concat("Month", F.lit("-01"))), 1)).cast("bigint") * 86400
    delivered = F.unix_seconds("first_delivered_at")
    days_late = F.floor((delivered - next_month_start) / F.lit(86400)).cast("bigint")
    return (
        grid.join(stats, ["Entity", "Month"], "left")
        .select(
            "Entity",
            "Month",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            "first_delivered_at",
            "last_delivered_at",
            days_late.alias("days_late"),
        )
        .orderBy("Entity", "Month")
    )
