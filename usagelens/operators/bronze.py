"""Raw layer (Bronze): every delivered data line of every loaded file, typed, with lineage.

Rows are kept as delivered: repeated lines and files delivered twice stay
repeated, so audits can see them. Text cells keep their delivered value; numeric
cells are parsed, and cells that are not plain numbers become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.files import FORMAT_WORKBOOK, lab_from_filename
from ..functions.months import month_label
from ..functions.numbers import parse_decimal, parse_integer
from ..schema import (
    BRONZE_COLUMNS,
    DURATION_COLUMNS,
    EXTRACT_COLUMNS,
    INTEGER_COLUMNS,
    NOTES_COLUMN,
    SOURCE_LAB,
    SOURCE_MONTH,
)
from ..sources.manifest import loaded_files
from ..sources.tables import DeliveredTables
from .joins import small_side

# A workbook cell holding a date-time, as the extract table records it.
WORKBOOK_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def typed_cell(name: str, col: Column | None = None) -> Column:
    """One delivered cell converted to its Bronze type."""
    c = F.col(name) if col is None else col
    if name in INTEGER_COLUMNS:
        return parse_integer(c).alias(name)
    if name in DURATION_COLUMNS:
        return parse_decimal(c).alias(name)
    return c.alias(name)


def workbook_month(month: Column, is_workbook: Column) -> Column:
    """A workbook's date-time month rendered as ``June 2025``; other cells unchanged."""
    ts = F.try_to_timestamp(month, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(is_workbook & month.rlike(WORKBOOK_DATETIME) & ts.isNotNull(), month_label(ts)).otherwise(month)


def source_lab(file_name: Column, sheet: Column, is_workbook: Column) -> Column:
    """Lab a row's file stands for: the sheet name for workbooks, else the file name."""
    return lab_from_filename(F.when(is_workbook, sheet).otherwise(file_name))


def loaded_rows(tables: DeliveredTables, batch_names: list[str] | None = None) -> DataFrame:
    """Extract rows of loaded files joined to their file's manifest entry.

    The manifest side has one row per file and is broadcast after a row-count
    check; a larger one makes the join shuffle on ``file_id``.
    """
    files = loaded_files(tables.extract_files, tables.batches, batch_names).select(
        "file_id", "batch", "file_name", "format", "delivered_at"
    )
    return tables.usage_extract.join(small_side(files), "file_id")


def to_bronze(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the cells of loaded rows and add ``_source_lab`` and ``_source_month``.

    ``keep`` names extra lineage columns (``file_id``, ``sheet``,
    ``delivered_at``) to carry after the 18 Bronze columns.
    """
    is_wb = F.col("format") == F.lit(FORMAT_WORKBOOK)
    cols = []
    for name in EXTRACT_COLUMNS:
        if name == "Month":
            cols.append(workbook_month(F.col("Month"), is_wb).alias("Month"))
        else:
            cols.append(typed_cell(name))
    cols.append(F.col(NOTES_COLUMN))
    cols.append(source_lab(F.col("file_name"), F.col("sheet"), is_wb).alias(SOURCE_LAB))
    cols.append(F.col("batch").alias(SOURCE_MONTH))
    for extra in keep or []:
        cols.append(F.col(extra))
    return rows.select(*cols)


def bronze_from_tables(
    tables: DeliveredTables, batch_names: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Bronze rows built from the delivered tables (no file I/O)."""
    out = to_bronze(loaded_rows(tables, batch_names), keep)
    return out if keep else out.select(*BRONZE_COLUMNS)


LINEAGE_COLUMNS = ["file_id", "sheet", "delivered_at"]


def tables_source(tables: DeliveredTables, delivered_until=None, delivered_after=None):
    """A raw-row source over the delivered tables, optionally limited by delivery time.

    Returns a function of batch names (None for all batches) giving Bronze rows
    with ``file_id``, ``sheet`` and ``delivered_at`` lineage. ``delivered_until``
    keeps files delivered at or before that time, ``delivered_after`` those
    delivered strictly after it; both are timestamps or timestamp columns.
    """
    files = tables.extract_files
    if delivered_until is not None:
        files = files.where(F.col("delivered_at") <= F.lit(delivered_until))
    if delivered_after is not None:
        files = files.where(F.col("delivered_at") > F.lit(delivered_after))
    scoped = DeliveredTables(tables.usage_extract, files, tables.batches, tables.saved_filters)

    def source(batch_names: list[str] | None = None) -> DataFrame:
        return bronze_from_tables(scoped, batch_names, keep=LINEAGE_COLUMNS)

    return source
