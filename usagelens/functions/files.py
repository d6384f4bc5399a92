"""Expressions over delivered file names, headers and leading bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import EXTRACT_COLUMNS

BYTE_ORDER_MARK = "\ufeff"

# File name endings a load accepts (case-sensitive).
LOADABLE_SUFFIXES = (".csv", ".xlsx")

# First four bytes of a zip container, which is what a real workbook is.
WORKBOOK_MAGIC_HEX = "504B0304"

FORMAT_WORKBOOK = "workbook"
FORMAT_WRAPPED_TSV = "wrapped_tsv"
FORMAT_CSV = "csv"
FORMAT_UNREADABLE = "unreadable"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lab_from_filename(col: Column | str) -> Column:
    """Lab label a file or sheet name stands for.

    Every ``.csv`` and ``.xlsx`` is removed, spaces are trimmed, the text after
    the last ``-`` is kept, trimmed again and upper-cased:
    ``UsageStats -Beta.csv`` gives ``BETA``, ``UsageStats-North-East.csv`` ``EAST``.
    """
    c = _c(col)
    stem = F.trim(F.replace(F.replace(c, F.lit(".csv"), F.lit("")), F.lit(".xlsx"), F.lit("")))
    return F.upper(F.trim(F.substring_index(stem, "-", -1)))


def has_loadable_name(col: Column | str) -> Column:
    """True when the file name ends with an accepted extension (case-sensitive)."""
    c = _c(col)
    cond = F.lit(False)
    for s in LOADABLE_SUFFIXES:
        cond = cond | c.endswith(s)
    return F.coalesce(cond, F.lit(False))


def strip_bom(col: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_c(col), "^" + BYTE_ORDER_MARK, "")


def is_workbook_magic(col: Column | str) -> Column:
    """True when the first bytes mark a zip container (a real workbook)."""
    return F.coalesce(F.upper(F.hex(_c(col))).startswith(WORKBOOK_MAGIC_HEX), F.lit(False))


def is_wrapped_tsv_header(col: Column | str) -> Column:
    """True when a header line is tab-delimited text wrapped in double quotes."""
    h = strip_bom(col)
    return F.coalesce(h.startswith('"') & h.contains("\t"), F.lit(False))


def file_format(header: Column | str, magic: Column | str) -> Column:
    """Classify a delivered file by its content: workbook, wrapped_tsv, csv or unreadable."""
    h = _c(header)
    return (
        F.when(h.isNull(), F.lit(FORMAT_UNREADABLE))
        .when(is_workbook_magic(magic), F.lit(FORMAT_WORKBOOK))
        .when(is_wrapped_tsv_header(h), F.lit(FORMAT_WRAPPED_TSV))
        .otherwise(F.lit(FORMAT_CSV))
    )


def header_names(header: Column | str) -> Column:
    """The column names of a header line, cleaned of a byte-order mark and padding.

    Wrapped tab-delimited headers lose their outer quotes and split on tabs;
    others split on commas.
    """
    h = strip_bom(header)
    wrapped = is_wrapped_tsv_header(header)
    inner = F.regexp_replace(F.regexp_replace(h, r'^"', ""), r'"$', "")
    parts = F.when(wrapped, F.split(inner, "\t")).otherwise(F.split(h, ","))
    return F.transform(parts, lambda x: F.trim(F.regexp_replace(x, BYTE_ORDER_MARK, "")))


def expected_names() -> Column:
    """The 15 extract column names as an array literal, in delivery order."""
    return F.array(*[F.lit(n) for n in EXTRACT_COLUMNS])
