"""Month label cleaning.

Labs spell the month of an extract in several ways. The clean layer keeps a
single ``YYYY-MM`` form and leaves anything it does not recognise as it was,
so odd values stay visible in audits instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names accepted in extracts, with their month numbers.
MONTH_NAMES = {
    "january": "01",
    "february": "02",
    "march": "03",
    "april": "04",
    "may": "05",
    "june": "06",
    "july": "07",
    "august": "08",
    "september": "09",
    "october": "10",
    "november": "11",
    "december": "12",
}

# Three-letter forms accepted as well ("may" is already a full name; "sept" is not accepted).
MONTH_ABBREVIATIONS = {
    "jan": "01",
    "feb": "02",
    "mar": "03",
    "apr": "04",
    "jun": "06",
    "jul": "07",
    "aug": "08",
    "sep": "09",
    "oct": "10",
    "nov": "11",
    "dec": "12",
}

MONTH_LOOKUP = {**MONTH_NAMES, **MONTH_ABBREVIATIONS}

# Full English month names by number, for rendering a date as a label.
MONTH_LABELS = [name.capitalize() for name in MONTH_NAMES]

# 'YYYY-MM-DD', optionally followed by a time part.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"
# '<month>-YY', e.g. 'Mar-26' or 'march-26'. The word is looked up, which is faster than a pattern of all names.
SHORT_YEAR = r"^[A-Za-z]{3,9}-\d{2}$"
# '<month> YYYY' with any run of whitespace between, e.g. 'March 2026'.
FULL_YEAR = r"^[A-Za-z]{3,9}\s+\d{4}$"


def _lookup(name: Column) -> Column:
    pairs = []
    for key, value in MONTH_LOOKUP.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def _clean_label(c: Column) -> Column:
    """The cleaned label; null parts of a form that doesn't apply make way for the next one.

    The first character tells which forms can apply, and matched text is cut by position instead of by further patterns.
    """
    t = F.trim(c)
    iso = F.when(t.rlike(ISO_DATE), F.substring(t, 1, 7))
    year = F.substring(F.substring_index(t, "-", -1), 1, 2)
    short = F.when(t.rlike(SHORT_YEAR), F.concat(F.lit("20"), year, F.lit("-"), _lookup(F.substring_index(t, "-", 1))))
    full = F.when(
        t.rlike(FULL_YEAR), F.concat(F.regexp_extract(t, r"\d{4}", 0), F.lit("-"), _lookup(F.regexp_extract(t, "^[A-Za-z]+", 0)))
    )
    starts_with_digit = (t >= "0") & (t < ":")
    return F.coalesce(F.when(starts_with_digit, iso).otherwise(F.coalesce(short, full)), c)


def normalize_month(col: Column | str) -> Column:
    """Clean a delivered month label to ``YYYY-MM`` where its form is known.

    Spaces around the value are removed first. ``2026-04-01`` (with or without a
    time part) becomes ``2026-04``; ``Mar-26`` becomes ``2026-03`` (the century is
    always 20); ``March 2026`` becomes ``2026-03``. Month names match in any case.
    Digits are not validated, and every other value, including null, is
    returned unchanged. The result is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    # A higher-order function keeps these patterns out of the method Spark generates for all columns of a row;
    # with them it gets so large that the JVM runs it several times slower.
    return F.transform(F.array(c), _clean_label)[0]


def is_valid_month(col: Column | str) -> Column:
    """True for a clean ``YYYY-MM`` value with a month from 01 to 12."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^\d{4}-(0[1-9]|1[0-2])$"), F.lit(False))


def month_start(col: Column | str) -> Column:
    """First day of a valid ``YYYY-MM`` month as a date; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_valid_month(c), F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def month_label(col: Column | str) -> Column:
    """Render a date or timestamp as an English month label such as ``June 2025``."""
    c = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in MONTH_LABELS])
    return F.concat_ws(" ", F.element_at(names, F.month(c)), F.year(c).cast("string"))


def batch_month_number(col: Column | str) -> Column:
    """Month number ``MM`` named by a batch folder such as ``June``; null if it names no month."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in MONTH_NAMES.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(c)))
