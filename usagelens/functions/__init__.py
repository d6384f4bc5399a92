"""Column expressions used by the layers and reports; all run inside Spark's JVM."""

from .accounts import (
    account_domain,
    account_name,
    is_system_account,
    normalize_account,
)
from .files import file_format, header_names, lab_from_filename
from .months import is_valid_month, month_label, normalize_month
from .numbers import parse_decimal, parse_integer, rounded_max, rounded_mean

__all__ = [
    "account_domain",
    "account_name",
    "file_format",
    "header_names",
    "is_system_account",
    "is_valid_month",
    "lab_from_filename",
    "month_label",
    "normalize_account",
    "normalize_month",
    "parse_decimal",
    "parse_integer",
    "rounded_max",
    "rounded_mean",
]
