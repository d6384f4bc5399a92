"""Clean layer (Silver): standard months, parsed accounts and a system-account flag.

One output row per Bronze row, none dropped. The whole step is a single
projection, so it runs inside one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.accounts import (
    SYSTEM_ACCOUNT_PREFIXES,
    account_domain,
    account_name,
    is_system_account,
    normalize_account,
)
from ..functions.months import normalize_month
from ..schema import SILVER_COLUMNS, SILVER_REQUIRED, require_columns


def standardise_month(df: DataFrame, col: str = "Month") -> DataFrame:
    """Replace a month column with its cleaned ``YYYY-MM`` form where recognised."""
    return df.withColumn(col, normalize_month(col))


def account_columns(user_col: str = "UserName", prefixes: tuple[str, ...] = SYSTEM_ACCOUNT_PREFIXES):
    """The four derived account columns for a delivered account column."""
    raw = normalize_account(user_col)
    return [
        raw.alias("UserName_Raw"),
        account_name(raw).alias("UserName_Clean"),
        account_domain(raw).alias("Domain"),
        is_system_account(raw, prefixes).alias("IsSystemAccount"),
    ]


def clean(bronze: DataFrame, keep: list[str] | None = None, prefixes: tuple[str, ...] = SYSTEM_ACCOUNT_PREFIXES) -> DataFrame:
    """Bronze to Silver in the 19-column clean layout.

    Fails with one error naming every required column the input lacks. ``keep``
    carries extra lineage columns after the layout.
    """
    require_columns(bronze, SILVER_REQUIRED)
    derived = {"Month": normalize_month("Month").alias("Month")}
    names = ["UserName_Raw", "UserName_Clean", "Domain", "IsSystemAccount"]
    derived.update(zip(names, account_columns("UserName", prefixes)))
    cols = [derived.get(name, F.col(name)) for name in SILVER_COLUMNS]
    for extra in keep or []:
        cols.append(F.col(extra))
    return bronze.select(*cols)
