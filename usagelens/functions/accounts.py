"""Account name parsing.

Accounts arrive as ``DOMAIN\\account`` in varying case and padding. The clean
layer keeps a normalised raw form, the domain, the account part and a flag for
service accounts so that people and schedulers can be reported apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKSLASH = "\\"

# Normalised account prefixes that mark a service (system) account.
SYSTEM_ACCOUNT_PREFIXES = ("nt service",)

UNKNOWN_DOMAIN = "UNKNOWN"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_account(col: Column | str) -> Column:
    """Account trimmed of surrounding spaces and lower-cased (``UserName_Raw``)."""
    return F.lower(F.trim(_c(col)))


def account_domain(col: Column | str) -> Column:
    """Upper-cased text before the first backslash; ``UNKNOWN`` without one or for null.

    ``col`` is the normalised account.
    """
    c = _c(col)
    return F.when(c.contains(BACKSLASH), F.upper(F.substring_index(c, BACKSLASH, 1))).otherwise(F.lit(UNKNOWN_DOMAIN))


def account_name(col: Column | str) -> Column:
    """The piece between the first and second backslash, or the whole value without one.

    ``col`` is the normalised account; null stays null.
    """
    c = _c(col)
    second = F.substring_index(F.substring_index(c, BACKSLASH, 2), BACKSLASH, -1)
    return F.when(c.contains(BACKSLASH), second).otherwise(c)


def is_system_account(col: Column | str, prefixes: tuple[str, ...] = SYSTEM_ACCOUNT_PREFIXES) -> Column:
    """True when the normalised account starts with one of ``prefixes``; false for null."""
    c = _c(col)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return F.coalesce(cond, F.lit(False))
