"""Parsing of numeric cells and exact decimal rounding.

Extract cells are text. A cell counts as a number only when, after trimming
spaces, it is a plain integer (for count columns) or a plain decimal (for
duration columns). Anything else (``N/A``, ``1,204``, ``#VALUE!``, blank) is a
cast failure: the value becomes null and the failure can be counted.

Means in the summary layer are rounded half away from zero on exact decimal
values. Doubles cannot do that (``round(1.005, 2)`` depends on the binary
representation), so the sums are kept as exact integers of a fixed decimal
scale and the rounding is done with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

# A plain integer and a plain decimal, after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Decimal places kept when averaging measures exactly. Extracts carry three;
# six leaves room for sources that send more.
MEASURE_SCALE = 6

# Bits of a value that are summed apart from the upper ones.
_LOWER_BITS = 30


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(col: Column | str) -> Column:
    """Text cell to BIGINT; null when it is not a plain integer (or overflows)."""
    t = F.trim(_c(col))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(LongType()))


def parse_decimal(col: Column | str) -> Column:
    """Text cell to DOUBLE; null when it is not a plain decimal number."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(DoubleType()))


def parse_failed(col: Column | str, integer: bool) -> Column:
    """True when a non-null cell does not parse as a plain number of its kind."""
    c = _c(col)
    pattern = INTEGER_PATTERN if integer else DECIMAL_PATTERN
    t = F.trim(c)
    ok = t.rlike(pattern)
    if integer:
        ok = ok & t.try_cast(LongType()).isNotNull()
    return c.isNotNull() & ~ok


def scaled_units(col: Column | str, scale: int = MEASURE_SCALE) -> Column:
    """A number as an exact whole count of ``10**-scale`` units (BIGINT).

    Exact for values with at most ``scale`` decimals and magnitude below about
    1e9: the product's float error is far below half a unit, so flooring after
    adding one half recovers the delivered decimal (``9.015`` gives 9015000 at
    scale 6). Long arithmetic keeps the aggregation in whole-stage codegen.
    """
    return F.floor(_c(col) * F.lit(float(10**scale)) + F.lit(0.5))


def _unit_sums(units: Column) -> tuple[Column, Column]:
    """Aggregates: the sums of the upper and of the lower bits of longs, so that no group is too large."""
    return F.sum(F.shiftright(units, _LOWER_BITS)), F.sum(units.bitwiseAND(F.lit(2**_LOWER_BITS - 1)))


def _whole(upper: Column, lower: Column) -> Column:
    """The sum that ``_unit_sums`` holds in two parts, as DECIMAL(38,0)."""
    parts = upper.cast(DecimalType(20, 0)) * F.lit(2**_LOWER_BITS).cast(DecimalType(10, 0)) + lower.cast(DecimalType(20, 0))
    return parts.cast(DecimalType(38, 0))


def _round_half_away(upper: Column, lower: Column, count: Column, scale: int, digits: int) -> Column:
    """round(total / count, digits) half away from zero, for a total in 10**-scale units held in two parts.

    Totals that fit into a long, which most groups have, are divided as longs;
    decimals cost many times as much. The quotient is cut at least one place
    behind the last one kept, which doesn't move it across a half.
    """
    extra = 1 if digits == scale else 0
    fits = F.greatest(F.abs(upper), count) < F.lit(2**(_LOWER_BITS - 4))
    short = F.call_function("div", (upper * F.lit(2**_LOWER_BITS) + lower) * F.lit(10**extra), count)
    long = F.call_function("div", _whole(upper, lower) * F.lit(10**extra), count.cast(DecimalType(20, 0)))
    dropped = scale - digits + extra
    kept = F.call_function("div", F.round(F.when(fits, short).otherwise(long), -dropped), F.lit(10**dropped))
    return F.when(count > 0, kept.cast(DoubleType()) / F.lit(float(10**digits)))


def rounded_mean(col: Column | str, digits: int, scale: int = MEASURE_SCALE) -> Column:
    """Aggregate: unweighted mean of the non-null values, rounded half away from zero.

    Exact for inputs with at most ``scale`` decimals; null when no value exists.
    The sum runs over whole units and holds groups of any size.
    """
    if digits > scale:
        raise ValueError("digits must not exceed scale")
    c = _c(col)
    return _round_half_away(*_unit_sums(scaled_units(c, scale)), F.count(c), scale, digits)


def rounded_max(col: Column | str, digits: int) -> Column:
    """Aggregate: the largest value rounded half away from zero to ``digits`` places."""
    c = _c(col)
    return round_exact(F.max(c), digits)


def round_exact(col: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its shortest decimal representation."""
    c = _c(col)
    return F.round(c.cast(DecimalType(38, MEASURE_SCALE)), digits).cast(DoubleType())


def total_units(col: Column | str, scale: int = MEASURE_SCALE) -> Column:
    """Aggregate: the exact sum in 10**-scale units, as DECIMAL(38,0); such sums can be added up for ``mean_of_total``."""
    return _whole(*_unit_sums(scaled_units(col, scale)))


def mean_of_total(total: Column, n: Column, scale: int = MEASURE_SCALE) -> Column:
    """The unrounded mean, as a double, from a sum in 10**-scale units and the number of values."""
    return F.when(n > 0, (total.cast(DoubleType()) / n.cast(DoubleType())) / F.lit(float(10**scale)))


def mean_of(col: Column | str, scale: int = MEASURE_SCALE) -> Column:
    """Aggregate: the unrounded mean of exact decimal values, as a double.

    Equal means give equal doubles: the whole-unit sum and the count are exact,
    and each division is correctly rounded.
    """
    return mean_of_total(total_units(col, scale), F.count(_c(col)), scale)
