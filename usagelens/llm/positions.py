"""Consecutive row numbers over a whole table, without bringing its rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

#: ``monotonically_increasing_id`` keeps a partition's number above this bit and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` stored with ``position``: 0, 1, 2 and so on in the given order, or in any order without one.

    The rows are sorted over ranges and numbered within each partition; only
    one row per partition is needed to add the rows of the partitions before.
    """
    rows = df.sort(*order) if order else df
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("place", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    place = F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.withColumn("position", F.col("start") + place).drop("part", "start", "place")
