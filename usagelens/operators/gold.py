"""Summary layer (Gold): one row per lab, month, report path and account.

Only ``UserExecCount`` adds up; every other measure describes the report and is
repeated on each account's row, so Gold averages them unweighted and rounds
half away from zero on exact decimals. The aggregation is a single hash
aggregate with a map-side partial step, so a hot key (one report holding a
tenth of all rows, one scheduler account in every lab) is combined before the
shuffle and never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import rounded_max, rounded_mean
from ..schema import GOLD_COLUMNS, GOLD_KEYS


def gold_measures():
    """The nine summary measures over Silver rows."""
    return [
        F.sum("UserExecCount").alias("Total_Executions"),
        rounded_mean("Avg_TotalDuration_Sec", 2).alias("Avg_Duration_Sec"),
        rounded_max("Max_TotalDuration_Sec", 2).alias("Max_Duration_Sec"),
        rounded_mean("P95_TotalDuration_Sec", 2).alias("P95_Duration_Sec"),
        rounded_mean("Avg_DataRetrieval_Sec", 2).alias("Avg_DataRetrieval_Sec"),
        rounded_mean("Avg_Processing_Sec", 2).alias("Avg_Processing_Sec"),
        rounded_mean("Avg_Rendering_Sec", 2).alias("Avg_Rendering_Sec"),
        rounded_mean("Avg_RowCount", 0).alias("Avg_Row_Count"),
        rounded_mean("Avg_ByteCount", 0).alias("Avg_Byte_Count"),
    ]


def summarize(silver: DataFrame) -> DataFrame:
    """Silver to Gold: group by the eight keys (null is a value) and compute the measures."""
    return silver.groupBy(*GOLD_KEYS).agg(*gold_measures()).select(*GOLD_COLUMNS)
