"""Column layouts of the delivered extract and of the three stored layers.

Every layer keeps the column names the labs deliver so that dashboards and
ad-hoc SQL written against the extract keep working.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 15 columns of a usage extract, in the order labs are asked to send them.
EXTRACT_COLUMNS = [
    "Entity",
    "Month",
    "ItemPath",
    "ReportName",
    "UserName",
    "UserExecCount",
    "NbExecutions",
    "Avg_TotalDuration_Sec",
    "Max_TotalDuration_Sec",
    "P95_TotalDuration_Sec",
    "Avg_DataRetrieval_Sec",
    "Avg_Processing_Sec",
    "Avg_Rendering_Sec",
    "Avg_RowCount",
    "Avg_ByteCount",
]

TEXT_COLUMNS = ["Entity", "Month", "ItemPath", "ReportName", "UserName"]
INTEGER_COLUMNS = ["UserExecCount", "NbExecutions", "Avg_RowCount", "Avg_ByteCount"]
DURATION_COLUMNS = [
    "Avg_TotalDuration_Sec",
    "Max_TotalDuration_Sec",
    "P95_TotalDuration_Sec",
    "Avg_DataRetrieval_Sec",
    "Avg_Processing_Sec",
    "Avg_Rendering_Sec",
]
NUMERIC_COLUMNS = [c for c in EXTRACT_COLUMNS if c in INTEGER_COLUMNS or c in DURATION_COLUMNS]

# Optional free-text column some labs append to the extract.
NOTES_COLUMN = "Notes"

# Lineage columns added when files are loaded.
SOURCE_LAB = "_source_lab"
SOURCE_MONTH = "_source_month"


def _field(name: str) -> StructField:
    if name in INTEGER_COLUMNS:
        return StructField(name, LongType(), True)
    if name in DURATION_COLUMNS:
        return StructField(name, DoubleType(), True)
    return StructField(name, StringType(), True)


EXTRACT_SCHEMA = StructType([_field(c) for c in EXTRACT_COLUMNS])

BRONZE_SCHEMA = StructType(
    list(EXTRACT_SCHEMA.fields)
    + [
        StructField(NOTES_COLUMN, StringType(), True),
        StructField(SOURCE_LAB, StringType(), True),
        StructField(SOURCE_MONTH, StringType(), True),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# The 16 Bronze columns the clean layer needs; anything else is dropped.
SILVER_REQUIRED = EXTRACT_COLUMNS + [SOURCE_LAB]

SILVER_SCHEMA = StructType(
    [
        StructField("Entity", StringType(), True),
        StructField("Month", StringType(), True),
        StructField("ReportName", StringType(), True),
        StructField("ItemPath", StringType(), True),
        StructField("UserName_Raw", StringType(), True),
        StructField("UserName_Clean", StringType(), True),
        StructField("Domain", StringType(), True),
        StructField("IsSystemAccount", BooleanType(), True),
        StructField("UserExecCount", LongType(), True),
        StructField("NbExecutions", LongType(), True),
    ]
    + [StructField(c, DoubleType(), True) for c in DURATION_COLUMNS]
    + [
        StructField("Avg_RowCount", LongType(), True),
        StructField("Avg_ByteCount", LongType(), True),
        StructField(SOURCE_LAB, StringType(), True),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# The eight grouping keys of the summary table.
GOLD_KEYS = [
    "Entity",
    "Month",
    "ReportName",
    "ItemPath",
    "UserName_Clean",
    "UserName_Raw",
    "Domain",
    "IsSystemAccount",
]

GOLD_SCHEMA = StructType(
    [SILVER_SCHEMA[k] for k in GOLD_KEYS]
    + [StructField("Total_Executions", LongType(), True)]
    + [
        StructField(c, DoubleType(), True)
        for c in [
            "Avg_Duration_Sec",
            "Max_Duration_Sec",
            "P95_Duration_Sec",
            "Avg_DataRetrieval_Sec",
            "Avg_Processing_Sec",
            "Avg_Rendering_Sec",
            "Avg_Row_Count",
            "Avg_Byte_Count",
        ]
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()


class MissingColumnsError(ValueError):
    """Raised when a layer lacks columns a later step needs."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Names in ``required`` that ``df`` lacks (exact-case match), in order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail with one error naming every absent column; return ``df`` otherwise."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df
