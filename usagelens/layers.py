"""The three layers built from one data folder of delivered tables.

``UsageLayers`` wires the steps together lazily: nothing runs until a report
asks for rows, and Catalyst prunes every scan to the columns a report needs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .operators.bronze import bronze_from_tables
from .operators.gold import summarize
from .operators.silver import clean
from .schema import SILVER_COLUMNS
from .sources.tables import DeliveredTables
from .workspace import NoSharedFolderError, workspace


@dataclass
class UsageLayers:
    tables: DeliveredTables

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, with_filters: bool = False) -> "UsageLayers":
        return cls(DeliveredTables.load(spark, data_dir, with_filters))

    def bronze(self, keep: list[str] | None = None) -> DataFrame:
        """Raw rows of every loaded file (18 columns, plus ``keep`` lineage columns)."""
        return bronze_from_tables(self.tables, keep=keep)

    def silver(self, keep: list[str] | None = None) -> DataFrame:
        """Clean rows, one per raw row (19 columns, plus ``keep`` lineage columns)."""
        return clean(self.bronze(keep), keep=keep)

    def gold(self) -> DataFrame:
        """Summary rows, one per lab, month, report path and account."""
        return summarize(self.silver())


# Where this application stored its layers, by application, folder, layer and input version.
_STORED: dict[tuple[str, str, str, str], tuple[str, StructType]] = {}

LAYER_TABLES = ("usage_extract", "extract_files", "batches")


def input_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the delivered tables is added, removed or rewritten."""
    paths = [os.path.join(data_dir, f"{table}.parquet") for table in LAYER_TABLES]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    found = files.agg(F.count("h").alias("n"), F.bit_xor("h").alias("h")).first()
    return f"{found['n']}:{found['h']}"


def _stored_key(spark: SparkSession, data_dir: str, layer: str) -> tuple[str, str, str, str]:
    return (spark.sparkContext.applicationId, data_dir, layer, input_version(spark, data_dir))


def materialised(spark: SparkSession, data_dir: str, layer: str, build) -> DataFrame:
    """A layer stored once per application and version of its input, then read by every report.

    It is written as Parquet in the shared folder the session names, so reports
    read only the columns and row groups they need and survive lost executors.
    Without a shared folder the layer stays lazy.
    """
    try:
        path = workspace(spark, data_dir, f"layer-{layer}", fresh=True)
    except NoSharedFolderError:
        return build()
    key = _stored_key(spark, data_dir, layer)
    if key not in _STORED:
        built = build()
        built.write.parquet(path)
        _STORED[key] = path, built.schema
    path, schema = _STORED[key]
    return spark.read.schema(schema).parquet(path)


# Lineage carried by the materialised clean layer so that every report can use it.
SILVER_LINEAGE = ["file_id", "sheet", "delivered_at", "_source_month"]


def stored_silver(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean layer of ``data_dir`` (19 columns plus ``keep`` lineage), materialised once per application."""
    full = materialised(spark, data_dir, "silver", lambda: UsageLayers.load(spark, data_dir).silver(keep=SILVER_LINEAGE))
    return full.select(*SILVER_COLUMNS, *(keep or []))


def silver_once(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean layer for a report that reads few of its columns, or reads it only once.

    It comes from the stored layer if this application has one. Otherwise rows
    are cleaned as they are read, which costs less than storing all columns first.
    """
    if _stored_key(spark, data_dir, "silver") in _STORED:
        return stored_silver(spark, data_dir, keep)
    return UsageLayers.load(spark, data_dir).silver(keep).select(*SILVER_COLUMNS, *(keep or []))


def stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary layer of ``data_dir``, materialised once per application from the clean rows."""
    return materialised(spark, data_dir, "gold", lambda: summarize(silver_once(spark, data_dir)))


# Summaries that a report of this application has read without storing them, by the keys of ``_STORED``.
_READ_ONCE: set[tuple[str, str, str, str]] = set()


def gold_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary for a report that reads it only once.

    The application's first such report summarises rows as they are read, so only
    the columns and measures it uses are parsed, shuffled and averaged. When
    another report follows, the summary is stored for it and all later ones.
    """
    key = _stored_key(spark, data_dir, "gold")
    if key in _STORED or key in _READ_ONCE:
        return stored_gold(spark, data_dir)
    _READ_ONCE.add(key)
    return summarize(silver_once(spark, data_dir))
