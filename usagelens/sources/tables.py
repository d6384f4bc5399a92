"""The delivered tables: extract cells, the file manifest, batch configuration, saved filters.

``usage_extract`` holds one row per delivered data line with cells already bound
to columns by the file's own header; ``extract_files`` lists every file found in
a batch folder; ``batches`` lists the configured folders; ``saved_filters`` holds
dashboard selections. Everything downstream is derived from these four tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

USAGE_EXTRACT = "usage_extract"
EXTRACT_FILES = "extract_files"
BATCHES = "batches"
SAVED_FILTERS = "saved_filters"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one delivered table; later selections prune its columns at the scan."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class DeliveredTables:
    """Lazy handles on the four delivered tables of one data folder."""

    usage_extract: DataFrame
    extract_files: DataFrame
    batches: DataFrame
    saved_filters: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, with_filters: bool = False) -> "DeliveredTables":
        return cls(
            usage_extract=read_table(spark, data_dir, USAGE_EXTRACT),
            extract_files=read_table(spark, data_dir, EXTRACT_FILES),
            batches=read_table(spark, data_dir, BATCHES),
            saved_filters=read_table(spark, data_dir, SAVED_FILTERS) if with_filters else None,
        )
