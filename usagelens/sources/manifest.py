"""Which delivered files a load reads, and why the others are left out.

The manifest is one row per file found in a batch folder. A file is loaded when
its folder is a configured, enabled batch, its name ends in ``.csv`` or
``.xlsx`` (case-sensitive) and its content could be read (it has a header).
Office lock files, unconfigured folders and damaged files are reported instead
of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.files import file_format, has_loadable_name, header_names

STATUS_MISSING_FOLDER = "missing_folder"
STATUS_NOT_CONFIGURED = "not_configured"
STATUS_SKIPPED_NAME = "skipped_name"
STATUS_UNREADABLE = "unreadable"
STATUS_LOADED = "loaded"


def enabled_batches(batches: DataFrame) -> DataFrame:
    """Configured batch folders that loads read (batch names are unique in the configuration)."""
    return batches.where(F.col("enabled")).select("batch")


def file_manifest(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Every delivered file with its load status and content format.

    Status rules, first match wins: ``not_configured`` (folder absent from the
    configuration or disabled), ``skipped_name`` (extension not accepted),
    ``unreadable`` (no header could be read), else ``loaded``.
    """
    enabled = enabled_batches(batches).withColumn("_configured", F.lit(True))
    m = files.join(enabled, "batch", "left")
    status = (
        F.when(F.col("_configured").isNull(), F.lit(STATUS_NOT_CONFIGURED))
        .when(~has_loadable_name("file_name"), F.lit(STATUS_SKIPPED_NAME))
        .when(F.col("header").isNull(), F.lit(STATUS_UNREADABLE))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return m.select(
        "file_id",
        "batch",
        "file_name",
        "header",
        "magic",
        "delivered_at",
        status.alias("status"),
        file_format("header", "magic").alias("format"),
    )


def loaded_files(files: DataFrame, batches: DataFrame, batch_names: list[str] | None = None) -> DataFrame:
    """The manifest rows of files a load reads, optionally limited to some batches."""
    m = file_manifest(files, batches).where(F.col("status") == STATUS_LOADED)
    if batch_names is not None:
        m = m.where(F.col("batch").isin(list(batch_names)))
    return m


def missing_folders(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Enabled batch folders in which no file was found."""
    return enabled_batches(batches).join(files.select("batch").distinct(), "batch", "left_anti")


def header_column_count(header: str = "header") -> F.Column:
    """Number of column names in a header line."""
    return F.size(header_names(header)).cast("int")
