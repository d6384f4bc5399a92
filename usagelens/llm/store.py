"""Intermediate tables and row identity shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import NoSharedFolderError, shared_folder

_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared checkpoint folder.

    A session on one machine that names no such folder gets one; a cluster
    session without it is refused, as executors could not share the files.
    """
    try:
        root = shared_folder(spark)
    except NoSharedFolderError:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise
        root = tempfile.mkdtemp(prefix="usagelens-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/usagelens-llm/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, arrow_rows: int | None = None, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Lost executors then cost no recomputation, and Spark knows the table's
    size, so it broadcasts it in joins only while it is small. ``arrow_rows``
    limits the rows that Python code in ``df`` gets at a time, for wide rows.
    With a ``path`` the rows are added to those stored there, and all are read back.
    """
    path = path or scratch_path(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    usual = conf.get(_ARROW_ROWS)
    conf.set(_ARROW_ROWS, str(arrow_rows or usual))
    try:
        df.write.mode("append").parquet(path)
    finally:
        conf.set(_ARROW_ROWS, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """What identifies a document's row again in a later scan: its id and a hash of its text."""
    return [F.col(id_column).alias("key_id"), F.xxhash64(F.col(text_column)).alias("key_text")]


def join_by_row(docs: DataFrame, other: DataFrame, id_column: str, text_column: str, how: str) -> DataFrame:
    """Join ``docs`` with a table that carries the two columns of ``row_key``; null ids match each other."""
    left, right = docs.alias("docs"), other.alias("other")
    same_row = F.col(f"docs.`{id_column}`").eqNullSafe(F.col("other.key_id")) & (
        F.xxhash64(F.col(f"docs.`{text_column}`")) == F.col("other.key_text")
    )
    return left.join(right, same_row, how)
