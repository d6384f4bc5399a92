"""Where jobs keep the tables they store: the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared folder to store tables in."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the parent of the context's checkpoint folder when the
    checkpoint folder was set on the context rather than in the configuration.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")


def workspace(spark: SparkSession, data_dir: str, purpose: str, fresh: bool = False) -> str:
    """A folder for the tables one job stores about one data folder.

    The same data folder and purpose give the same path, so reruns find what
    an earlier run stored; ``fresh`` adds a unique suffix for a run of its own.
    """
    key = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    parts = [shared_folder(spark), "usagelens", key, purpose]
    if fresh:
        parts.append(uuid.uuid4().hex[:12])
    return os.path.join(*parts)
