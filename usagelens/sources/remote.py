"""Helpers for code that runs inside Python tasks: opening files and shipping this package.

Tasks open files through Arrow's filesystem layer, which reaches local disks,
HDFS and object stores alike. Functions of this package are shipped to the
tasks by value, so executors need no installed copy of it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package_with_tasks(module_name: str = __name__.split(".")[0]) -> None:
    """Pickle this package's functions by value when Spark sends them to Python tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve(path: str):
    """The Arrow filesystem that reaches ``path``, and the path inside it."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def open_input(path: str):
    """Open a file named by a Spark listing path (``file:/...``, ``hdfs://...``) for sequential reading."""
    filesystem, inner = resolve(path)
    return filesystem.open_input_stream(inner)


def open_random_access(path: str):
    """Open a file for random access (seekable), so zip readers fetch only the parts they need."""
    filesystem, inner = resolve(path)
    return filesystem.open_input_file(inner)
