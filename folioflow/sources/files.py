"""File-system access from Python code running inside Spark tasks."""

from __future__ import annotations

import os


def pyarrow_filesystem(uri: str):
    """A pyarrow filesystem and in-filesystem path for a Hadoop-style URI or a plain local path."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def make_folder(spark, path: str) -> None:
    """Create a folder, from the Spark driver, unless it is there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(target)
