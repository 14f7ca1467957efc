"""Tables that are replaced as a whole and never half written.

A table is a folder of versions.  A new version is written beside the old
ones, checked, and then published by an empty marker file; readers take the
newest published version.  A failed write or check leaves the table as it
was, and no file is ever renamed or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"
_VERSION = re.compile(r"version-(\d{8})-")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root, jvm.org.apache.hadoop.fs.Path


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version, or None."""
    fs, root, at = _filesystem(spark, path)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)), reverse=True)
    return next((f"{path.rstrip('/')}/{n}" for n in names
                 if _VERSION.match(n) and fs.exists(at(f"{path.rstrip('/')}/{n}/{MARKER}"))), None)


def publish(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it as saved.

    ``df`` may read the table's current version.  ``check`` gets the saved
    rows and raises to keep the old version.
    """
    spark = df.sparkSession
    fs, root, at = _filesystem(spark, path)
    found = [int(m[1]) for s in (fs.listStatus(root) if fs.exists(root) else ())
             if (m := _VERSION.match(s.getPath().getName()))]
    target = f"{path.rstrip('/')}/version-{max(found, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(target)
    saved = spark.read.schema(df.schema).parquet(target)
    if check:
        check(saved)
    fs.create(at(f"{target}/{MARKER}")).close()
    return saved
