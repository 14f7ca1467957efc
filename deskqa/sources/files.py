"""Folders of files as binary listings: ticket export folders and docs trees.

Both readers use Spark's ``binaryFile`` source, so listing and reading are
distributed; rows carry ``path`` (relative to the folder given),
``modification_time``, ``length`` and ``content``.  Spark's listing skips
names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.operators.docs import ASSET_FOLDERS

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str) -> Column:
    """The ``path`` column without the folder ``root``."""
    prefix = _qualified(spark, root)
    path = F.col("path")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_binary_tree(spark: SparkSession, root: str, glob: str | None = None,
                     recursive: bool = True) -> DataFrame:
    """Files under ``root`` with paths relative to it.

    Spark's source passes over empty files.  They are added back from its
    list of files, without a modification time, so that every file counts.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    prefix = _qualified(spark, root)
    raw = reader.load(root)
    found = raw.select(relative_path(spark, root).alias("path"),
                       F.col("modificationTime").alias("modification_time"), "length", "content")
    names = [(unquote(name).replace("file:///", "file:/", 1).removeprefix(prefix),) for name in raw.inputFiles()]
    listed = spark.createDataFrame(names, "path string")
    empty = listed.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"))
    return found.unionByName(empty)


def read_ticket_files(spark: SparkSession, export_dir: str, recursive: bool = True) -> DataFrame:
    """Every ``*.json`` file under an export folder.  No file at all is an error."""
    files = read_binary_tree(spark, export_dir, "*.json", recursive)
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no .json files under {export_dir}")
    return files


def read_docs_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.md`` file under a docs root, asset folders included (the page
    reader drops those by their folder names below the root)."""
    return read_binary_tree(spark, root, "*.md", True)


__all__ = ["read_ticket_files", "read_docs_tree", "read_binary_tree", "ASSET_FOLDERS"]
