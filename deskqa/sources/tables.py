"""Named Parquet tables in one folder, as the ticket jobs exchange them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else (
        tables_dir.rstrip("/") + f"/{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
