"""Result tables: the accepted Q&A dataset and the rejected audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskqa.operators.dataset import QA_COLUMNS, QA_SCHEMA, REJECTED_COLUMNS

REJECTED_SCHEMA = "source_path string, quality_score int, quality_reason string, quality_raw string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def check_output(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Refuse an existing output folder unless ``overwrite``."""
    if path and not overwrite and path_exists(spark, path):
        raise FileExistsError(f"output exists: {path} (pass overwrite=True to replace it)")


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    schema = T._parse_datatype_string(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_qa_dataset(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write accepted rows as Parquet with exactly the published schema."""
    check_output(df.sparkSession, path, overwrite)
    (_conform(df.select(*QA_COLUMNS), QA_SCHEMA).write
     .mode("overwrite" if overwrite else "errorifexists").parquet(path))


def write_rejected(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the rejected audit table: source_path, score, reason, raw reply."""
    check_output(df.sparkSession, path, overwrite)
    (_conform(df.select(*REJECTED_COLUMNS), REJECTED_SCHEMA).write
     .mode("overwrite" if overwrite else "errorifexists").parquet(path))


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Load an accepted or rejected table; a missing folder is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


def review_columns(df: DataFrame, columns) -> DataFrame:
    """The requested columns that the table has, in the requested order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])
