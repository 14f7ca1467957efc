"""The documentation chunk index: one versioned table of chunks and vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.sources.versions import current_version, publish

LOG = logging.getLogger(__name__)

INDEX_COLUMNS = ("path", "chunk_no", "url", "page_title", "section_heading", "text", "model",
                 "embedding", "page_modified")
INDEX_SCHEMA = ("path string, chunk_no int, url string, page_title string, section_heading string, "
                "text string, model string, embedding array<float>, page_modified timestamp")


def _check_chunks(saved: DataFrame) -> None:
    if saved.isEmpty():
        raise ValueError("the documentation tree produced no chunks")


def write_chunk_index(chunks: DataFrame, path: str) -> DataFrame:
    """Publish chunks with their vectors, model name and page time as the index.

    Without any chunk this fails and an index saved earlier stays in use.
    """
    cols = [c for c in INDEX_COLUMNS if c in chunks.columns]
    out = chunks.select(*cols)
    if "page_modified" not in cols:
        out = out.withColumn("page_modified", F.lit(None).cast("timestamp"))
    return publish(out, path, _check_chunks)


def read_chunk_index(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Read a saved index, checking that it was built with ``model``.

    A missing index is not an error: it warns and yields no chunks, so
    retrieval gives every ticket an empty context.  An index built with a
    different model than the query encoder is an error, since the vectors
    would not be comparable.
    """
    version = current_version(spark, path) if path else None
    if not version:
        LOG.warning("documentation index %s is missing; retrieval will give empty context", path)
        return spark.createDataFrame([], INDEX_SCHEMA)
    df = spark.read.parquet(version)
    if model is not None:
        other = df.where(F.col("model") != model).select("model").limit(1).collect()
        if other:
            raise ValueError(f"index {path} was built with model {other[0].model!r}, "
                             f"not {model!r}")
    return df
