"""Prepare a training corpus: from raw documents to token files.

Each stage takes the documents that the one before kept, as a written table.
``run`` applies all of them to ``documents`` in a folder of Parquet tables:

    spark-submit corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from deskqa.llm import contamination, jobs, mixing, simhash, toxicity
from deskqa.llm.staging import staged
from deskqa.session import build_session
from deskqa.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifiers reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates."""
    return mixing.sample_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; per document, where its tokens lie and their checksum."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", balanced),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
