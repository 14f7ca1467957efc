"""The whole project in one run: ticket exports and documentation pages in,
a redacted question-and-answer dataset out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskqa.operators.rules import RuleSet
from deskqa.plans.docs import build_index_table
from deskqa.plans.generate import DatasetConfig, DatasetRun, run_qa_dataset
from deskqa.plans.ingest import IngestResult, ingest_exports
from deskqa.sources.index import write_chunk_index
from deskqa.sources.shards import load_shard_tickets


@dataclass
class ProjectRun:
    ingest: IngestResult
    index: DataFrame
    dataset: DatasetRun


def run_project(spark: SparkSession, files: DataFrame, rules: RuleSet, pages: DataFrame, quality_source, qa_source,
                out: str, encoder=None, config: DatasetConfig = DatasetConfig(), attachment_texts: bool = False) -> ProjectRun:
    """Ingest export files, index documentation pages and build the dataset under ``out``.

    ``out`` gets the folders ``shards``, ``index``, ``stage``, ``accepted``
    and ``rejected``.  ``files`` and ``pages`` are binary file listings.
    With ``attachment_texts`` the models also see the texts attached to a ticket.
    """
    ingest = ingest_exports(spark, files, rules, f"{out}/shards", attachment_texts=attachment_texts)
    index = write_chunk_index(build_index_table(spark, pages, encoder), f"{out}/index")
    dataset = run_qa_dataset(spark, load_shard_tickets(spark, f"{out}/shards"), quality_source, qa_source,
                             f"{out}/stage", index, encoder, f"{out}/accepted", f"{out}/rejected", config=config)
    return ProjectRun(ingest, index, dataset)
