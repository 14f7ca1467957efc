"""Withdrawing incidents on request: out of every stored table, and kept out of later ingests.

Numbers that were ever withdrawn are a small published table.  Pass it to
:func:`deskqa.plans.ingest.ingest_exports`, so that an incident that is
exported again is not written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import norm
from deskqa.operators.joins import broadcast_if_small
from deskqa.operators.models import stage
from deskqa.operators.records import incident_number
from deskqa.session import scratch_path
from deskqa.sources.versions import current_version, publish


def remember_withdrawn(requests: DataFrame, path: str, column: str = "incident_number") -> DataFrame:
    """Add requested incident numbers to the table at ``path``; returns all of them as ``number``.

    Case and outer white space don't matter, blank requests count for nothing.
    """
    spark = requests.sparkSession
    numbers = requests.select(F.lower(norm(column)).alias("number")).where("number != ''")
    known = current_version(spark, path)
    if known:
        numbers = numbers.unionByName(spark.read.parquet(known))
    return publish(numbers.distinct(), path)


def withdraw(withdrawn: DataFrame, tickets: DataFrame, derived: dict[str, DataFrame], root: str
             ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish ``tickets`` and the tables ``derived`` from them without withdrawn incidents.

    ``derived`` tables are keyed by the ``source_path`` of their ticket.  Each
    table gets a new version under ``root`` and its name, the tickets as
    ``tickets``.  They come last: a run that breaks off can be repeated, as
    the tickets still tell what else has to go.  Older versions of the tables
    hold the withdrawn rows until you remove them.

    Returns what was removed (``place``, ``source_path``,
    ``incident_number``, ``records``) and the tables as saved.
    """
    spark = tickets.sparkSession
    wanted = broadcast_if_small(withdrawn.select("number"), withdrawn)
    numbered = tickets.select("source_path", incident_number().alias("incident_number"))
    found = numbered.join(wanted, F.lower("incident_number") == F.col("number"), "left_semi")
    gone = stage(found.groupBy("source_path").agg(F.min("incident_number").alias("incident_number"),
                                                  F.count("*").alias("records")), scratch_path(spark, "withdrawn"))
    removed, saved = [gone.select(F.lit("tickets").alias("place"), *gone.columns)], {}
    paths = broadcast_if_small(gone.select("source_path", "incident_number"), gone)
    for name, table in derived.items():
        counts = table.select("source_path").join(paths, "source_path").groupBy("source_path", "incident_number").agg(
            F.count("*").alias("records"))
        removed.append(stage(counts.select(F.lit(name).alias("place"), *counts.columns), scratch_path(spark, f"withdrawn-{name}")))
        saved[name] = publish(table.join(paths, "source_path", "left_anti"), f"{root}/{name}")
    is_gone = F.lower(incident_number()) == F.col("number")
    saved["tickets"] = publish(tickets.join(wanted, is_gone, "left_anti"), f"{root}/tickets")
    return reduce(DataFrame.unionByName, removed), saved


def withheld(outcomes: DataFrame) -> DataFrame:
    """What an ingest kept out, in the form of :func:`withdraw`, as place ``incoming``."""
    return outcomes.where("outcome = 'withdrawn'").select(
        F.lit("incoming").alias("place"), F.col("path").alias("source_path"), "incident_number",
        F.lit(1).cast("bigint").alias("records"))
