"""Q&A dataset jobs driven by recorded model replies (replay), and the
result-table readers and writers around them.

A replay runs the whole dataset job with the recorded replies of
``model_replies`` in place of live models, so its result is checkable.
Written outputs go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.operators import dataset as D
from deskqa.operators import replies as R
from deskqa.operators.models import stage
from deskqa.session import scratch_path
from deskqa.sources import results
from deskqa.sources.tables import read_table

LOG = logging.getLogger(__name__)


def replay_parts(spark: SparkSession, tables_dir: str):
    """(accepted, rejected, scored) of a replay over the tables; scores are staged once."""
    return replayed(read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "model_replies"))


def replayed(tickets: DataFrame, replies: DataFrame):
    """(accepted, rejected, scored) of a run over ``tickets`` answered by ``replies``."""
    spark = tickets.sparkSession
    verdicts = D.per_ticket_verdicts(R.score_quality_replies(replies))
    scored = stage(D.with_verdicts(D.ticket_identity(tickets), verdicts), scratch_path(spark, "scored-tickets"))
    parses = D.per_ticket_parses(R.parse_qa_replies(replies))
    return D.accepted_records(scored, parses), D.rejected_records(scored), scored


def replay(spark: SparkSession, tables_dir: str):
    """Run the dataset job on recorded replies: (accepted path, rejected path, report)."""
    accepted, rejected, scored = replay_parts(spark, tables_dir)
    out = scratch_path(spark, "qa-dataset")
    results.write_qa_dataset(accepted, f"{out}/accepted")
    results.write_rejected(rejected, f"{out}/rejected")
    report = D.generation_report(scored, results.read_results(spark, f"{out}/accepted"))
    return f"{out}/accepted", f"{out}/rejected", report


def replay_qa_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted Q&A records of a replayed dataset run, as written beside the rejected ones."""
    accepted, _, report = replay(spark, tables_dir)
    LOG.info("replayed dataset run: %s", report.first().asDict())
    return results.read_results(spark, accepted)


def generation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _, scored = replay_parts(spark, tables_dir)
    return D.generation_report(scored, accepted)


def to_qa_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid Q&A replies of known tickets, projected and masked."""
    tickets = read_table(spark, tables_dir, "tickets")
    replies = read_table(spark, tables_dir, "model_replies")
    valid = D.per_ticket_parses(R.valid_qa(R.parse_qa_replies(replies)))
    reasons = D.per_ticket_verdicts(R.score_quality_replies(replies)).select(
        "source_path", "quality_reason")
    rows = (D.ticket_identity(tickets).join(valid, "source_path", "inner")
            .join(reasons, "source_path", "left")
            .withColumn("quality_reason", F.coalesce("quality_reason", F.lit(""))))
    return D.to_qa_records(rows)


def write_qa_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the replayed accepted table alone and read it back."""
    out = scratch_path(spark, "qa-accepted")
    results.write_qa_dataset(replay_parts(spark, tables_dir)[0], out)
    return results.read_results(spark, out)


def write_rejected_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the replayed rejected audit table alone and read it back."""
    out = scratch_path(spark, "qa-rejected")
    results.write_rejected(replay_parts(spark, tables_dir)[1], out)
    return results.read_results(spark, out)


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of both written result tables."""
    accepted_dir, rejected_dir, _ = replay(spark, tables_dir)
    parts = []
    for name, path in (("accepted", accepted_dir), ("rejected", rejected_dir)):
        df = results.read_results(spark, path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows",
                             F.lit(len(df.columns)).alias("columns")))
    return parts[0].unionByName(parts[1])


# Columns a reviewer asks for; those the table lacks are skipped.
REVIEW_COLUMNS = ("source_path", "incident_number", "quality_score", "qa_question", "qa_answer",
                  "qa_tags", "reviewer_note")


def review_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.review_columns(write_qa_dataset(spark, tables_dir), REVIEW_COLUMNS)
