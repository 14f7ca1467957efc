"""Assembling the Q&A dataset from tickets, quality verdicts and parsed replies.

The same assembly serves a live run (replies from a model backend) and a
replay (recorded replies): both hand over per-ticket verdicts and parsed
Q&A rows keyed by ``source_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import norm, redact
from deskqa.operators.records import FLAT_FIELDS, incident_number, sys_id
from deskqa.operators.replies import INVALID_FROM_LLM, valid_qa

# The published accepted-table columns, in order.
QA_COLUMNS = ("source_path", "incident_number", "sys_id", "state", "category", "subcategory",
              "u_resource", "short_description", "close_code", "qa_question", "qa_answer",
              "qa_summary", "qa_tags", "quality_reason")
QA_SCHEMA = ("source_path string, incident_number string, sys_id string, state string, "
             "category string, subcategory string, u_resource string, short_description string, "
             "close_code string, qa_question string, qa_answer string, qa_summary string, "
             "qa_tags array<string>, quality_reason string")
REJECTED_COLUMNS = ("source_path", "quality_score", "quality_reason", "quality_raw")

VERDICT_COLUMNS = ("quality_score", "quality_keep", "quality_reason", "quality_raw")
QA_PARSE_COLUMNS = ("qa_parse_ok", "qa_question", "qa_answer", "qa_summary", "qa_tags", "qa_raw")


def one_per_ticket(df: DataFrame, cols) -> DataFrame:
    """Reduce to one row per source_path: the row with the greatest request_id.

    ``max_by`` is a partial aggregate, so tickets with many requests are
    combined before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.col("request_id") if "request_id" in df.columns else F.lit(0)
    return (df.groupBy("source_path").agg(F.max_by(payload, order).alias("_v"))
            .select("source_path", *[F.col("_v")[c].alias(c) for c in cols]))


def per_ticket_verdicts(scored: DataFrame) -> DataFrame:
    return one_per_ticket(scored, VERDICT_COLUMNS)


def per_ticket_parses(parsed: DataFrame) -> DataFrame:
    return one_per_ticket(parsed, QA_PARSE_COLUMNS)


def ticket_identity(tickets: DataFrame, *carried: str) -> DataFrame:
    """The ticket-derived published columns, normed but not yet redacted, and ``carried`` ones."""
    inc = F.col("incident_fields")
    return tickets.select("source_path", incident_number().alias("incident_number"),
                          sys_id().alias("sys_id"), *[norm(inc[f]).alias(f) for f in FLAT_FIELDS], *carried)


def with_verdicts(tickets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every ticket with its verdict; a ticket without one is rejected with
    score 0 and reason ``invalid_json_from_llm``."""
    j = tickets.join(verdicts, "source_path", "left")
    return j.withColumns({
        "quality_score": F.coalesce("quality_score", F.lit(0)),
        "quality_keep": F.coalesce("quality_keep", F.lit(False)),
        "quality_reason": F.coalesce("quality_reason", F.lit(INVALID_FROM_LLM)),
        "quality_raw": F.coalesce("quality_raw", F.lit("")),
    })


def to_qa_records(rows: DataFrame) -> DataFrame:
    """Project to the 14 published columns, masking personal data in the
    title, question, answer, summary and reason.  Tags are not masked."""
    return rows.select(
        norm("source_path").alias("source_path"),
        *[norm(c).alias(c) for c in ("incident_number", "sys_id", "state", "category",
                                      "subcategory", "u_resource")],
        redact(norm("short_description")).alias("short_description"),
        norm("close_code").alias("close_code"),
        *[redact(norm(c)).alias(c) for c in ("qa_question", "qa_answer", "qa_summary")],
        F.coalesce("qa_tags", F.array().cast("array<string>")).alias("qa_tags"),
        redact(norm("quality_reason")).alias("quality_reason"),
    )


def rejected_records(scored_tickets: DataFrame) -> DataFrame:
    return scored_tickets.where(~F.col("quality_keep")).select(*REJECTED_COLUMNS)


def accepted_records(scored_tickets: DataFrame, parses: DataFrame) -> DataFrame:
    """Published records of kept tickets that have a valid Q&A parse."""
    kept = scored_tickets.where(F.col("quality_keep"))
    return to_qa_records(valid_qa(kept.join(parses, "source_path", "inner")))


def generation_report(scored: DataFrame, accepted: DataFrame) -> DataFrame:
    """loaded, kept, rejected, accepted, dropped and written counts.

    Accepted rows are keyed by ticket, so they are marked on the scored
    table with a key join and everything is counted in one aggregate.
    """
    marks = accepted.select("source_path").distinct().withColumn("_accepted", F.lit(True))
    counts = (scored.join(marks, "source_path", "left")
              .agg(F.count(F.lit(1)).alias("loaded"), F.count_if("quality_keep").alias("kept"),
                   F.count_if(F.coalesce("_accepted", F.lit(False))).alias("accepted")))
    return counts.select(
        "loaded", "kept", (F.col("loaded") - F.col("kept")).alias("rejected"), "accepted",
        (F.col("kept") - F.col("accepted")).alias("dropped"),
        (F.col("accepted") + F.col("loaded") - F.col("kept")).alias("written"))


def ticket_outcomes(scored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per scored ticket its ``status`` (accepted, rejected or dropped) and ``quality_score``."""
    marks = accepted.select("source_path").distinct().withColumn("_in", F.lit(True))
    status = (F.when(~F.col("quality_keep"), F.lit("rejected")).when(F.col("_in"), F.lit("accepted"))
              .otherwise(F.lit("dropped")))
    return scored.join(marks, "source_path", "left").select("source_path", status.alias("status"), "quality_score")


def run_report(outcomes: DataFrame) -> DataFrame:
    """:func:`generation_report` of a live run, with the tickets whose model calls failed."""
    def count(status: str):
        return F.count_if(F.col("status") == status).alias(status)

    counts = outcomes.agg(F.count(F.lit(1)).alias("loaded"), *map(count, ("accepted", "rejected", "dropped", "failed")))
    return counts.withColumns({"kept": F.expr("loaded - rejected - failed"), "written": F.expr("accepted + rejected")})
