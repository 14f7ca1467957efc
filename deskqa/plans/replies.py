"""Reply-table jobs: effective replies, scoring, Q&A parsing and audits.

Each job takes ``(spark, tables_dir)`` and reads ``model_replies`` (plus
``tickets`` or ``ticket_reviews`` where it joins them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.functions.text import norm
from deskqa.operators import replies as R
from deskqa.operators.dataset import per_ticket_verdicts
from deskqa.sources.tables import read_table


def _replies(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")


def latest_reply_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_reply_per_request(_replies(spark, tables_dir))


def extract_json_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extract_json_replies(_replies(spark, tables_dir))


def score_quality_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.score_quality_replies(_replies(spark, tables_dir))


def split_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both branches drawn from one scoring expression, one row per request."""
    scored = R.score_quality_replies(_replies(spark, tables_dir))
    return scored.select("request_id", "source_path",
                         F.when(F.col("quality_keep"), F.lit("kept")).otherwise(F.lit("rejected"))
                         .alias("branch"), "quality_score")


def parse_qa_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_qa_replies(_replies(spark, tables_dir))


def filter_valid_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_qa(R.parse_qa_replies(_replies(spark, tables_dir))).select(
        "request_id", "source_path", "qa_question", "qa_answer", "qa_summary", "qa_tags")


def qa_schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.qa_schema_violations(R.parse_qa_replies(_replies(spark, tables_dir)))


def qa_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: replies holding it and total occurrences, over valid replies.

    Two partial aggregations: per (reply, tag), then per tag; a tag on a
    large share of replies is still combined map-side.
    """
    valid = R.valid_qa(R.parse_qa_replies(_replies(spark, tables_dir)))
    per_reply = (valid.select("request_id", F.explode("qa_tags").alias("tag"))
                 .groupBy("request_id", "tag").agg(F.count(F.lit(1)).alias("k")))
    return per_reply.groupBy("tag").agg(F.count(F.lit(1)).alias("replies"),
                                        F.sum("k").alias("occurrences"))


def reply_retry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests delivered more than once, with retry and redelivery counts.

    Whether texts differ is decided from min, max and null counts, which
    are partial aggregates, instead of collecting each request's texts.
    """
    r = _replies(spark, tables_dir)
    g = r.groupBy("request_id").agg(
        F.first("stage").alias("stage"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("attempt").alias("attempts"),
        F.min("generated_text").alias("_lo"), F.max("generated_text").alias("_hi"),
        F.count_if(F.col("generated_text").isNull()).alias("_nulls"),
        F.count("generated_text").alias("_texts"),
    )
    return (g.where(F.col("deliveries") > 1)
            .select("request_id", "stage", "deliveries", "attempts",
                    (F.col("deliveries") - F.col("attempts")).alias("redeliveries"),
                    (F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
                     | ((F.col("_nulls") > 0) & (F.col("_texts") > 0))).alias("texts_differ")))


def judge_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per human grade: reviews, how many were scored, kept, and the mean score."""
    verdicts = per_ticket_verdicts(R.score_quality_replies(_replies(spark, tables_dir)))
    reviews = read_table(spark, tables_dir, "ticket_reviews").select(
        F.lower(norm(F.col("grade"))).alias("grade"), "source_path").where(F.col("grade") != "")
    j = reviews.join(verdicts, "source_path", "left")
    return j.groupBy("grade").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("quality_score").alias("scored"),
        F.count_if(F.col("quality_keep")).alias("kept"),
        F.avg("quality_score").alias("mean_score"))


def quality_score_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resource: scored tickets, kept, mean score and parse failures."""
    scored = R.score_quality_replies(_replies(spark, tables_dir))
    t = read_table(spark, tables_dir, "tickets").select(
        "source_path", norm(F.col("incident_fields.u_resource")).alias("resource"))
    j = scored.join(t, "source_path", "inner")
    return j.groupBy("resource").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("quality_keep")).alias("kept"),
        F.avg(F.col("quality_score").cast("double")).alias("mean_score"),
        F.count_if(F.col("quality_reason").isin(*R.PARSE_FAILURES)).alias("parse_failures"))


# ---- The same results stated as SQL (DuckDB dialect), used to test the jobs.

EFFECTIVE_REPLY_PER_REQUEST_SQL = """
SELECT r.request_id, r.source_path, r.stage, r.model, r.attempt, r.generated_text, r.finish_reason,
       r.received_at, c.deliveries, c.attempts
FROM (SELECT DISTINCT ON (request_id) * FROM model_replies ORDER BY request_id, attempt DESC) r
JOIN (SELECT request_id, count(*) AS deliveries, count(DISTINCT attempt) AS attempts
      FROM model_replies GROUP BY request_id) c USING (request_id)
"""

RETRIED_REQUESTS_SQL = """
SELECT request_id, any_value(stage) AS stage, count(*) AS deliveries,
       count(DISTINCT attempt) AS attempts, count(*) - count(DISTINCT attempt) AS redeliveries,
       count(DISTINCT generated_text) + max(CASE WHEN generated_text IS NULL THEN 1 ELSE 0 END) > 1
         AS texts_differ
FROM model_replies GROUP BY request_id HAVING count(*) > 1
"""
