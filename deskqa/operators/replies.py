"""Model replies: effective reply per request, quality scoring, Q&A parsing.

Replies are delivered at least once: a request may be retried (a higher
``attempt``) and any delivery may be repeated.  Everything here is a
grouped reduction or a per-row expression; nothing gathers a request's
rows into one task beyond what a partial aggregate keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.functions.json import extract_object, field, unwrap_reply, variant_text
from deskqa.functions.text import lstrip, norm, strip
from deskqa.operators.rows import keep_rows

REPLY_COLUMNS = ("request_id", "source_path", "stage", "model", "attempt", "generated_text",
                 "finish_reason", "received_at")

QUALITY_THRESHOLD = 70

# Reasons given when a reply holds no usable score.
INVALID_FROM_LLM = "invalid_json_from_llm"
INVALID_TRUNCATED = "invalid_json_truncated"
INVALID_SCORE = "invalid_score"
PARSE_FAILURES = (INVALID_FROM_LLM, INVALID_TRUNCATED, INVALID_SCORE)


def latest_reply_per_request(replies: DataFrame) -> DataFrame:
    """One row per request: the reply of its greatest attempt, with counts.

    ``max_by`` and the counts are partial aggregates, so even a request
    delivered very many times is combined map-side before the shuffle.
    Copies of one (request, attempt) are identical, so which copy wins a
    tie does not matter.
    """
    payload = F.struct(*[F.col(c) for c in REPLY_COLUMNS])
    return (replies.groupBy("request_id")
            .agg(F.max_by(payload, F.col("attempt")).alias("r"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("attempt").alias("attempts"))
            .select(*[F.col("r")[c].alias(c) for c in REPLY_COLUMNS], "deliveries", "attempts"))


def with_extracted(df: DataFrame, text: str = "generated_text", raw: str = "_raw",
                   out: str = "_obj") -> DataFrame:
    """Add the normed raw text and the recovered JSON object (a variant)."""
    staged = df.withColumn(raw, norm(F.col(text))).withColumn("_unwrapped", unwrap_reply(F.col(raw)))
    return staged.withColumn(out, extract_object(F.col("_unwrapped"))).drop("_unwrapped")


def extract_json_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct (request_id, attempt): the recovered object as JSON."""
    distinct = replies.groupBy("request_id", "attempt").agg(
        F.first("generated_text", ignorenulls=False).alias("generated_text"))
    return with_extracted(distinct).select("request_id", "attempt",
                                           F.to_json("_obj").alias("extracted"))


_INT_TEXT = r"^[\s\x1c-\x1f]*[+-]?[0-9]+[\s\x1c-\x1f]*$"
_SALVAGE = r'(?iU)"score"[\s\x1c-\x1f]*:[\s\x1c-\x1f]*([0-9]+)'


def _clamp(d):
    return F.least(F.greatest(d, F.lit(0.0)), F.lit(100.0)).cast("int")


def with_quality_verdict(df: DataFrame, threshold: int = QUALITY_THRESHOLD,
                         text: str = "generated_text") -> DataFrame:
    """Add quality_score, quality_keep, quality_reason and quality_raw.

    The model's own keep flag is ignored: keep is ``score >= threshold``.
    A cut-off object still gives its score when ``"score": <digits>`` is
    visible.  A score that is null or neither a number nor an integer
    string gives score 0, rejected, reason ``invalid_score``.
    """
    staged = with_extracted(df, text)
    sv = field(F.col("_obj"), "score")
    kind = F.schema_of_variant(sv)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL")
    as_text = F.try_variant_get(sv, "$", "string")
    is_int_text = (kind == "STRING") & as_text.rlike(_INT_TEXT)
    staged = staged.withColumn(
        "_score_state",
        F.when(F.col("_obj").isNull(), F.lit("none"))
        .when(sv.isNull(), F.lit("absent"))
        .when(is_number | is_int_text, F.lit("ok"))
        .otherwise(F.lit("bad")),
    ).withColumn(
        "_score_num",
        F.when(is_number, F.try_variant_get(sv, "$", "double"))
        .when(is_int_text, strip(as_text).try_cast("double")),
    )
    salvage = F.regexp_extract(F.col("_raw"), _SALVAGE, 1)
    truncated = lstrip(F.col("_raw")).startswith("{")
    score = (F.when(F.col("_score_state") == "ok", _clamp(F.col("_score_num")))
             .when(F.col("_score_state").isin("absent", "bad"), F.lit(0))
             .when(truncated & (salvage != ""), _clamp(salvage.try_cast("double")))
             .otherwise(F.lit(0)))
    staged = staged.withColumn("quality_score", score)
    reason_text = norm(variant_text(field(F.col("_obj"), "reason")))
    reason = (F.when(F.col("_score_state") == "bad", F.lit(INVALID_SCORE))
              .when(F.col("_score_state").isin("ok", "absent"),
                    F.when(reason_text != "", reason_text)
                    .otherwise(F.concat(F.lit("score_"), F.col("quality_score").cast("string"))))
              .when(truncated, F.lit(INVALID_TRUNCATED))
              .otherwise(F.lit(INVALID_FROM_LLM)))
    keep = F.when(F.col("_score_state") == "bad", F.lit(False)).otherwise(
        F.col("quality_score") >= threshold)
    return (staged.withColumn("quality_keep", keep)
            .withColumn("quality_reason", reason)
            .withColumnRenamed("_raw", "quality_raw")
            .drop("_obj", "_score_state", "_score_num"))


def effective_replies(replies: DataFrame, stage: str) -> DataFrame:
    return latest_reply_per_request(replies.where(F.col("stage") == stage))


def score_quality_replies(replies: DataFrame, threshold: int = QUALITY_THRESHOLD) -> DataFrame:
    """One verdict per quality request, from its effective reply."""
    return with_quality_verdict(effective_replies(replies, "quality"), threshold).select(
        "request_id", "source_path", "quality_score", "quality_keep", "quality_reason", "quality_raw")


def with_qa_parse(df: DataFrame, text: str = "generated_text") -> DataFrame:
    """Add qa_parse_ok, qa_question, qa_answer, qa_summary, qa_tags and qa_raw."""
    staged = with_extracted(df, text)
    obj = F.col("_obj")
    ok = obj.isNotNull()

    def part(name):
        return F.when(ok, norm(variant_text(field(obj, name)))).otherwise(F.lit(""))

    tags = F.try_variant_get(obj, "$.tags", "array<variant>")
    tag_values = F.filter(F.transform(F.coalesce(tags, F.array().cast("array<variant>")),
                                      lambda x: norm(variant_text(x))), lambda x: x != "")
    return (staged.withColumns({
        "qa_parse_ok": ok,
        "qa_question": part("question"),
        "qa_answer": part("answer"),
        "qa_summary": part("summary"),
        "qa_tags": F.when(ok, tag_values).otherwise(F.array().cast("array<string>")),
    }).withColumnRenamed("_raw", "qa_raw").drop("_obj"))


def parse_qa_replies(replies: DataFrame) -> DataFrame:
    return with_qa_parse(effective_replies(replies, "qa")).select(
        "request_id", "source_path", "qa_parse_ok", "qa_question", "qa_answer", "qa_summary",
        "qa_tags", "qa_raw")


def valid_qa(df: DataFrame) -> DataFrame:
    """Parsed replies with a non-blank question and answer."""
    return keep_rows(df, lambda r: r["qa_parse_ok"] & (norm(r["qa_question"]) != "")
                     & (norm(r["qa_answer"]) != ""))


def split_by_quality(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) views of one already materialized scoring result."""
    return (keep_rows(scored, lambda r: r["quality_keep"]),
            keep_rows(scored, lambda r: ~r["quality_keep"]))


# Reply-schema limits, in code points, that parsing does not recheck.
QA_LIMITS = {"question": (1, 800), "answer": (1, 6400), "summary": (1, 400), "tags": (1, 8)}


def qa_schema_violations(parsed: DataFrame) -> DataFrame:
    p = keep_rows(parsed, lambda r: r["qa_parse_ok"])
    lens = {
        "question": F.length("qa_question"), "answer": F.length("qa_answer"),
        "summary": F.length("qa_summary"), "tags": F.size("qa_tags"),
    }
    broken = F.array_compact(F.array(*[
        F.when((lens[k] < lo) | (lens[k] > hi), F.lit(k)) for k, (lo, hi) in QA_LIMITS.items()
    ]))
    measured = p.select("request_id", "source_path",
                        lens["question"].alias("question_len"), lens["answer"].alias("answer_len"),
                        lens["summary"].alias("summary_len"), lens["tags"].alias("tag_count"),
                        broken.alias("broken"))
    return keep_rows(measured, lambda r: F.size(r["broken"]) > 0)
