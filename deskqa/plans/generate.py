"""The Q&A dataset job: score tickets with a model, keep the good ones,
ground them in retrieved documentation, synthesize Q&A and write it.

Model replies come from a *reply source*: a live backend
(:class:`LiveReplies`) or recorded replies (:class:`RecordedReplies`).
Every stage's replies are staged to a Parquet folder keyed by
``source_path`` and request before anything reads them, in several waves; a
later run reads what is staged and asks the model only for the rest, so no
answered request is sent twice and an interruption loses at most one wave.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.operators import dataset as D
from deskqa.operators import replies as R
from deskqa.operators.context import with_ticket_context
from deskqa.operators.models import (LetterCountEncoder, StandInGrader, StandInWriter, embed, generate,
                                     stage)
from deskqa.operators.prompts import (CONTEXT_CHARS, QA_INSTRUCTIONS, QA_PARAMS, QUALITY_INSTRUCTIONS, QUALITY_PARAMS,
                                      StageParams)
from deskqa.operators.prompts import qa_requests as build_qa_requests
from deskqa.operators.prompts import quality_requests as build_quality_requests
from deskqa.operators.records import lookup_tickets
from deskqa.operators.retrieval import top_k
from deskqa.operators.rows import keep_rows
from deskqa.plans import docs as docs_plans
from deskqa.session import scratch_path
from deskqa.sources.index import read_chunk_index
from deskqa.sources.results import check_output, path_exists, write_qa_dataset, write_rejected
from deskqa.sources.tables import read_table
from deskqa.sources.versions import publish


@dataclass(frozen=True)
class DatasetConfig:
    context_chars: int = CONTEXT_CHARS
    threshold: int = R.QUALITY_THRESHOLD
    quality: StageParams = QUALITY_PARAMS
    qa: StageParams = QA_PARAMS
    # Wordings: the grading message with {context} in it, and what precedes ticket and pages in the writing message.
    quality_template: str = QUALITY_INSTRUCTIONS + "{context}"
    qa_instructions: str = QA_INSTRUCTIONS
    top_k: int = 3
    waves: int = 4
    limit: int | None = None

    def validate(self) -> None:
        if not 0 <= self.threshold <= 100:
            raise ValueError("threshold must be within 0..100")
        if "{context}" not in self.quality_template:
            raise ValueError("the grading message has no {context}")
        if self.context_chars <= 0 or self.top_k <= 0 or self.waves <= 0:
            raise ValueError("context_chars, top_k and waves must be positive")
        for p in (self.quality, self.qa):
            if p.max_tokens <= 0 or p.temperature < 0:
                raise ValueError("invalid sampling parameters")


class LiveReplies:
    """Replies from a chat backend, one call per request row.

    A request that fails is reported so with its sends; a later run over the
    same stage folder asks for it again.
    """

    def __init__(self, backend, batch_size: int = 16, concurrency: int | None = None):
        self.backend = backend
        self.batch_size = batch_size
        self.concurrency = concurrency

    def __call__(self, requests: DataFrame) -> DataFrame:
        wanted = requests.select("source_path", "messages", "response_schema", "temperature", "max_tokens")
        return generate(wanted, self.backend, self.batch_size, self.concurrency).select(
            "source_path", "generated_text", "status", "sends")


class RecordedReplies:
    """Replies looked up from a recorded reply table (the effective reply of
    each ticket's request for one stage); a ticket without one gets null."""

    def __init__(self, replies: DataFrame, stage: str):
        self.replies = replies
        self.stage = stage
        self._per_ticket = None

    def __call__(self, requests: DataFrame) -> DataFrame:
        # Every wave asks, so the table is reduced on the first call only.
        if self._per_ticket is None:
            eff = R.effective_replies(self.replies, self.stage)
            self._per_ticket = stage(D.one_per_ticket(eff, ("generated_text",)), scratch_path(self.replies.sparkSession, "recorded-replies"))
        return requests.select("source_path").join(self._per_ticket, "source_path", "left")


STAGED_SCHEMA = "source_path string, request bigint, generated_text string, status string, sends int"


def _staged(spark: SparkSession, stage_path: str) -> DataFrame:
    """What is known about each request: the answer if there is one, and all sends so far."""
    if not path_exists(spark, stage_path):
        return spark.createDataFrame([], STAGED_SCHEMA)
    answered = F.col("status") == "answered"
    return spark.read.schema(STAGED_SCHEMA).parquet(stage_path).groupBy("source_path", "request").agg(
        F.max_by("generated_text", answered).alias("generated_text"),
        F.when(F.bool_or(answered), F.lit("answered")).otherwise(F.lit("failed")).alias("status"),
        F.sum("sends").cast("int").alias("sends"))


def staged_replies(requests: DataFrame, source, stage_path: str, waves: int = 4) -> DataFrame:
    """A reply for every request: ``source_path``, ``generated_text``, ``status``, ``sends`` and ``asked`` (now).

    Replies are staged durably under ``stage_path`` with a hash of the whole
    request.  Only requests without an answer there are sent: those of new
    tickets, those that read differently now, and those that failed.  They
    are split by a hash of ``source_path`` into ``waves``, each appended as
    its own job, so progress survives an interruption.  ``source`` also gets
    ``sent``: how often the request was sent before, null if never.
    """
    spark = requests.sparkSession
    # Kept apart from what builds the requests, which would otherwise run once for each use below.
    keyed = keep_rows(requests, lambda r: r["source_path"].isNotNull()).withColumn("request", F.xxhash64("messages", "response_schema", "temperature", "max_tokens"))
    known = _staged(spark, stage_path).select("source_path", "request", F.col("status").alias("_status"), F.col("sends").alias("sent"))
    # Requests are computed once and written beside the stage; the waves and
    # the final join read them.  Answered ones keep only their key.
    wave = F.when(F.col("_status") == "answered", F.lit(-1)).otherwise(F.pmod(F.xxhash64("source_path"), F.lit(waves))).cast("int")
    waved = keyed.join(known, ["source_path", "request"], "left").withColumn("_wave", wave)
    waved = waved.withColumn("messages", F.when(F.col("_wave") >= 0, F.col("messages"))).drop("_status")
    if "context_sent" in waved.columns:
        waved = waved.withColumn("context_sent", F.when(F.col("_wave") >= 0, F.col("context_sent")))
    pending_path = f"{stage_path.rstrip('/')}_pending/{uuid.uuid4().hex}"
    waved.write.partitionBy("_wave").parquet(pending_path)
    # Read with the known schema: nothing may be pending (an empty folder).
    pending = spark.read.schema(waved.schema).parquet(pending_path)
    left = {r[0] for r in pending.where("_wave >= 0").select("_wave").distinct().collect()}
    for wave in sorted(left):
        batch = pending.where(F.col("_wave") == wave).drop("_wave")
        replies = source(batch.drop("request"))
        status = F.col("status") if "status" in replies.columns else F.lit("answered")
        sends = F.col("sends") if "sends" in replies.columns else F.lit(1)
        replies = replies.select("source_path", "generated_text", status.alias("status"), sends.cast("int").alias("sends"))
        (batch.select("source_path", "request").join(replies, "source_path").select(*[c.split()[0] for c in STAGED_SCHEMA.split(", ")])
         .write.mode("append").parquet(stage_path))
    answers = pending.select("source_path", "request", (F.col("_wave") >= 0).alias("asked")).join(_staged(spark, stage_path), ["source_path", "request"])
    # Several tables are made from the answers, so each request is matched with its answer once.
    return stage(answers.drop("request"), scratch_path(spark, "answers"))


def retrieve_docs(rows: DataFrame, chunks: DataFrame | None, encoder, k: int) -> DataFrame:
    """rows (source_path, short_description) -> source_path, docs_chunks, docs_context."""
    if chunks is None:
        return rows.select("source_path", F.array().cast("array<string>").alias("docs_chunks"),
                           F.lit("").alias("docs_context"))
    queries = embed(rows.where(F.col("short_description") != "")
                               .select(F.col("source_path").alias("qid"), "short_description"),
                               "short_description", encoder, out="vec", element_type="double")
    vectors = chunks.select("path", "chunk_no", F.col("embedding").cast("array<double>").alias("vec"))
    hits = top_k(queries.select("qid", "vec"), vectors, k).select(
        F.col("qid").alias("source_path"), F.col("rank").cast("int").alias("rank"), "path", "chunk_no")
    return docs_plans.docs_context(rows, hits, chunks)


@dataclass
class DatasetRun:
    """Tables of a run; ``outcomes`` has one row per ticket.

    Its ``status`` is accepted, rejected (by score), dropped (no valid
    question and answer) or failed (a model call is still open).
    It also tells the sends of both calls over all runs and whether this run asked.
    ``failed_calls`` has the open calls with their stage and number of sends.
    """

    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame
    outcomes: DataFrame
    failed_calls: DataFrame


def _outcomes(scored: DataFrame, quality: DataFrame, qa: DataFrame, accepted: DataFrame) -> DataFrame:
    def calls(replies: DataFrame, name: str) -> DataFrame:
        return replies.select("source_path", *[F.col(c).alias(f"{name}_{c}") for c in ("status", "sends", "asked")])

    rows = calls(quality, "quality").join(calls(qa, "qa"), "source_path", "left").join(
        D.ticket_outcomes(scored, accepted), "source_path", "left")
    failed = (F.col("quality_status") == "failed") | F.coalesce(F.col("qa_status") == "failed", F.lit(False))
    return rows.select("source_path", F.when(failed, F.lit("failed")).otherwise(F.col("status")).alias("status"),
                       "quality_score", "quality_sends", F.coalesce("qa_sends", F.lit(0)).alias("qa_sends"),
                       "quality_asked", F.coalesce("qa_asked", F.lit(False)).alias("qa_asked"))


def run_qa_dataset(spark: SparkSession, tickets: DataFrame, quality_source, qa_source,
                   stage_dir: str, chunks: DataFrame | None = None, encoder=None,
                   out_dir: str | None = None, rejected_dir: str | None = None,
                   overwrite: bool = False, config: DatasetConfig = DatasetConfig()) -> DatasetRun:
    """Tickets to accepted and rejected tables (see the module docstring).

    Tickets with a failed model call are in neither table; another run with
    the same ``stage_dir`` asks for those calls again and for nothing else.
    """
    config.validate()
    for path in (out_dir, rejected_dir):
        if path:
            check_output(spark, path, overwrite)
    if config.limit is not None:
        tickets = tickets.orderBy("source_path").limit(config.limit)
    attached = "attachment_texts" if "attachment_texts" in tickets.columns else None
    base = with_ticket_context(tickets.select("source_path", "incident_fields", "metadata", "discussions",
                                              *([attached] if attached else [])), config.context_chars, attachments=attached)
    # Contexts take most of the time; requests, scores and both tables read them from here.
    identity = stage(D.ticket_identity(base, "ticket_context"), scratch_path(spark, "ticket-contexts"))
    quality = staged_replies(
        build_quality_requests(identity, config.context_chars, config.quality, template=config.quality_template),
        quality_source, f"{stage_dir}/quality", config.waves)
    answered = quality.where("status = 'answered'").select("source_path", "generated_text")
    verdicts = D.per_ticket_verdicts(
        R.with_quality_verdict(answered, config.threshold).withColumn("request_id", F.lit(0)))
    # Scores feed both tables and the report, so they are written once.
    scored = stage(D.with_verdicts(identity.join(answered.select("source_path"), "source_path", "left_semi"), verdicts),
                   scratch_path(spark, "scored-tickets"))
    rejected = D.rejected_records(scored)
    if rejected_dir:
        write_rejected(rejected, rejected_dir, overwrite)
        rejected = spark.read.parquet(rejected_dir)
    kept = R.split_by_quality(scored)[0]
    docs = retrieve_docs(kept.select("source_path", "short_description"), chunks,
                         encoder or LetterCountEncoder(), config.top_k)
    with_docs = kept.join(docs, "source_path", "left")
    qa = staged_replies(build_qa_requests(with_docs, config.context_chars, config.qa, instructions=config.qa_instructions),
                        qa_source, f"{stage_dir}/qa", config.waves)
    parses = D.per_ticket_parses(R.with_qa_parse(qa.where("status = 'answered'").select("source_path", "generated_text"))
                                 .withColumn("request_id", F.lit(0)))
    accepted = D.to_qa_records(R.valid_qa(kept.join(parses, "source_path", "inner")))
    if out_dir:
        write_qa_dataset(accepted, out_dir, overwrite)
        accepted = spark.read.parquet(out_dir)
    outcomes = _outcomes(scored, quality, qa, accepted)
    failed = [calls.where("status = 'failed'").select("source_path", F.lit(name).alias("stage"), "sends")
              for name, calls in (("quality", quality), ("qa", qa))]
    return DatasetRun(accepted, rejected, D.run_report(outcomes), outcomes, failed[0].unionByName(failed[1]))


def refresh_qa_dataset(spark: SparkSession, tickets: DataFrame, quality_source, qa_source, root: str,
                       chunks: DataFrame | None = None, encoder=None, config: DatasetConfig = DatasetConfig()) -> DatasetRun:
    """Bring the dataset under ``root`` up to date with ``tickets``; the first call builds it.

    Models are asked only about tickets that are new or read differently.
    ``accepted`` and ``rejected`` are published as new versions of their
    tables, so the old ones stay readable until the new ones are complete,
    and hold no row of a ticket that is gone.
    """
    run = run_qa_dataset(spark, tickets, quality_source, qa_source, f"{root}/stage", chunks, encoder, config=config)
    return replace(run, accepted=publish(run.accepted, f"{root}/accepted"), rejected=publish(run.rejected, f"{root}/rejected"))


# ------------------------------------------------------------------ jobs


def _flat(spark, tables_dir) -> DataFrame:
    t = read_table(spark, tables_dir, "tickets")
    base = with_ticket_context(t.select("source_path", "incident_fields", "metadata", "discussions"))
    return base.select("source_path", "ticket_context")


def quality_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grading request for every ticket."""
    return build_quality_requests(_flat(spark, tables_dir))


def qa_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Q&A request for every ticket the recorded quality replies keep."""
    replies = read_table(spark, tables_dir, "model_replies")
    kept = D.per_ticket_verdicts(R.score_quality_replies(replies)).where(F.col("quality_keep"))
    rows = _flat(spark, tables_dir).join(kept.select("source_path"), "source_path", "left_semi")
    docs = docs_plans.attach_docs_context(spark, tables_dir)
    return build_qa_requests(rows.join(docs, "source_path", "left"))


def generate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grading replies from the offline stand-in model, staged once per request."""
    requests = quality_requests(spark, tables_dir)
    return staged_replies(requests, LiveReplies(StandInGrader()),
                          scratch_path(spark, "quality-replies"))


def _index(spark, tables_dir):
    out = scratch_path(spark, "docs-index")
    docs_plans.build_docs_index(spark, tables_dir, out)
    return read_chunk_index(spark, out, LetterCountEncoder.name)


def generate_qa_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dataset job with the offline stand-in models."""
    root = scratch_path(spark, "qa-run")
    run = run_qa_dataset(spark, read_table(spark, tables_dir, "tickets"),
                         LiveReplies(StandInGrader()), LiveReplies(StandInWriter()),
                         f"{root}/stage", _index(spark, tables_dir), LetterCountEncoder(),
                         f"{root}/accepted", f"{root}/rejected")
    return run.accepted


def trace_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen tickets through retrieval, both stages and parsing, unredacted.

    Only the traced tickets are retrieved for and scored: the ticket and
    reply tables are cut to them with semi-joins first.
    """
    tickets = read_table(spark, tables_dir, "tickets")
    requests = read_table(spark, tables_dir, "trace_requests")
    replies = read_table(spark, tables_dir, "model_replies")
    found = lookup_tickets(tickets, requests).join(
        requests.select("trace_id", "force_qa"), "trace_id")
    chosen = found.select("source_path").where(F.col("source_path").isNotNull()).distinct()
    traced = tickets.join(chosen, "source_path", "left_semi")
    chunks = docs_plans.chunk_pages(spark, tables_dir)
    vectors = stage(docs_plans.chunk_vectors(chunks), scratch_path(spark, "chunk-vectors"))
    hits = top_k(docs_plans.ticket_titles(traced), vectors, docs_plans.TOP_K,
                 encoder=LetterCountEncoder(), text_col="t").select(
        F.col("qid").alias("source_path"), F.col("rank").cast("int").alias("rank"), "path", "chunk_no")
    docs = docs_plans.docs_context(traced, hits, chunks).select("source_path", "docs_chunks")
    mine = replies.join(chosen, "source_path", "left_semi")
    verdicts = D.per_ticket_verdicts(R.score_quality_replies(mine))
    parses = D.per_ticket_parses(R.parse_qa_replies(mine))
    j = (found.join(docs, "source_path", "left").join(verdicts, "source_path", "left")
         .join(parses, "source_path", "left"))
    has = F.col("source_path").isNotNull()
    keep = F.coalesce("quality_keep", F.lit(False))
    qa_ran = keep | F.coalesce("force_qa", F.lit(False))
    return j.select(
        "trace_id", "source_path",
        F.when(has, F.coalesce("docs_chunks", F.array().cast("array<string>"))).alias("docs_chunks"),
        F.when(has, F.coalesce("quality_score", F.lit(0))).alias("quality_score"),
        F.when(has, keep).alias("quality_keep"),
        F.when(has, F.coalesce("quality_reason", F.lit(R.INVALID_FROM_LLM))).alias("quality_reason"),
        F.when(has, qa_ran).alias("qa_ran"),
        F.when(has & qa_ran, F.coalesce("qa_parse_ok", F.lit(False))).alias("qa_parse_ok"),
        F.when(has & qa_ran, F.coalesce("qa_question", F.lit(""))).alias("qa_question"),
        F.when(has & qa_ran, F.coalesce("qa_answer", F.lit(""))).alias("qa_answer"))
